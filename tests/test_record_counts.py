"""Counting the records of written CSV files."""

import itertools

from ferry.sources.export import count_csv_records, write_csv


def _first_stage_tasks(spark, group):
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(group) for s in tracker.getJobInfo(job).stageIds]
    return tracker.getStageInfo(min(stages)).numTasks


def test_one_large_file_is_counted_by_many_tasks(spark, scratch):
    # Made-up texts: every mix of what quoting has to keep apart.
    parts = ["a", '"', "\\", "\n", ",", ""]
    texts = ["".join(mix) for mix in itertools.product(parts, repeat=4)]
    rows = spark.createDataFrame([(at, text, text[::-1]) for at, text in enumerate(texts)], "id long, a string, b string")
    path = f"{scratch}/one-large-file"
    write_csv(rows, path, single_file=True)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.sparkContext.setJobGroup("count-records", "")
    try:
        assert count_csv_records(spark, path).first()["n_records"] == len(texts)
        assert count_csv_records(spark, path, header=False).first()["n_records"] == len(texts) + 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert _first_stage_tasks(spark, "count-records") > 10


def test_a_folder_without_records_counts_none(spark, scratch):
    path = f"{scratch}/no-records"
    write_csv(spark.createDataFrame([], "id long, a string"), path, single_file=True)
    assert count_csv_records(spark, path).first()["n_records"] == 0
