"""Incremental extracts pick up only files landed after the last recorded high mark."""

import datetime as dt

from pyspark.sql import functions as F

from ferry.plans.extracts import incremental_extract
from ferry.workspace import run_folder, work_database
from tests.conftest import tables_dir


def test_second_run_takes_only_new_files(spark):
    folder = tables_dir("odd")
    records = spark.read.parquet(f"{folder}/person_records.parquet")
    files = spark.read.parquet(f"{folder}/load_files.parquet")
    state = f"{work_database(spark)}.high_mark"
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)

    first = incremental_extract(spark, records, files, "Indonesia", state, run_folder(spark, "x"), start)
    assert first.count() == records.where(F.col("country") == "Indonesia").join(files, "file_id").count()
    again = incremental_extract(spark, records, files, "Indonesia", state, run_folder(spark, "x"), start)
    assert again.count() == 0

    # A re-delivery of the newest file lands a day later (made up for the test).
    newest = files.orderBy(F.col("landed_at").desc()).limit(1)
    late_file = newest.select(
        (F.col("file_id") + 1_000_000).alias("file_id"), "path",
        (F.col("landed_at") + F.expr("INTERVAL 1 DAY")).alias("landed_at"),
        "size_bytes", "codec", "schema_version", "manifest_rows",
    )
    late_rows = records.join(newest.select("file_id"), "file_id").withColumn("file_id", F.col("file_id") + 1_000_000)
    third = incremental_extract(
        spark, records.unionByName(late_rows), files.unionByName(late_file), "Indonesia", state, run_folder(spark, "x"), start
    )
    assert third.count() == late_rows.where(F.col("country") == "Indonesia").count() > 0
