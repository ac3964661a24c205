"""Daily runs, rollbacks and external loads over landed files made up for the tests."""

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from ferry.__main__ import main
from ferry.functions.schema import PERSON_SCHEMA
from ferry.plans.external import load_external
from ferry.plans.loads import _broken_files, append_widening, landed_files, merge_newest
from ferry.plans.rollback import withdraw_files
from ferry.sources.avro import AVRO_FORMAT, blocks_complete, read_avro
from ferry.sources.landing import read_landed, with_locations
from ferry.workspace import run_folder, work_database


@pytest.fixture(scope="module")
def landing(spark):
    """Three files landed on three days: (landing root, their log, their records)."""
    at = lambda day: dt.datetime(2026, 3, day, 12)
    rows = [
        (1, "Ana", "Peru", at(1), 1, 0), (1, "Ana", "Peru", at(1), 1, 0), (2, "Bo", "Peru", at(1), 1, 1),
        (1, "Ann", "Chile", at(2), 2, 0), (3, "Cy", "Peru", at(2), 2, 1), (2, "Bob", "Peru", None, 3, 0),
    ]
    records = spark.createDataFrame(rows, "id long, first_name string, country string, updated_at timestamp, file_id long, record_pos long")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA if f.name not in records.columns]
    records = records.select("*", *missing).select(*PERSON_SCHEMA.names)
    root = run_folder(spark, "landing")
    records.write.format(AVRO_FORMAT).partitionBy("file_id").save(root)
    files = spark.createDataFrame([(i, at(i)) for i in (1, 2, 3)], "file_id long, landed_at timestamp")
    return root, with_locations(files, root), records


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_rollback_laws(spark, landing):
    root, log, _ = landing
    table = f"{work_database(spark)}.person"
    state = lambda: rows_of(spark.table(table).select("id", "first_name", "file_id"))
    merge_newest(spark, landed_files(log), table, log)
    before = state()
    assert before == [(1, "Ann", 2), (2, "Bo", 1), (3, "Cy", 2)]
    for _ in range(2):
        taken_back = withdraw_files(table, log.where("file_id = 2"), read_landed(spark, root), log)
        assert rows_of(taken_back) == [(1, 2), (3, 2)]
        assert state() == [(1, "Ana", 1), (2, "Bo", 1)]
    assert merge_newest(spark, landed_files(log), table, log) == 1
    assert state() == before


def test_files_of_one_version_are_appended_together(spark, landing):
    _, log, records = landing
    table = f"{work_database(spark)}.person"
    versions = log.withColumn("schema_version", F.col("file_id").cast("int") % 2)
    appended = append_widening(spark, landed_files(versions), table)
    assert rows_of(appended) == [(1, 3), (2, 2), (3, 1)]
    assert rows_of(spark.table(table).select(*records.columns)) == rows_of(records)
    jobs = {path.rsplit("/part-", 1)[1].split("-", 1)[1].split("-c0")[0] for path in spark.table(table).inputFiles()}
    assert len(jobs) == 3  # one made the empty table


def test_broken_files_are_found_together(spark, landing):
    root, log, _ = landing
    copy = run_folder(spark, "landing")
    shutil.copytree(root.removeprefix("file:"), copy.removeprefix("file:"))
    files = list(landed_files(with_locations(log.drop("location"), copy)))
    assert _broken_files(spark, files) == []
    # Two of the copied files are cut off on purpose.
    for file in files[:2]:
        for path in glob.glob(f"{file.location.removeprefix('file:')}/part-*"):
            os.truncate(path, os.path.getsize(path) - 20)
            os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
    assert _broken_files(spark, files) == files[:2]
    whole = glob.glob(f"{files[2].location.removeprefix('file:')}/part-*")[0]
    with open(whole, "rb") as source:
        data = source.read()
    assert blocks_complete(data) and not any(blocks_complete(data[:end]) for end in range(0, len(data), 7) if end > len(data) - 40)


def test_external_load_sends_only_what_is_missing(spark, landing):
    _, _, records = landing
    store = {"path": run_folder(spark, "store")}
    assert load_external(records.where("file_id = 3"), "parquet", store) == 1
    once = records.dropDuplicates(["file_id", "record_pos"]).where("file_id = 1")
    once.write.mode("append").parquet(store["path"])
    assert load_external(records, "parquet", store) == 3
    assert load_external(records, "parquet", store) == 0
    assert rows_of(spark.read.parquet(store["path"])) == rows_of(records)
    with pytest.raises(Exception, match="no_such_store"):
        load_external(records, "no_such_store", {})


def test_daily_command_repeats_and_catches_up(spark, landing, capsys):
    root, log, _ = landing
    at = lambda day: dt.datetime(2026, 3, day, 1)
    asked = [
        (1, at(2), "Peru", ["id"], "avro", "a"), (2, at(3), "Peru", ["id"], "avro", "b"),
        (3, at(2), "Oz", ["id"], "avro", "c"), (4, at(2), "Peru", ["id", "id"], "avro", "d"),
    ]
    requests = spark.createDataFrame(
        asked, "request_id long, requested_at timestamp, country string, columns array<string>, output_format string, output_path string"
    ).select("*", F.lit(True).alias("header"), F.lit(",").alias("sep"), F.lit(False).alias("single_file"))
    database, output, logs = work_database(spark), run_folder(spark, "daily"), run_folder(spark, "logs")
    log.drop("location").write.parquet(f"{logs}/files")
    requests.write.parquet(f"{logs}/requests")

    def run(date):
        main([
            "daily", "--date", date, "--landing", root, "--files", f"{logs}/files", "--requests", f"{logs}/requests",
            "--table", f"{database}.person", "--output", output, "--staging-database", database,
        ])
        return capsys.readouterr().out.splitlines()[-1]

    assert run("2026-03-03") == '{"date": "2026-03-03", "requests": 1, "rows_exported": 5}'
    for _ in range(2):
        assert run("2026-03-02") == '{"date": "2026-03-02", "requests": 2, "rows_exported": 4}'
    assert spark.table(f"{database}.person").count() == 6
    assert rows_of(read_avro(spark, f"{output}/a")) == [(1,), (1,), (2,), (3,)]
    assert read_avro(spark, f"{output}/c").count() == 0
