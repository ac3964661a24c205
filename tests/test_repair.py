"""Loads that broke off are completed, without touching what was whole (made-up people)."""

import pytest
from pyspark.sql import functions as F

from ferry.operators.layout import spread_by_value
from ferry.plans import loads
from ferry.plans.repair import repair_files
from ferry.sources.avro import write_avro
from ferry.sources.tables import TableChanged, load_table, replace_rows
from ferry.workspace import run_folder, work_database

SCHEMA = "id long, first_name string, country string, tags array<string>, file_id long, record_pos long"


def record(file_id, pos, name="Ayu"):
    return (file_id * 100 + pos, name, "Peru" if pos % 2 else "Chile", [name, None], file_id, pos)


@pytest.fixture(scope="module")
def landed(spark):
    rows = [record(f, p) for f in range(1, 7) for p in range(6)] + [record(3, 0)]
    rows += [(None, None, None, None, 6, 9), (None, None, None, [], 6, 10)]
    return spark.createDataFrame(rows, SCHEMA)


def contents(df):
    return sorted(map(repr, df.select(*SCHEMA.replace(",", "").split()[::2]).collect()))


@pytest.mark.parametrize("partition_by", [[], ["country"]])
def test_files_end_up_whole_and_once(spark, landed, partition_by):
    table = f"{work_database(spark)}.person"
    files = spark.createDataFrame([(f,) for f in range(1, 8)], "file_id long")  # file 7 is empty
    broken = [
        landed.where("file_id = 1"),
        landed.where("file_id = 2 AND record_pos < 3"),
        landed.where("file_id IN (3, 4)").unionByName(landed.where("file_id = 4")),
        # As many rows as landed, but one changed and one of two copies missing.
        landed.where("file_id = 6").withColumn("tags", F.when(F.col("record_pos") < 10, F.col("tags"))),
        spark.createDataFrame([record(90, 1), (5, "no file", None, None, None, None)], SCHEMA),
    ]
    for part in broken:
        load_table(part, table, partition_by=partition_by)
    report = {r.file_id: (r.status, r.rows_before, r.rows_after, r.positions_after) for r in repair_files(landed, files, table).collect()}
    assert report == {
        1: ("intact", 6, 6, 6),
        2: ("repaired", 3, 6, 6),
        3: ("intact", 7, 7, 6),
        4: ("repaired", 12, 6, 6),
        5: ("repaired", 0, 6, 6),
        6: ("repaired", 8, 8, 8),
        7: ("intact", 0, 0, 0),
    }
    assert contents(spark.table(table)) == contents(landed.unionByName(broken[-1]))
    files_then = set(spark.table(table).inputFiles())
    assert {r.status for r in repair_files(landed, files, table).collect()} == {"intact"}
    assert set(spark.table(table).inputFiles()) == files_then


def test_a_failed_rewrite_changes_nothing(spark, landed):
    table = f"{work_database(spark)}.person"
    load_table(landed, table)
    before = contents(spark.table(table))
    with pytest.raises(Exception, match="made to fail"):
        replace_rows(table, landed.withColumn("id", F.raise_error(F.lit("made to fail")).cast("long")))
    assert contents(spark.table(table)) == before


def test_rows_added_during_a_rewrite_are_kept(spark, landed, monkeypatch):
    table = f"{work_database(spark)}.person"
    load_table(landed, table)
    written = spark.table(table).repartition(1)
    original = type(spark.catalog).refreshTable

    def append_first(catalog, name):
        monkeypatch.setattr(type(spark.catalog), "refreshTable", original)
        load_table(landed.where("file_id = 1"), table)
        original(catalog, name)

    monkeypatch.setattr(type(spark.catalog), "refreshTable", append_first)
    with pytest.raises(TableChanged):
        replace_rows(table, written)
    assert spark.table(table).count() == landed.count() + 6


def test_compaction_of_a_partitioned_table(spark, landed):
    table = f"{work_database(spark)}.person"
    odd = landed.withColumn("country", F.when(F.col("record_pos") == 1, "a/b=c %2F\u00e9").otherwise(F.col("country")))
    for file_id in range(1, 7):
        load_table(odd.where(F.col("file_id") == file_id), table, partition_by=["country"])
    before = len(spark.table(table).inputFiles())
    loads.compact_table(spark, table)
    assert len(spark.table(table).inputFiles()) < before / 2
    assert contents(spark.table(table)) == contents(odd)
    load_table(odd.where("file_id = 1"), table)
    assert spark.table(table).count() == odd.count() + 6


@pytest.fixture
def landing(spark, landed):
    """A landing folder of its own with three files; the log gives their paths."""
    root = run_folder(spark, "landing")
    write_avro(spread_by_value(landed.where("file_id <= 3"), "file_id"), root, partition_by=["file_id"])
    rows = [(f, f"{root}/file_id={f}", f"day-{f}.avro", 3) for f in (1, 2, 3)]
    log = spark.createDataFrame(rows, "file_id long, location string, path string, schema_version int")
    return log.withColumn("landed_at", F.timestamp_seconds("file_id"))


def test_a_file_that_is_there_in_part_is_completed(spark, landed, landing):
    table, ledger = (f"{work_database(spark)}.{name}" for name in ("person", "ledger"))
    load_table(landed.where("file_id = 1 AND record_pos < 2"), table)
    loads.load_paths_once(spark, landing, table, ledger)
    assert contents(spark.table(table)) == contents(landed.where("file_id <= 3"))


def test_a_redelivery_after_a_stop_is_not_loaded_again(spark, landed, landing, monkeypatch):
    table, ledger = (f"{work_database(spark)}.{name}" for name in ("person", "ledger"))

    def stop_before_the_ledger(df, name, **options):
        if name == ledger:
            raise KeyboardInterrupt
        return load_table(df, name, **options)

    monkeypatch.setattr(loads, "load_table", stop_before_the_ledger)
    with pytest.raises(KeyboardInterrupt):
        loads.load_paths_once(spark, landing.where("file_id = 2"), table, ledger)
    monkeypatch.undo()
    again = landing.where("file_id = 3").withColumn("path", F.lit("day-2.avro"))
    assert loads.load_paths_once(spark, again, table, ledger).count() == 0
    assert contents(spark.table(table)) == contents(landed.where("file_id = 2"))
