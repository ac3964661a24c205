"""Tables the jobs write: partitions that prune, quarantines that account for every row."""

from pyspark.sql import functions as F

from ferry.functions.text import folder_key
from ferry.plans import reports
from ferry.plans.extracts import read_country_partition
from ferry.sources.tables import load_table
from ferry.workspace import work_database
from tests.conftest import tables_dir


def test_country_partition_is_read_alone(spark):
    records = spark.read.parquet(f"{tables_dir('odd')}/person_records.parquet")
    table = f"{work_database(spark)}.by_country"
    load_table(records.withColumn("country", folder_key(F.col("country"))), table, partition_by=["country"])
    for country in ("Indonesia", "", None):
        df = read_country_partition(spark, table, country)
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [" in plan and "country" in plan.split("PartitionFilters: [")[1].split("]")[0]
        want = records.where(F.col("country").isNull() if country is None else F.col("country") == country)
        assert df.count() == want.count()
        assert df.select("country").distinct().collect() == want.select("country").distinct().collect()


def test_quarantine_accounts_for_every_row(spark):
    folder = tables_dir("odd")
    records = spark.read.parquet(f"{folder}/person_records.parquet")
    database = work_database(spark)
    table, quarantine = f"{database}.person", f"{database}.quarantine"
    reports.quarantine_records(records, table, quarantine)
    bad = records.where(F.col("id").isNull() | (F.col("id") <= 0)).count()
    assert spark.table(table).count() + bad == records.count()
    assert spark.table(table).where(F.col("id").isNull() | (F.col("id") <= 0)).count() == 0
    assert set(r.reason for r in spark.table(quarantine).select("reason").distinct().collect()) <= {"null_id", "default_id"}


def test_manifest_quarantine_lists_disagreeing_files(spark):
    folder = tables_dir("sf0.1")
    records = spark.read.parquet(f"{folder}/person_records.parquet")
    files = spark.read.parquet(f"{folder}/load_files.parquet")
    database = work_database(spark)
    out = reports.reconcile_manifests(records, files, f"{database}.check", f"{database}.quarantine")
    listed = {r.file_id for r in spark.table(f"{database}.quarantine").collect()}
    assert listed == {r.file_id for r in out.where(F.col("status").isin("short", "extra")).collect()}
    assert listed


def test_hot_value_is_spread_over_files(spark):
    from ferry.operators.layout import spread_by_value
    from ferry.workspace import run_folder

    # Made-up rows: one value holds most rows, some are null, one is rare.
    value = F.when(F.col("id") % 20 == 0, None).when(F.col("id") == 7, "rare").otherwise("hot")
    df = spark.range(0, 100_000, 1, 8).select("id", value.alias("v"), F.sha2(F.hex("id"), 256).alias("w"))
    path = run_folder(spark, "spread")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        spread_by_value(df, "v").write.partitionBy("v").parquet(path)
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    written = spark.read.parquet(path)
    assert 5 <= len(written.where("v = 'hot'").inputFiles()) <= 64
    assert written.select("id", "v", "w").exceptAll(df).count() == 0 and written.count() == df.count()
