"""Ordered computations cut into pieces give the same result as one window per key."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ferry.operators import windows
from ferry.operators.versions import late_versions, version_history
from tests.conftest import tables_dir
from tests.oracle import rows_of


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(7)
    base = dt.datetime(2026, 1, 1)
    rows = []
    # One hot key with many distinct times, a few small keys, a key with one row.
    for i in range(3000):
        rows.append((0, base + dt.timedelta(minutes=i * 7 + rng.randint(0, 3)), rng.random()))
    for k in range(1, 20):
        for i in range(rng.randint(1, 30)):
            rows.append((k, base + dt.timedelta(hours=i * 5 + k), rng.random()))
    rows.append((99, base, 0.5))
    return spark.createDataFrame(rows, "k bigint, t timestamp, v double").dropDuplicates(["k", "t"])


def test_next_value_matches_window(skewed):
    got = windows.next_value(skewed, "k", "t", "nxt", max_rows=100, pieces=16)
    want = skewed.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert rows_of(got) == rows_of(want)


def test_hot_key_is_cut(skewed):
    cut = windows.with_pieces(skewed, "k", "t", max_rows=100, pieces=16)
    assert cut.where("k = 0").select("__piece").distinct().count() > 8
    assert cut.where("k <> 0").select("__piece").distinct().count() == 1


def test_max_before_matches_window(spark, skewed):
    # Repeated order values within a key: a range frame must exclude equal values.
    coarse = skewed.withColumn("t", F.date_trunc("day", "t"))
    got = windows.max_before(coarse, "k", "t", "v", "m", order_number=F.unix_micros("t"), max_rows=100, pieces=16)
    w = Window.partitionBy("k").orderBy(F.unix_micros("t")).rangeBetween(Window.unboundedPreceding, -1)
    want = coarse.withColumn("m", F.max("v").over(w))
    assert rows_of(got) == rows_of(want)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_version_jobs_same_with_tiny_pieces(spark, dataset):
    records = spark.read.parquet(f"{tables_dir(dataset)}/person_records.parquet")
    files = spark.read.parquet(f"{tables_dir(dataset)}/load_files.parquet")
    assert rows_of(version_history(records, files, max_rows=3)) == rows_of(version_history(records, files))
    assert rows_of(late_versions(records, files, max_rows=1)) == rows_of(late_versions(records, files))


def test_pieces_follow_the_size_of_a_hot_key(skewed):
    n = skewed.where("k = 0").count()
    cut = windows.with_pieces(skewed, "k", "t", max_rows=1000, pieces=16)
    assert cut.where("k = 0").select("__piece").distinct().count() == -(-n // 1000)
    got = windows.next_value(skewed, "k", "t", "nxt", max_rows=1000, pieces=16)
    want = skewed.withColumn("nxt", F.lead("t").over(Window.partitionBy("k").orderBy("t")))
    assert rows_of(got) == rows_of(want)
