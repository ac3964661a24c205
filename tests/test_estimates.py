"""Estimates and samples stay within their stated error against exact answers."""

import math

import pytest
from pyspark.sql import functions as F

from ferry.plans import extracts, reports
from tests.conftest import tables_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_distinct_persons_within_error(spark, dataset):
    folder = tables_dir(dataset)
    records = spark.read.parquet(f"{folder}/person_records.parquet")
    exact = records.groupBy("country").agg(F.count("*").alias("n"), F.countDistinct("id").alias("ids"))
    got = reports.approx_distinct_persons_by_country(spark, folder)
    rows = got.join(exact, got["country"].eqNullSafe(exact["country"])).collect()
    assert len(rows) == exact.count() == got.count()
    close = 0
    for r in rows:
        assert r.n_rows == r.n
        if r.ids < 100:
            assert r.approx_ids == r.ids
        err = abs(r.approx_ids - r.ids) / max(r.ids, 1)
        assert err <= 0.15
        close += err <= 0.05
    assert close >= 0.95 * len(rows)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_balance_quantiles_within_rank_error(spark, dataset):
    folder = tables_dir(dataset)
    records = spark.read.parquet(f"{folder}/person_records.parquet").where("balance is not null")
    got = reports.approx_balance_quantiles_by_country(spark, folder).collect()
    groups = {}
    for r in records.select("country", "balance").collect():
        groups.setdefault(r.country, []).append(r.balance)
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[r.country])
        n = len(values)
        assert r.n_balances == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert value in values
            lo = sum(v < value for v in values) + 1
            hi = sum(v <= value for v in values)
            k = max(1, math.ceil(q * n))
            assert lo - 0.01 * n - 1 <= k <= hi + 0.01 * n + 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_sample_size_within_four_deviations(spark, dataset):
    folder = tables_dir(dataset)
    records = spark.read.parquet(f"{folder}/person_records.parquet")
    matches = records.where(F.col("country") == "Indonesia").count()
    sample = extracts.sampled_country_extract(spark, folder)
    n = sample.count()
    p = 0.01
    assert abs(n - p * matches) <= 4 * math.sqrt(matches * p * (1 - p)) + 1
    ids = {r.id for r in records.where(F.col("country") == "Indonesia").select("id").collect()}
    assert all(r.id in ids for r in sample.collect())
