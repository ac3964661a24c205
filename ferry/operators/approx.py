"""Estimates over the whole person table: distinct persons, quantiles, frequent names.

Each estimate is a mergeable sketch or partial aggregate, so a country that
holds a large share of all records costs one small state per task, never a
group gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HyperLogLog sketch size (log2 of buckets).  At 14 the standard error is
# about 0.8%, and small groups are counted exactly from the sketch's list mode.
HLL_LOG_BUCKETS = 14

# Rank accuracy of the quantile sketch: relative rank error is about 1/accuracy.
QUANTILE_ACCURACY = 10000


def approx_distinct_by(records: DataFrame, group: str = "country", value: str = "id") -> DataFrame:
    """Exact rows and estimated distinct non-null values per group."""
    return records.groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(value), HLL_LOG_BUCKETS)), F.lit(0)
        ).cast("bigint").alias("approx_ids"),
    )


def approx_quantiles_by(
    records: DataFrame,
    group: str = "country",
    value: str = "balance",
    probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
    names: tuple[str, ...] = ("p50", "p90", "p99"),
) -> DataFrame:
    """Exact count and sketch-based quantiles of the non-null values per group."""
    present = records.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), list(probabilities), QUANTILE_ACCURACY)
    out = present.groupBy(group).agg(F.count(F.lit(1)).alias("n_balances"), q.alias("__q"))
    return out.select(
        group, "n_balances", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)]
    )


def frequent_values(records: DataFrame, column: str = "last_name", share: float = 0.001) -> DataFrame:
    """Values making up at least ``share`` of all rows, with their counts.

    Counting is a partial aggregate, so a very frequent name costs one row per
    task before the shuffle; the counts are exact, which satisfies any error
    bound an estimate would be held to.
    """
    total = records.count()
    threshold = share * total
    return (
        records.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("approx_count"))
        .where(F.col("approx_count") >= F.lit(threshold))
    )
