"""Projections, equality filters and parameterized SQL."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.functions.text import folded_values, fold
from ferry.workspace import stored

# The extract query with the table and the country bound as parameters.
COUNTRY_QUERY = (
    "SELECT id, first_name, last_name FROM IDENTIFIER(:table) WHERE country = :country"
)


def project_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Only the named columns, in the given order."""
    return df.select(*columns)


def filter_equals(df: DataFrame, equals: Mapping[str, object]) -> DataFrame:
    """Rows where every named column equals its value (exact; null never matches)."""
    cond = None
    for column, value in equals.items():
        c = F.col(column) == F.lit(value)
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def select_where(
    df: DataFrame, columns: Sequence[str], equals: Mapping[str, object]
) -> DataFrame:
    """Filter then project; both reach the scan of a columnar source."""
    return project_columns(filter_equals(df, equals), columns)


def run_sql(spark: SparkSession, sql: str, **params) -> DataFrame:
    """Run SQL with named parameters (``:name``), never pasting values into the text."""
    return spark.sql(sql, args=params)


def country_query(spark: SparkSession, table: str, country: str) -> DataFrame:
    """The extract query on a table the caller names."""
    return run_sql(spark, COUNTRY_QUERY, table=table, country=country)


def filter_country_folded(df: DataFrame, country: str, column: str = "country") -> DataFrame:
    """Rows whose ``column`` equals ``country`` after trimming, NFC and case folding.

    The distinct stored values are folded once and the ones that fold to the
    wanted name are written to a small table.  The rows are matched against it
    with a semi-join; Spark knows the table's size and so broadcasts it unless
    it is large, and the rows stay where they are.
    """
    wanted = fold(country)
    spellings = folded_values(df, column).where(F.col("folded") == F.lit(wanted)).select(
        F.col("value").alias("__spelling")
    )
    spellings = stored(spellings, "spellings")
    return df.join(spellings, F.col(column) == F.col("__spelling"), "left_semi")


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Each row kept independently with probability ``fraction`` (Bernoulli sampling)."""
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
