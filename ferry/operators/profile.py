"""Counts and profiles of loaded records and landed files."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.text import fold_udf, folded_values, utc_date


def country_counts(records: DataFrame) -> DataFrame:
    """Records and distinct non-null ids per stored country text (byte-exact, null one group)."""
    return records.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_ids")
    )


def country_row_totals(records: DataFrame) -> DataFrame:
    """Records per stored country text."""
    return records.groupBy("country").agg(F.count(F.lit(1)).alias("n_rows"))


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, empties (empty text or empty list) and distinct values.

    Each column is profiled by its own aggregation, which reads only that
    column and holds a single distinct count, so Spark needs no expansion of
    the rows for several distinct counts; the per-column results are unioned
    in the table's column order.
    """
    parts: list[DataFrame] = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            empty = F.sum(F.when(c == F.lit(""), 1).otherwise(0))
        elif isinstance(f.dataType, T.ArrayType):
            empty = F.sum(F.when(F.size(c) == 0, 1).otherwise(0))
        else:
            empty = F.lit(0)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.coalesce(F.sum(F.when(c.isNull(), 1).otherwise(0)), F.lit(0)).cast("bigint").alias("n_null"),
                F.coalesce(empty, F.lit(0)).cast("bigint").alias("n_empty"),
                F.countDistinct(c).cast("bigint").alias("n_distinct"),
            ).select(F.lit(f.name).alias("column_name"), "n_rows", "n_null", "n_empty", "n_distinct")
        )
    return reduce(DataFrame.unionByName, parts)


def records_per_file(records: DataFrame) -> DataFrame:
    """Records per landed file id, repeats counted."""
    return records.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows_loaded"))


def manifest_reconciliation(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per landed file: records present against the producer's manifest count."""
    counts = records_per_file(records)
    joined = files.select("file_id", "path", "manifest_rows").join(counts, "file_id", "left")
    loaded = F.coalesce(F.col("rows_loaded"), F.lit(0)).cast("bigint")
    manifest = F.col("manifest_rows")
    status = (
        F.when(manifest.isNull(), "no_manifest")
        .when(loaded == manifest, "match")
        .when(loaded < manifest, "short")
        .otherwise("extra")
    )
    return joined.select(
        "file_id",
        "path",
        loaded.alias("rows_loaded"),
        manifest.alias("manifest_rows"),
        (loaded - manifest).alias("difference"),
        status.alias("status"),
    )


def daily_landing_summary(records: DataFrame, files: DataFrame) -> DataFrame:
    """Per UTC landing date: files, empty files, records, distinct ids and bytes."""
    dated = files.select(
        "file_id", utc_date(F.col("landed_at")).alias("landed_date"), "size_bytes"
    )
    per_file = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    file_side = (
        dated.join(per_file, "file_id", "left")
        .groupBy("landed_date")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum(F.when(F.col("n").isNull(), 1).otherwise(0)).cast("bigint").alias("n_empty_files"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_records"),
            F.sum("size_bytes").cast("bigint").alias("n_bytes"),
        )
    )
    id_side = (
        records.select("file_id", "id")
        .join(dated.select("file_id", "landed_date"), "file_id")
        .groupBy("landed_date")
        .agg(F.countDistinct("id").alias("n_ids"))
    )
    return file_side.join(id_side, "landed_date", "left").select(
        "landed_date",
        "n_files",
        "n_empty_files",
        "n_records",
        F.coalesce(F.col("n_ids"), F.lit(0)).cast("bigint").alias("n_ids"),
        "n_bytes",
    )


def country_value_audit(records: DataFrame, countries: DataFrame) -> DataFrame:
    """Stored country texts that are not a canonical name, with counts and a suggested match.

    Counting happens first, so the anti-join, the Python folding step and
    the join to the folded canonical names all see one row per distinct
    text rather than one per record.
    """
    canonical = countries.select(F.col("country_name"))
    counts = country_row_totals(records)
    odd = counts.join(canonical, counts["country"] == canonical["country_name"], "left_anti")
    folded_odd = odd.select("country", "n_rows", fold_udf(F.col("country")).alias("folded"))
    folded_names = folded_values(canonical, "country_name").groupBy("folded").agg(
        F.min("value").alias("normalized_match")
    )
    return folded_odd.join(folded_names, "folded", "left").select("country", "n_rows", "normalized_match")
