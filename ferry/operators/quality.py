"""Data-quality steps: quarantine, duplicate removal, request de-duplication, schema gaps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quarantine_reason():
    """Why a record has no usable person id, or null when it has one."""
    return (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("id") <= 0, "default_id")
        .otherwise(F.lit(None).cast("string"))
    )


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable records, quarantined records with a ``reason`` column)."""
    reason = quarantine_reason()
    loadable = records.where(reason.isNull())
    quarantined = records.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return loadable, quarantined


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Each distinct row once; all columns compared, nulls equal, text byte for byte.

    The de-duplication is a partial aggregate: repeats are dropped inside each
    task before the shuffle.
    """
    return df.dropDuplicates()


REQUEST_IDENTITY = ("country", "columns", "output_format", "header", "sep", "single_file")


def canonical_requests(requests: DataFrame, identity: Sequence[str] = REQUEST_IDENTITY) -> DataFrame:
    """Each request with the earliest identical request (ties: smallest id).

    The earliest request per identity is a partial aggregate; it is joined back
    with null-safe equality so a null country groups with null.
    """
    first = requests.groupBy(*identity).agg(
        F.min(F.struct("requested_at", "request_id")).getField("request_id").alias("canonical_request_id")
    )
    cond = None
    for c in identity:
        e = requests[c].eqNullSafe(first[c])
        cond = e if cond is None else cond & e
    return requests.join(first, cond).select(
        requests["request_id"],
        F.col("canonical_request_id"),
        (requests["request_id"] != F.col("canonical_request_id")).alias("is_repeat"),
    )


def schema_gaps(files: DataFrame, fields: DataFrame) -> DataFrame:
    """Per landed file, the fields of the current writer schema its own version lacks.

    The current schema is the greatest version in ``fields``.  The gap of each
    version is worked out on the schema definitions alone (one row per field
    and version, a small fixed table) and then joined to the files by
    version, so the files are never paired with fields they do not miss.  A
    version without definitions has no field, so its files lack them all.
    """
    whole = Window.partitionBy()
    named = fields.select("schema_version", "field_name", "default_json")
    used = files.select("schema_version").distinct()
    defs = named.unionByName(used, allowMissingColumns=True).select(
        "schema_version",
        "field_name",
        "default_json",
        F.max(F.when(F.col("field_name").isNotNull(), F.col("schema_version"))).over(whole).alias("current_version"),
        F.collect_set("schema_version").over(whole).alias("all_versions"),
    )
    current_fields = (
        defs.groupBy("field_name")
        .agg(
            F.collect_set("schema_version").alias("versions_having"),
            F.max(F.when(F.col("schema_version") == F.col("current_version"), F.col("default_json"))).alias(
                "field_default"
            ),
            F.max(F.when(F.col("schema_version") == F.col("current_version"), 1)).alias("in_current"),
            F.first("all_versions").alias("all_versions"),
        )
        .where((F.col("in_current") == 1) & F.col("field_name").isNotNull())
    )
    gaps = current_fields.select(
        F.explode(F.array_except("all_versions", "versions_having")).alias("schema_version"),
        F.col("field_name").alias("missing_field"),
        "field_default",
    )
    return files.select("file_id", "schema_version").join(gaps, "schema_version").select(
        "file_id", "schema_version", "missing_field", "field_default"
    )
