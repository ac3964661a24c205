"""Repair a person table whose loads broke off: every landed file whole, and once.

Each landed file is compared with its rows in the table as a multiset of whole
records.  Files that differ are replaced as a whole; all other rows stay as
they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import align_to, check_append
from ferry.sources.export import MICROS_TIMESTAMP
from ferry.sources.tables import replace_rows
from ferry.workspace import stored

NESTED = (T.StructType, T.ArrayType, T.MapType)


def record_hash(schema: T.StructType, seed: int) -> Column:
    """A 64-bit hash of a whole record that tells nulls from absent and empty values."""
    parts: list[Column] = [F.lit(seed)]
    for field in schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, NESTED):
            value = F.to_json(value, {"timestampFormat": MICROS_TIMESTAMP, "ignoreNullFields": "false"})
        parts += [value, value.isNull()]
    return F.xxhash64(*parts)


def file_contents(records: DataFrame) -> DataFrame:
    """Per ``file_id`` the number of its ``rows`` and two sums that equal multisets of records share."""
    sums = (F.sum(record_hash(records.schema, seed).cast("decimal(20,0)")) for seed in (1, 2))
    return records.groupBy("file_id").agg(F.count("*").alias("rows"), F.struct(*sums).alias("contents"))


def repair_files(landed: DataFrame, files: DataFrame, table: str) -> DataFrame:
    """Let ``table`` hold the records of ``files`` exactly as they landed, repeats included.

    ``landed`` has the records of at least these files, with their ``file_id``;
    ``files`` lists the ids to repair.  Returns per file ``status``
    (``intact`` or ``repaired``), its rows in the table before and after, and
    ``positions_after``, its different record positions afterwards.  Rows of
    other files and rows without a file id are not touched.

    The table is rewritten in one step (``replace_rows``), and only if a file
    is damaged: a stop before that step changes nothing, and a second repair
    finds every file intact.
    """
    spark = landed.sparkSession
    present = spark.table(table)
    check_append(landed.schema, present.schema)
    landed = align_to(landed, present.schema)
    files = files.select("file_id").distinct()
    have = file_contents(present.join(files, "file_id", "left_semi").select(*present.columns))
    want = file_contents(landed.join(files, "file_id", "left_semi").select(*present.columns))
    compared = (
        files.join(want.withColumnRenamed("rows", "wanted").withColumnRenamed("contents", "landed"), "file_id", "left")
        .join(have, "file_id", "left")
        .select(
            "file_id",
            F.when(F.col("landed").eqNullSafe(F.col("contents")), "intact").otherwise("repaired").alias("status"),
            F.coalesce("rows", F.lit(0)).alias("rows_before"),
        )
    )
    compared = stored(compared, "compared-files")
    damaged = compared.where("status = 'repaired'").select("file_id")
    if damaged.limit(1).count():
        whole = present.join(damaged, "file_id", "left_anti").select(*present.columns)
        fresh = landed.join(damaged, "file_id", "left_semi").select(*present.columns)
        replace_rows(table, whole.unionByName(fresh))
    after = spark.table(table).groupBy("file_id").agg(
        F.count("*").alias("rows_after"), F.countDistinct("record_pos").alias("positions_after")
    )
    return compared.join(after, "file_id", "left").na.fill(0, ["rows_after", "positions_after"])
