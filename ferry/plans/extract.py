"""Extract steps: stage a query result, count it, export it, and clean up.

These are the building blocks the extract jobs compose.  Row data never
passes through the Spark driver; only counts and file names come back.
"""

from __future__ import annotations

import json
import logging
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import EXTRACT_COLUMNS, csv_safe
from ferry.functions.text import folder_key, from_folder_key, render_records
from ferry.operators.layout import spread_by_value
from ferry.operators.select import select_where
from ferry.sources.export import part_files, write_csv
from ferry.sources.tables import materialize, staging_table

log = logging.getLogger(__name__)


def small_side(df: DataFrame, max_rows: int = 100_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The rows are counted first, so the broadcast is backed by a measured size;
    a larger side is left to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


@dataclass
class StagedExtract:
    staged_rows: int
    output: str


def staged_extract(
    spark: SparkSession,
    result: DataFrame,
    output: str,
    database: str,
    *,
    header: bool = True,
    sep: str = ",",
) -> StagedExtract:
    """Stage ``result`` in a run-unique table, count it, export one CSV file, drop the table.

    The query runs once, in parallel, into the staging table; the single CSV
    writer then reads only the staged rows.  The staging table is dropped on
    success and on failure.
    """
    with staging_table(spark, database) as stage:
        staged_rows = materialize(result, stage)
        log.info("staged %d rows", staged_rows)
        write_csv(spark.table(stage), output, header=header, sep=sep, single_file=True, staged=True)
    return StagedExtract(staged_rows, output)


def listed_extract(
    spark: SparkSession, source: DataFrame, output: str, database: str, country: str, show: Callable[[str], object]
) -> int:
    """Show one country's records as labelled text, export them as one CSV file, return their number.

    ``source`` is only read.  The records are handed to ``show`` one partition
    at a time and compressed on their way, from a staging table that is dropped on
    success and on failure.
    """

    def pack(batches):
        for batch in batches:
            yield pd.DataFrame({"packed": [zlib.compress(json.dumps(batch["record"].tolist()).encode())]})

    with staging_table(spark, database) as stage:
        rows = materialize(select_where(source, EXTRACT_COLUMNS, {"country": country}), stage)
        staged = spark.table(stage)
        for (packed,) in render_records(staged, EXTRACT_COLUMNS).mapInPandas(pack, "packed binary").toLocalIterator():
            for record in json.loads(zlib.decompress(packed)):
                show(record)
        write_csv(staged, output, single_file=True, staged=True)
    return rows


def count_part_files(spark: SparkSession, output: str) -> int:
    return part_files(spark, output).count()


def export_by_folder_key(
    records: DataFrame,
    output: str,
    *,
    key: str = "country",
    columns: Sequence[str] = EXTRACT_COLUMNS,
    header: bool = True,
    sep: str = ",",
) -> None:
    """One CSV folder per distinct value of ``key`` in a single parallel write.

    The records are shuffled once (``spread_by_value``), and a value held by
    many rows is written by many tasks.  Folder names keep the empty text apart from null (see
    ``folder_key``).
    """
    keyed = csv_safe(records.select(*columns, folder_key(F.col(key)).alias("__key"))).withColumnRenamed(
        "__key", key
    )
    keyed = spread_by_value(keyed, key)
    (
        keyed.write.mode("overwrite")
        .partitionBy(key)
        .options(header=str(header).lower(), sep=sep)
        .csv(output)
    )


def read_by_folder_key(
    spark: SparkSession,
    output: str,
    *,
    key: str = "country",
    columns: Sequence[str] = EXTRACT_COLUMNS,
    header: bool = True,
    sep: str = ",",
) -> DataFrame:
    """Records parsed back from per-key CSV folders, with the key restored from the folder."""
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in columns] + [T.StructField(key, T.StringType())]
    )
    parsed = (
        spark.read.schema(schema)
        .options(header=str(header).lower(), sep=sep, multiLine="true")
        .csv(output)
    )
    return parsed.withColumn(key, from_folder_key(F.col(key)))
