"""CSV and text extracts, and reading them back.

Defaults follow the classic extract: header row, comma separator, Spark's
default text options.  ``lossless=True`` keeps every value exact instead: no
trimming, quotes escaped by doubling, microsecond timestamps, and a NULL
marker that keeps empty strings apart from nulls.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ferry.functions.schema import csv_safe, csv_text_schema, from_csv_safe

DEFAULT_NULL_MARKER = "\\N"
MICROS_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def lossless_options(null_marker: str = DEFAULT_NULL_MARKER, *, reading: bool = False) -> dict[str, str]:
    """CSV options under which every string, null and timestamp reads back unchanged.

    Empty text is written as a quoted empty field and read back as empty
    text; null is written as the marker.
    """
    return {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "quote": '"',
        "escape": '"',
        "nullValue": null_marker,
        "emptyValue": "" if reading else '""',
        "timestampFormat": MICROS_TIMESTAMP,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
        "dateFormat": "yyyy-MM-dd",
        "multiLine": "true",
    }


class OverlappingOutput(ValueError):
    """The output folder would overwrite files the extract reads."""


class NullMarkerInData(ValueError):
    """A string equals the NULL marker, so it would read back as null."""


def _normalize(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            path = path[len(prefix):]
    return path.rstrip("/")


def check_no_overlap(df: DataFrame, path: str) -> None:
    """Refuse an output folder that holds, or lies inside the folder of, an input file."""
    out = _normalize(path)
    for f in df.inputFiles():
        src = _normalize(f)
        folder = src.rsplit("/", 1)[0]
        if src.startswith(out + "/") or src == out or out.startswith(folder + "/") or out == folder:
            raise OverlappingOutput(f"output {path} overlaps input {f}")


def _marker_hits(df: DataFrame, marker: str) -> Column | None:
    """A condition true on rows where a text column equals the NULL marker.

    Only top-level text columns matter: nested values are written as JSON
    text, which starts with a bracket and so never equals the marker.
    """
    conds = [
        F.coalesce(F.col(f.name) == F.lit(marker), F.lit(False))
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    ]
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def lone_field(df: DataFrame, name: str, options: dict[str, str] | None = None) -> Column:
    """A field that is alone in its record, with nulls as empty text.

    A row whose only field is null would be an empty line, which the writer
    leaves out; a quoted empty field keeps the record.
    """
    only = F.col(f"`{name}`")
    if not isinstance(df.schema[name].dataType, T.StringType):
        only = F.when(only.isNotNull(), F.to_csv(F.struct(only), options))  # as the writer formats it
    return F.coalesce(only, F.lit("")).alias(name)


def write_csv(
    df: DataFrame,
    path: str,
    *,
    header: bool = True,
    sep: str = ",",
    single_file: bool = False,
    staged: bool = False,
    mode: str = "overwrite",
    lossless: bool = False,
    null_marker: str = DEFAULT_NULL_MARKER,
    refuse_overlap: bool = True,
) -> None:
    """Write ``df`` as delimited text.

    ``single_file`` gathers the rows into one part file.  For a staged result,
    ``staged=True`` uses ``coalesce(1)`` (no shuffle, the scan is already just
    the result); otherwise ``repartition(1)`` keeps the upstream work parallel
    and moves only the result rows to the single writer.  Overwrite replaces
    the whole folder, and is refused when the folder overlaps an input.
    """
    if refuse_overlap and mode == "overwrite":
        check_no_overlap(df, path)
    out = csv_safe(df)
    options: dict[str, str] = {"header": str(header).lower(), "sep": sep}
    if lossless:
        hits = _marker_hits(df, null_marker)
        if hits is not None and df.where(hits).limit(1).count() > 0:
            raise NullMarkerInData(f"a text value equals the NULL marker {null_marker!r}")
        options.update(lossless_options(null_marker))
        options.pop("multiLine")
    elif len(out.columns) == 1:
        out = out.select(lone_field(out, out.columns[0]))
    if single_file:
        out = out.coalesce(1) if staged else out.repartition(1)
    out.write.mode(mode).options(**options).csv(path)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    *,
    header: bool = True,
    sep: str = ",",
    lossless: bool = False,
    null_marker: str = DEFAULT_NULL_MARKER,
) -> DataFrame:
    """Parse an extract back with the writer's options and the known schema."""
    options: dict[str, str] = {"header": str(header).lower(), "sep": sep, "multiLine": "true"}
    if lossless:
        options.update(lossless_options(null_marker, reading=True))
    text = spark.read.options(**options).schema(csv_text_schema(schema)).csv(path)
    return from_csv_safe(text, schema)


def _record_ends(lines: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per run of lines: records ending in it if it begins outside or inside quotes, and whether it flips that."""
    for run, batch in enumerate(lines):
        for (file, start), part in batch.groupby(["file", "start"]):
            flipped = part["quotes"].cumsum() % 2 == 1
            ends = [int((part["filled"] & (flipped == inside)).sum()) for inside in (False, True)]
            yield pd.DataFrame([(file, start, run, *ends, int(flipped.iloc[-1]))])


def count_csv_records(spark: SparkSession, path: str, *, header: bool = True, sep: str = ",") -> DataFrame:
    """Records in every part file of a folder of default CSV text (header excluded).

    A line break ends a record unless it lies inside quotes, whatever ``sep`` is.  Each task counts
    the ends in its part of a file for both cases; the quotes before that part
    then tell which count holds.  So a single large file is read by many tasks.
    """
    quotes = F.length(F.regexp_replace(F.regexp_replace("value", r"\\.", ""), '[^"]', ""))
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        quotes.alias("quotes"),
        (F.col("value") != "").alias("filled"),
    )
    runs = lines.mapInPandas(
        _record_ends, "file string, start long, run long, outside long, inside long, flips long"
    )
    earlier = Window.partitionBy("file").orderBy("start", "run").rowsBetween(Window.unboundedPreceding, -1)
    is_inside = F.coalesce(F.sum("flips").over(earlier), F.lit(0)) % 2 == 1
    ends = runs.select("file", F.when(is_inside, F.col("inside")).otherwise(F.col("outside")).alias("n"))
    per_file = ends.groupBy("file").agg(F.sum("n").alias("n"))
    records = F.greatest(F.col("n") - int(header), F.lit(0))
    return per_file.agg(F.coalesce(F.sum(records), F.lit(0)).alias("n_records"))


def part_files(spark: SparkSession, path: str) -> DataFrame:
    """The part files of an output folder (paths only; contents are not read)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .load(path)
        .select("path", "length")
    )


def write_text_records(records: DataFrame, path: str, *, single_file: bool = False, mode: str = "overwrite") -> None:
    """Write one rendered record per row; records end with a blank line between them."""
    out = records.select(F.col(records.columns[0]).alias("value"))
    if single_file:
        out = out.repartition(1)
    out.write.mode(mode).option("lineSep", "\n").text(path)
