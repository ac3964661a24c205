"""Text expressions: labelled records, folded country names and folder keys."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The Unicode White_Space characters: tab, line feed, vertical tab, form feed,
# carriage return, space, next line, no-break space, ogham space mark, en quad
# to hair space (U+2000-U+200A), line and paragraph separators, narrow
# no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def fold(text: str | None) -> str | None:
    """Trim Unicode white space, normalise to NFC and case-fold."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text.strip(UNICODE_WHITE_SPACE)).casefold()


def _make_fold_udf():
    """The folding step as an Arrow-batched UDF that carries its own code.

    It is built inside this function so that it ships to Python workers by
    value and needs nothing of this package installed there.
    """
    white_space = UNICODE_WHITE_SPACE

    def fold_series(values: pd.Series) -> pd.Series:
        import unicodedata as ud

        return values.map(
            lambda text: ud.normalize("NFC", text.strip(white_space)).casefold(), na_action="ignore"
        )

    # Folding is deterministic, but the optimizer must not move it: it would
    # push a filter on the folded value below the distinct step, or infer it
    # on the rows a semi-join keeps, and fold every row instead of every
    # distinct value.
    return F.pandas_udf(fold_series, T.StringType()).asNondeterministic()


fold_udf = _make_fold_udf()


def folded_values(df: DataFrame, column: str) -> DataFrame:
    """Each distinct value of ``column`` with its folded form (``value``, ``folded``).

    Folding runs in Python, so it is applied once per distinct value rather
    than once per row; the distinct step is a partial aggregation, so a value
    held by a third of all rows costs one row per partition.
    """
    distinct = df.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return distinct.select("value", fold_udf("value").alias("folded"))


def render_record(columns: Sequence[str]) -> Column:
    """Labelled text of a row: ``name:value`` per column, one per line.

    Values are their plain text (numbers in decimal); null renders as ``null``.
    """
    parts: list[Column] = []
    for name in columns:
        parts += [
            F.lit(f"{name}:"),
            F.coalesce(F.col(name).cast("string"), F.lit("null")),
            F.lit("\n"),
        ]
    return F.concat(*parts)


def render_records(df: DataFrame, columns: Sequence[str] = ("id", "first_name", "last_name")) -> DataFrame:
    """One labelled text record per row (column ``record``)."""
    return df.select(render_record(columns).alias("record"))


def as_strings(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """The columns as text (decimal for numbers, null kept)."""
    columns = list(columns or df.columns)
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])


# Folder keys for values used as partition folders.  Spark stores an empty
# partition value as its null folder, so the empty string, and any value that
# starts with the escape mark, gets one extra mark in front.
FOLDER_KEY_MARK = "~"
# The folder Spark writes null partition values to.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def folder_key(c: Column) -> Column:
    """The partition-folder value for a text value (null stays null)."""
    needs_mark = c.isin("", NULL_FOLDER) | c.startswith(FOLDER_KEY_MARK)
    return F.when(needs_mark, F.concat(F.lit(FOLDER_KEY_MARK), c)).otherwise(c)


def from_folder_key(c: Column) -> Column:
    """The text value a partition-folder value stands for."""
    return F.when(c.startswith(FOLDER_KEY_MARK), c.substr(F.lit(2), F.length(c))).otherwise(c)


def folder_key_literal(value: str | None) -> str | None:
    if value is None:
        return None
    if value in ("", NULL_FOLDER) or value.startswith(FOLDER_KEY_MARK):
        return FOLDER_KEY_MARK + value
    return value


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the day of a timestamp."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)) * F.lit(86_400_000_000))
