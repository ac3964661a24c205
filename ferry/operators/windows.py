"""Ordered computations within a key that stay parallel when one key is huge.

A window partitioned by a key sends every row of that key to one task.  When
a key may hold a large share of all rows (a default id, a hot country), the
key is cut into ordered pieces first:

1. rows per key are counted (a partial aggregate);
2. keys above ``max_rows`` get split points at approximate quantiles of the
   ordering column (a mergeable sketch per hot key);
3. each row gets the piece its ordering value falls in; equal values always
   share a piece, and pieces of one key follow each other in order;
4. the window runs per (key, piece), and the value that crosses a piece
   boundary is carried from a table with one row per piece of a hot key.

Only hot keys are cut.  The table of hot keys has at most ``rows /
max_rows`` entries and the pieces of all hot keys number at most
``2 * rows / max_rows``: bounds that make broadcasting both safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_ROWS = 2_000_000
DEFAULT_PIECES = 256

PIECE = "__piece"
HOT = "__hot"


def with_pieces(
    df: DataFrame, key: str, order: str, *, max_rows: int = DEFAULT_MAX_ROWS, pieces: int = DEFAULT_PIECES
) -> DataFrame:
    """``df`` with ``__piece`` (0 for ordinary keys) and ``__hot`` (whether the key was cut).

    A hot key with n rows gets ``min(pieces, ceil(n / max_rows))`` pieces, so
    the pieces of all hot keys together number at most ``2 * rows / max_rows``.
    """
    grid = [i / pieces for i in range(1, pieces)]
    hot_keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > F.lit(max_rows))
    n_pieces = F.least(F.lit(pieces), F.ceil(F.col("__n") / F.lit(max_rows)).cast("int"))
    step = F.lit(float(pieces)) / n_pieces
    hot = (
        df.join(F.broadcast(hot_keys.select(key)), key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("__n"), F.percentile_approx(order, grid, 10 * pieces).alias("__grid"))
        .select(
            key,
            F.array_distinct(
                F.transform(
                    F.sequence(F.lit(1), n_pieces - 1),
                    lambda i: F.element_at(F.col("__grid"), F.floor(i * step).cast("int")),
                )
            ).alias("__cuts"),
        )
    )
    joined = df.join(F.broadcast(hot), key, "left")
    piece = F.coalesce(F.size(F.filter("__cuts", lambda cut: cut <= F.col(order))), F.lit(0))
    return joined.withColumn(PIECE, piece).withColumn(HOT, F.col("__cuts").isNotNull()).drop("__cuts")


def _piece_window(key: str, order: str) -> Window:
    return Window.partitionBy(key, PIECE).orderBy(order)


def next_value(
    df: DataFrame, key: str, order: str, out: str, *, max_rows: int = DEFAULT_MAX_ROWS, pieces: int = DEFAULT_PIECES
) -> DataFrame:
    """Each row with the next greater ``order`` value of its key (null for the last).

    Rows must be distinct on (key, order).
    """
    cut = with_pieces(df, key, order, max_rows=max_rows, pieces=pieces)
    local = cut.withColumn(out, F.lead(order).over(_piece_window(key, order)))
    firsts = cut.where(F.col(HOT)).groupBy(key, PIECE).agg(F.min(order).alias("__first"))
    carry = firsts.select(
        key, PIECE, F.lead("__first").over(Window.partitionBy(key).orderBy(PIECE)).alias("__carry")
    )
    return local.join(F.broadcast(carry), [key, PIECE], "left").select(
        *df.columns, F.coalesce(F.col(out), F.col("__carry")).alias(out)
    )


def max_before(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    out: str,
    *,
    order_number: Column | None = None,
    max_rows: int = DEFAULT_MAX_ROWS,
    pieces: int = DEFAULT_PIECES,
) -> DataFrame:
    """Each row with the greatest ``value`` among rows of its key with a strictly smaller ``order``.

    ``order_number`` is ``order`` as a number (for the range frame); by
    default ``order`` itself.
    """
    number = order_number if order_number is not None else F.col(order)
    cut = with_pieces(df, key, order, max_rows=max_rows, pieces=pieces).withColumn("__num", number)
    earlier = (
        Window.partitionBy(key, PIECE).orderBy("__num").rangeBetween(Window.unboundedPreceding, -1)
    )
    local = cut.withColumn("__local", F.max(value).over(earlier))
    piece_max = cut.where(F.col(HOT)).groupBy(key, PIECE).agg(F.max(value).alias("__piece_max"))
    carry = piece_max.select(
        key,
        PIECE,
        F.max("__piece_max")
        .over(Window.partitionBy(key).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1))
        .alias("__carry"),
    )
    return local.join(F.broadcast(carry), [key, PIECE], "left").select(
        *df.columns, F.greatest(F.col("__local"), F.col("__carry")).alias(out)
    )
