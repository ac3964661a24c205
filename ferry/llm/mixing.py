"""Mix sources to target weights by choosing how often each document is taken.

Every document of a source gets the same expected number of copies.  Its whole
part is taken as it is; the fractional parts are rounded in dependent pairs: of
two documents one hands words to the other, at random and without bias, until
one of them is whole.  The words expected from a source thus stay the same at
every step.  Blocks of documents are rounded in parallel; what each leaves
open meets in the next level of a tree, up to one document for each source.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ferry.workspace import stored

WORD = r"[^\x20\x09-\x0D]+"
CYCLE = (3.0, 1.0, 2.0)
BLOCK_ROWS = 20_000
TRIES, NEAR = 32, 0.002


def word_count(text: str | Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, order: str) -> DataFrame:
    """Add ``number``, the position by ``order`` from 0, nulls last, without one task seeing all rows."""
    last = F.col(order).asc_nulls_last()
    parts = stored(df.repartitionByRange(last).withColumn("part", F.spark_partition_id()), "ranges")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        parts.groupBy("part")
        .count()
        .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = F.row_number().over(Window.partitionBy("part").orderBy(last))
    return (
        parts.join(offsets, "part")
        .withColumn("number", F.col("offset") + within - 1)
        .drop("part", "offset")
    )


def source_targets(sources: DataFrame, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to each ``source`` with its ``source_size``.

    Weights follow ``CYCLE`` by source name.  All targets sum to ``share``
    times all sizes; none is above ``most`` times its source's size, and what
    that cuts off goes to the others by weight.
    """
    cycle = F.array(*map(F.lit, CYCLE))
    weighted = numbered(sources, "source").withColumn(
        "weight", F.get(cycle, (F.col("number") % len(CYCLE)).cast("int"))
    )
    weighted = stored(weighted.drop("number"), "source-weights")
    level, full = 0.0, -1
    while True:
        is_full = F.col("weight") * level >= most * F.col("source_size")
        total, capped, open_weight, now_full = weighted.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, most * F.col("source_size")).otherwise(0.0)),
            F.sum(F.when(is_full, 0.0).otherwise(F.col("weight"))),
            F.count_if(is_full),
        ).first()
        if not total or not open_weight or now_full == full:
            break
        level, full = (share * total - capped) / open_weight, now_full
    target = F.least(F.col("weight") * level, most * F.col("source_size"))
    return weighted.withColumn("target", target).drop("weight")


def round_in_pairs(sizes: np.ndarray, parts: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Round fractional ``parts`` so that ``sum(sizes * parts)`` stays; at most one stays open."""
    parts = parts.tolist()
    sizes, draws = sizes.tolist(), draws.tolist()
    held = None
    for i, size in enumerate(sizes):
        if not 0.0 < parts[i] < 1.0:
            continue
        if size == 0:
            parts[i] = 0.0
            continue
        if held is None:
            held = i
            continue
        a, b = held, i
        to_a = min(sizes[a] * (1 - parts[a]), size * parts[b])
        to_b = min(sizes[a] * parts[a], size * (1 - parts[b]))
        moved = to_a if draws[i] * (to_a + to_b) < to_b else -to_b
        for k, words in ((a, moved), (b, -moved)):
            parts[k] += words / sizes[k]
            if min(parts[k], 1 - parts[k]) < 1e-9:
                parts[k] = float(round(parts[k]))
        held = next((k for k in (a, b) if 0.0 < parts[k] < 1.0), None)
    return np.array(parts)


def _round_block(block: pd.DataFrame) -> pd.DataFrame:
    """Round one block; draw again while the document left open is large for the block."""
    block = block.sort_values(["size", "draw", "key"], ascending=[False, True, True])
    sizes, parts, draws = (block[name].to_numpy() for name in ("size", "part", "draw"))
    best, least = parts, np.inf
    for shift in range(TRIES):
        tried = round_in_pairs(sizes, parts, (draws + shift / TRIES) % 1.0)
        left = (sizes * np.minimum(tried, 1 - tried)).sum()
        if left < least:
            best, least = tried, left
        if least <= NEAR * (sizes * parts).sum():
            break
    return block.assign(part=best)


def rounded(shares: DataFrame, seed: int) -> DataFrame:
    """Round ``part`` of each row (key, source, size, part, whole ...) to 0 or 1, within sources."""
    most = shares.groupBy("source").count().agg(F.max("count")).first()[0] or 0
    blocks = max(1, math.ceil(most / BLOCK_ROWS))
    open_rows, closed, level = shares, [], 0
    while True:
        spread = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(blocks))
        draw = F.pmod(F.xxhash64("key", F.lit(seed + 1 + level)), F.lit(1 << 52)) / float(1 << 52)
        drawn = open_rows.withColumn("draw", draw.cast(DoubleType())).withColumn("block", spread)
        done = drawn.groupBy("source", "block").applyInPandas(_round_block, drawn.schema)
        done = stored(done.drop("draw", "block"), "rounded")
        if blocks == 1:
            break
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        closed.append(done.where(~is_open))
        open_rows, blocks, level = done.where(is_open), math.ceil(blocks / BLOCK_ROWS), level + 1
    result = done.withColumn("part", F.round("part"))
    for more in closed:
        result = result.unionByName(more)
    return result


def mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """How often to take each document of ``docs`` (key, source, size).

    Adds ``source_size``, ``target`` (both of its source) and ``copies``.  One
    row per input row; null sources form one source, sizes are 0 or more.  The
    result depends on the rows only, not on their order or partitions.
    """
    docs = stored(docs.select("key", "source", "size"), "sizes")
    sources = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources, share, most).withColumnRenamed("source", "_source")
    kind = docs.schema["key"].dataType
    copies = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    shares = (
        docs.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("key", F.col("key").cast("string"))
        .withColumn("whole", F.floor(copies))
        .withColumn("part", copies - F.floor(copies))
    )
    return rounded(shares, seed).select(
        F.col("key").cast(kind).alias("key"),
        "source",
        "size",
        "source_size",
        "target",
        (F.col("whole") + F.col("part")).cast("long").alias("copies"),
    )


def take_mix(docs: DataFrame, share: float = 1.5, most: float = 2.0, seed: int = 7) -> DataFrame:
    """The documents as the mix takes them: left out, once, or repeated.

    Columns stay as they are; equal rows are told apart by their number only.
    """
    row_hash = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)).alias("hash")
    keyed = docs.select(F.struct("*").alias("row"), row_hash)
    sizes = docs.select(row_hash.alias("key"), "source", word_count("text").alias("size"))
    taken = (
        mix(sizes, share, most, seed)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list("copies"), asc=False).alias("copies"))
        .where(F.col("copies")[0] > 0)
    )
    nth = F.row_number().over(Window.partitionBy("hash").orderBy("hash"))
    copies = F.get("copies", F.col("nth") - 1).cast("int")
    return (
        keyed.withColumn("nth", nth)
        .join(taken, F.col("hash") == F.col("key"))
        .select("row", F.explode(F.array_repeat(F.lit(1), copies)).alias("again"))
        .select("row.*")
    )
