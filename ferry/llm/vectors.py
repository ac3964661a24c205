"""Near-duplicate embeddings: Euclidean locality-sensitive hashing, then exact cosines.

Vectors of length one are projected on random directions and the projections cut
into steps of one width; vectors that agree in all steps of a table share a
bucket.  Close vectors meet in at least one of the tables, and each pair that
meets is compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ferry.operators.components import components
from ferry.workspace import stored

WIDTH, SEED = 2.0, 11
# A pair at cosine 0.95 shares a step of width 2 with probability 0.87, unrelated
# vectors with 0.49.
CLOSE, CHANCE = 0.87, 0.49
# The low bits of a bucket hold the number of its table.
TABLE_BITS = 4095
# Buckets above this size are compared in blocks by several tasks.
BLOCK_ROWS = 2_000
PROJECTED_AT_ONCE = 2_000_000

FOUND = StructType(
    [StructField("node", LongType()), StructField("root", LongType()), StructField("links", LongType())]
)


class Tables(NamedTuple):
    """How many tables there are, and how many projections each has."""

    number: int = 100
    projections: int = 20


def tables_for(rows: int) -> Tables:
    """Tables that find a pair at cosine 0.95 with probability 0.998, whatever the number of rows.

    More rows need more projections, or the chance meetings of each row would grow with the
    table; more projections need more tables, or close pairs would be missed.
    """
    more = max(0, math.ceil(math.log(max(rows, 1) / 60_000) / math.log(CLOSE / CHANCE)))
    return Tables(math.ceil(Tables().number / CLOSE**more), Tables().projections + more)


@lru_cache(maxsize=4)
def _projections(width: int, tables: Tables) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Directions, offsets and hash factors for vectors of one width."""
    rng = np.random.default_rng([SEED, width])
    steps = tables.number * tables.projections
    return (
        rng.standard_normal((width, steps)),
        rng.uniform(0, WIDTH, steps),
        rng.integers(1, 1 << 62, tables.projections, dtype=np.int64) * 2 + 1,
    )


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision and without overflow."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def bucket_keys(vectors: np.ndarray, tables: Tables, first: int | None = None) -> np.ndarray:
    """The buckets of unit vectors in all tables, or the ``first`` ones, one column each."""
    directions, offsets, mix = _projections(vectors.shape[1], tables)
    number = tables.number if first is None else first
    used = number * tables.projections
    steps = np.floor((vectors @ directions[:, :used] + offsets[:used]) / WIDTH).astype(np.int64)
    mixed = (steps.reshape(-1, number, tables.projections) * mix).sum(2)
    return mixed & ~TABLE_BITS | np.arange(number)


def _buckets(tables: Tables):
    at_once = max(1, PROJECTED_AT_ONCE // (tables.number * tables.projections))

    @F.pandas_udf(ArrayType(LongType()))
    def buckets(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for vectors in batches:
            keys = np.empty(len(vectors), object)
            for at in vectors.groupby(vectors.map(len)).indices.values():
                for part in np.split(at, range(at_once, len(at), at_once)):
                    for i, row in zip(part, bucket_keys(unit(np.stack(vectors.to_numpy()[part])), tables)):
                        keys[i] = row
            yield pd.Series(keys)

    return buckets


def new_links(
    vectors: np.ndarray, tables: Tables, table: int, cut: int, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows at ``threshold`` or above that met in no earlier table.

    With a ``cut`` only pairs between the rows before and from it are compared.
    """
    i, j = np.nonzero(vectors[: cut or None] @ vectors[cut:].T >= threshold)
    j += cut
    i, j = i[i < j], j[i < j]
    if len(i) and table:
        linked, places = np.unique(np.concatenate([i, j]), return_inverse=True)
        a, b = places.reshape(2, -1)
        for keys in bucket_keys(vectors[linked], tables, table).T:
            new = keys[a] != keys[b]
            i, j, a, b = i[new], j[new], a[new], b[new]
    return i, j


def summed_links(i: np.ndarray, j: np.ndarray, nodes: np.ndarray, copies: np.ndarray) -> pd.DataFrame:
    """For each linked node its number of partners and the smallest node that links lead to."""
    links = np.bincount(i, copies[j], len(nodes)) + np.bincount(j, copies[i], len(nodes))
    roots = nodes.copy()
    while True:
        before = roots.copy()
        np.minimum.at(roots, i, before[j])
        np.minimum.at(roots, j, before[i])
        if (roots == before).all():
            break
    linked = links > 0
    return pd.DataFrame(
        {"node": nodes[linked], "root": roots[linked], "links": links[linked].astype(np.int64)}
    )


BLOCK = ["bucket", "width", "low", "high"]


def _compare_blocks(tables: Tables, threshold: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows sorted by block; the last block of a batch may go on in the next."""
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            marks = rows[BLOCK].to_numpy()
            begins = np.flatnonzero(np.r_[True, (marks[1:] != marks[:-1]).any(1)])
            yield from compare(rows.iloc[: begins[-1]], begins)
            rest = rows.iloc[begins[-1] :]
        if rest is not None:
            yield from compare(rest, np.array([0, len(rest)]))

    def compare(rows: pd.DataFrame, begins: np.ndarray) -> Iterator[pd.DataFrame]:
        marks, sides = rows[BLOCK].to_numpy(), rows["side"].to_numpy()
        nodes, copies, vectors = (rows[name].to_numpy() for name in ("node", "copies", "vector"))
        for begin, end in zip(begins[:-1], begins[1:]):
            bucket, _, low, high = marks[begin]
            cut = int((sides[begin:end] == 0).sum()) if low != high else 0
            if end - begin < 2 or low != high and cut in (0, end - begin):
                continue
            block = unit(np.stack(vectors[begin:end]))
            i, j = new_links(block, tables, int(bucket & TABLE_BITS), cut, threshold)
            if len(i):
                yield summed_links(i, j, nodes[begin:end], copies[begin:end])

    return run


def near_duplicates(
    rows: DataFrame, key: str = "vec_id", vector: str = "embedding", threshold: float = 0.95
) -> DataFrame:
    """``key``, ``n_links``, ``component_id`` and ``kept`` for every row.

    Rows link when their cosine is at least ``threshold``; ``n_links`` counts
    the other rows linked directly, ``component_id`` is the smallest key
    reachable.  Vectors that are null, empty or zero or hold null or non-finite
    numbers link with nothing, nor do vectors of different lengths.  Equal
    vectors are compared once and counted as often as they occur.
    """
    v = F.col("vector")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))
    rows = rows.select(F.col(key).alias("key"), F.col(vector).alias("vector")).withColumn(
        "node", F.when(usable, F.xxhash64("vector"))
    )
    members = rows.select("key", "node")
    classes = (
        rows.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("copies"))
    )
    tables = tables_for(rows.count())
    hashed = stored(classes.withColumn("keys", _buckets(tables)("vector")), "vector-buckets")
    listed = hashed.select("node", F.explode("keys").alias("bucket"))
    sizes = listed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    # Only rows that meet another take their vector along.
    meeting = listed.join(sizes, "bucket").join(hashed.drop("keys"), "node")
    blocks = (
        meeting.withColumn("chunks", F.ceil(F.col("size") / BLOCK_ROWS))
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("chunks") - 1).cast("int"))))
        .select(
            "bucket",
            F.size("vector").alias("width"),
            F.least("own", "other").alias("low"),
            F.greatest("own", "other").alias("high"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
            "node",
            "copies",
            "vector",
        )
    )
    found = (
        blocks.repartition(*BLOCK)
        .sortWithinPartitions(*BLOCK, "side")
        .mapInPandas(_compare_blocks(tables, threshold), FOUND)
    )
    found = stored(found, "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        hashed.select("node", "copies")
        .join(links, "node", "left")
        .join(groups, "node", "left")
        .select(
            "node",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    labelled = members.join(named, "node", "left")
    names = labelled.groupBy("component").agg(F.min("key").alias("component_id"))
    names = names.where("component IS NOT NULL")
    component = F.when(F.col("component").isNull(), F.col("key")).otherwise(F.col("component_id"))
    return labelled.join(names, "component", "left").select(
        F.col("key").alias(key),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )
