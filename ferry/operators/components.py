"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ferry.workspace import stored


def _towards_smallest(links: DataFrame, own: bool) -> DataFrame:
    """Link the neighbours of each node (``a``) to the smallest of them, or to the node if smaller."""
    smallest = F.min("b")
    lowest = links.groupBy("a").agg(F.least(smallest, "a" if own else smallest).alias("low"))
    # Merged, as links take far more memory than their compressed files suggest.
    return links.join(lowest.hint("merge"), "a")


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for the nodes of ``links`` (a, b).

    Every round replaces the links by shorter ones to smaller nodes, without
    ever joining two sides of a node's neighbourhood, until only stars are
    left.  The number of rounds grows with the logarithm of the longest path.
    Links to null or to the node itself say nothing and are dropped.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = stored(edges.distinct(), "links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outer = _towards_smallest(both, own=True).where("b > a")
        outer = outer.select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        inner = _towards_smallest(outer, own=False)
        inner = inner.select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = stored(inner.where("a <> b").distinct(), "links")
