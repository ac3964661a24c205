"""A Merkle tree over the rows of a dataset, and what it becomes when rows change.

Every row is a leaf; leaves stand in order within branches (such as languages),
two neighbours make a node, and the roots of the branches make the tree's root
in the same way.

Trees are cut into aligned blocks of leaves, each small enough for one task.
Blocks are hashed side by side and their roots are the leaves of the next, much
smaller level.  Nodes never change: a changed leaf makes a new version of the
tree, which copies only the nodes above that leaf, first those of its block and
then those of the upper levels, and shares all others with the first version.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from ferry.workspace import stored

HEIGHT = 8  # levels of nodes in a block, so a block has 256 leaves
NODES = "branch string, position long, digest string, size long"
PLACED = "branch string, position long, siblings array<string>, subroot string, root string"


def digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of the values: ``-`` for null, else its length in UTF-8 bytes, a colon and the value."""
    texts = [column.cast("string") for column in columns]
    sized = (F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts)
    return F.sha2(F.concat(*(F.coalesce(one, F.lit("-")) for one in sized)), 256)


def block_levels(leaves: list[str], size: int, height: int) -> list[list[str]]:
    """The nodes of a block, level by level; ``size`` is the number of leaves of its whole tree.

    The last block of a tree may be short; it still rises as high as the others.
    """
    levels = [leaves]
    for _ in range(min(height, (size - 1).bit_length())):
        below = levels[-1]
        levels.append([digest(below[at : at + 2]) for at in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """For each level the sibling on the left and the one on the right; empty where there is none."""
    found = []
    for level in levels[:-1]:
        right = level[at + 1] if at % 2 == 0 and at + 1 < len(level) else ""
        found += [level[at - 1] if at % 2 else "", right]
        at //= 2
    return found


def copied_path(leaf: str, beside: list[str]) -> list[str]:
    """The nodes above a leaf, up to the root, in the version that holds this leaf."""
    path = []
    for left, right in zip(beside[::2], beside[1::2]):
        leaf = digest((left, leaf, right))
        path.append(leaf)
    return path


def ranked(rows: DataFrame, within: str, order: list[str]) -> DataFrame:
    """Store ``rows`` with their ``position`` among those of equal ``within``, and its ``size``.

    The rows are sorted in parallel; only one count per part and group is summed up in order.
    """
    placed = rows.repartitionByRange(within, *order).sortWithinPartitions(within, *order)
    placed = stored(placed.withColumn("row", F.monotonically_increasing_id()), "tree-order")
    part = F.shiftright("row", 33).alias("part")
    counts = placed.groupBy(within, part).agg(F.count("*").alias("rows"), F.min("row").alias("first"))
    group = Window.partitionBy(within)
    before = F.sum("rows").over(group.orderBy("part")) - F.col("rows") - F.col("first")
    counts = counts.select(within, "part", before.alias("shift"), F.sum("rows").over(group).alias("size"))
    return (
        placed.withColumn("part", F.shiftright("row", 33))
        .join(counts, [within, "part"])
        .withColumn("position", F.col("row") + F.col("shift"))
        .drop("row", "part", "shift")
    )


def rise(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` and the roots of their blocks, level by level, until each branch has one root."""

    def block_root(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        size = int(block["size"].iloc[0])
        root = block_levels(block["digest"].tolist(), size, height)[-1][0]
        return pd.DataFrame([(key[0], key[1], root, -(-size >> height))], columns=["branch", "position", "digest", "size"])

    levels = [nodes]
    while (levels[-1].agg(F.max("size")).first()[0] or 1) > 1:
        levels.append(stored(in_blocks(levels[-1], height).applyInPandas(block_root, NODES), "tree-level"))
    return levels


def descend(levels: list[DataFrame], top: DataFrame, height: int) -> DataFrame:
    """What lies beside the path to the root from each node of the first of ``levels``.

    ``top`` says this of the level above the last one; each step down adds the
    siblings within a block.
    """

    def place(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        tree = Block(nodes, above, height)
        rows = [
            (branch, position, tree.beside(at), tree.subroot, tree.root)
            for at, (branch, position) in enumerate(tree.nodes[["branch", "position"]].to_numpy())
        ]
        return pd.DataFrame(rows, columns=["branch", "position", "siblings", "subroot", "root"])

    for level in reversed(levels):
        top = in_blocks(level, height).cogroup(top.groupBy("branch", "position")).applyInPandas(place, PLACED)
    return top


def in_blocks(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("block", F.shiftright("position", height)).groupBy("branch", "block")


class Block:
    """A block of a tree together with what lies above it."""

    def __init__(self, nodes: pd.DataFrame, above: pd.DataFrame, height: int) -> None:
        self.nodes = nodes.sort_values("position")
        self.levels = block_levels(self.nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height)
        upper = above.iloc[0]
        self.upper, self.subroot, self.root = list(upper["siblings"]), upper["subroot"], upper["root"]

    def beside(self, at: int) -> list[str]:
        return siblings(self.levels, at) + self.upper


def versions(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """The tree over ``leaves``, and the version that each changed leaf makes.

    ``leaves`` has ``key``, ``branch``, ``digest`` and ``changed``: the digest
    that the leaf has in its own version, equal to ``digest`` if it stays.
    Branches are texts or null and stand in order of their bytes, null first.
    Leaves stand in order of ``key`` and, where keys are equal, of ``digest``.

    Per leaf: ``key``, ``leaf``, its branch's ``subroot``, the ``root``, the
    ``siblings`` beside its path up to the root (two for each level, left and
    right, empty where there is none), and ``copied``, the nodes that its
    version copies, from the lowest up to the root, and ``version_root``.  A
    tree of one leaf copies nothing: its root is the leaf.
    """
    named = leaves.select(
        "key", F.coalesce(F.concat(F.lit("="), "branch"), F.lit("")).alias("branch"), "digest", "changed"
    )
    placed = ranked(stored(named, "tree-leaves"), "branch", ["key", "digest", "changed"])
    branches = rise(placed, height)

    roots = branches[-1].select(F.lit("").alias("tree"), "branch", F.col("digest"))
    roots = stored(ranked(roots, "tree", ["branch"]), "tree-branches")
    trunk = rise(roots.select(F.col("tree").alias("branch"), "position", "digest", "size"), height)
    none = F.array().cast("array<string>").alias("siblings")
    root = F.col("digest").alias("root")
    top = trunk[-1].select("branch", "position", none, F.lit("").alias("subroot"), root)
    above = descend(trunk[:-1], top, height).select("position", "siblings", "root")
    above = roots.join(above, "position").select(
        "branch", F.lit(0).cast("long").alias("position"), "siblings", F.col("digest").alias("subroot"), "root"
    )
    above = stored(descend(branches[1:-1], above, height), "tree-paths") if len(branches) > 1 else above

    def prove(nodes: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        tree = Block(nodes, above, height)
        rows = []
        for at, (key, leaf, changed) in enumerate(tree.nodes[["key", "digest", "changed"]].to_numpy()):
            beside = tree.beside(at)
            copied = copied_path(changed, beside)
            rows.append((key, leaf, tree.subroot, tree.root, beside, copied, [changed, *copied][-1]))
        return pd.DataFrame(rows, columns=columns)

    columns = ["key", "leaf", "subroot", "root", "siblings", "copied", "version_root"]
    types = ["string"] * 4 + ["array<string>"] * 2 + ["string"]
    schema = ", ".join(f"{name} {kind}" for name, kind in zip(columns, types))
    # Numbers with nulls would pass through pandas as floats, so keys go there as text.
    texts = in_blocks(placed.withColumn("key", F.col("key").cast("string")), height)
    proved = texts.cogroup(above.groupBy("branch", "position")).applyInPandas(prove, schema)
    return proved.withColumn("key", F.col("key").cast(leaves.schema["key"].dataType))
