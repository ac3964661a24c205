"""Pack tokenized documents into training sequences of one length with little padding.

Each task keeps a fixed number of open sequences.  A piece goes to the open
sequence it fills best; when it fits none, the fullest is finished and a new one
begins.  The sequences still open at the end of all tasks are merged the same way.
"""

from __future__ import annotations

import base64
import json
import os
import re
import sys
from array import array
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from itertools import islice

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ferry.workspace import stored

# The split pattern of the tokenizer's vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space at either end of a text or beside other white space.
ODD_SPACE = re.compile(r" (?:\s|\Z|(?<!\S ))")
CACHED_CHUNKS = 300_000
ID_BYTES = 4
FRAME_ROWS = 500  # rows handed on at once; each holds up to a whole sequence

PIECE = [
    StructField("key", StringType()),
    StructField("start", LongType()),
    StructField("length", LongType()),
    StructField("ids", BinaryType()),
    StructField("doc_tokens", LongType()),
]
PLACED = StructType(
    [
        *PIECE,
        StructField("task", IntegerType()),
        StructField("number", LongType()),
        StructField("offset", LongType()),
        StructField("filled", LongType()),
        StructField("open", IntegerType()),
    ]
)


def packed_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian 32-bit integers."""
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


class Chunks(dict):
    """Packed ids of chunks of text seen before, each encoded with ``prefix`` in front."""

    def __init__(self, encode: Callable[[str], list[int]], prefix: str) -> None:
        super().__init__()
        self.encode, self.prefix = encode, prefix

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        ids = self[chunk] = packed_ids(self.encode(self.prefix + chunk))
        return ids


class Encoder:
    """Packed token ids of texts; frequent words are encoded once."""

    def __init__(self, folder: str, name: str) -> None:
        import tiktoken

        with open(os.path.join(folder, f"{name}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        with open(os.path.join(folder, f"{name}.json"), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        encoding = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.encode = encoding.encode_ordinary
        self.added = {token: packed_ids([id_]) for token, id_ in added.items()}
        self.special = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.first, self.others = Chunks(self.encode, ""), Chunks(self.encode, " ")

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens.

        A single space between two words always begins a token, so the chunks
        between such spaces are encoded on their own.
        """
        if ODD_SPACE.search(text):
            return packed_ids(self.encode(text))
        first, *others = text.split(" ")
        return self.first[first] + b"".join(map(self.others.__getitem__, others))

    def __call__(self, text: str) -> bytes:
        parts = self.special.split(text) if self.special else [text]
        return b"".join(self.added.get(part) or self.plain(part) for part in parts if part)


class OpenSequences:
    """A fixed number of sequences being filled, best fit first."""

    def __init__(self, length: int, limit: int, task: int) -> None:
        self.length, self.limit, self.task = length, limit, task
        self.by_fill: list[tuple[int, int]] = []  # (tokens so far, number), ascending
        self.pieces: dict[int, list[tuple]] = {}
        self.begun = 0

    def finish(self, fill: int, number: int, is_open: bool = False) -> list[tuple]:
        rows, offset = [], 0
        for piece in self.pieces.pop(number):
            rows.append((*piece, self.task, number, offset, fill, int(is_open)))
            offset += piece[2]
        return rows

    def add(self, pieces: list[tuple]) -> list[tuple]:
        """Place pieces that stay together; returns the rows of a sequence that this finishes."""
        done, size = [], sum(piece[2] for piece in pieces)
        at = bisect_left(self.by_fill, (self.length - size + 1, -1)) - 1
        if at >= 0:
            fill, number = self.by_fill.pop(at)
        else:
            if len(self.by_fill) >= self.limit:
                done = self.finish(*self.by_fill.pop())
            fill, number, self.begun = 0, self.begun, self.begun + 1
            self.pieces[number] = []
        self.pieces[number] += pieces
        if fill + size == self.length:
            return done + self.finish(self.length, number)
        insort(self.by_fill, (fill + size, number))
        return done

    def rest(self) -> list[tuple]:
        rows = [row for sequence in self.by_fill for row in self.finish(*sequence, is_open=True)]
        self.by_fill = []
        return rows


def pieces_of(key: str, ids: bytes, length: int) -> Iterator[tuple]:
    """A document's ids cut into whole sequences and a remainder."""
    step, total = length * ID_BYTES, len(ids) // ID_BYTES
    for at in range(0, len(ids), step):
        piece = ids[at : at + step]
        yield key, at // ID_BYTES, len(piece) // ID_BYTES, piece, total


def in_frames(rows: Iterator[tuple]) -> Iterator[pd.DataFrame]:
    """Placed pieces in small frames, so that a task holds few finished sequences at once."""
    columns = [field.name for field in PLACED]
    while some := list(islice(rows, FRAME_ROWS)):
        yield pd.DataFrame(some, columns=columns)


def pack(
    docs: DataFrame,
    tokenizer_dir: str,
    tokenizer: str = "byte_bpe_50k",
    key: str = "doc_id",
    text: str = "text",
    length: int = 2048,
    end_id: int = 1,
    open_sequences: int = 64,
) -> DataFrame:
    """The pieces of each document of ``docs`` and their places in sequences of ``length`` ids.

    A document is its text's ids and ``end_id``; a null or empty text has the
    end id alone, repeated rows are packed each.  Result: ``key``, ``start``
    (ids before the piece), ``length``, ``ids`` (little-endian 32-bit integers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (gapless from 0).  The ids of
    a sequence's pieces, joined by ``offset``, are the sequence; what it lacks
    to ``length`` is padding.
    """
    end = packed_ids([end_id])

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(tokenizer_dir, tokenizer)
        sequences = OpenSequences(length, open_sequences, TaskContext.get().partitionId())

        def placed() -> Iterator[tuple]:
            for batch in batches:
                for name, body in zip(batch["key"], batch["text"]):
                    for piece in pieces_of(name, encode(body or "") + end, length):
                        yield from sequences.add([piece])
            yield from sequences.rest()

        return in_frames(placed())

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sequences = OpenSequences(length, open_sequences, TaskContext.get().partitionId())

        def merged() -> Iterator[tuple]:
            group, current = [], None
            for batch in batches:
                for row in batch.itertuples(index=False, name=None):
                    if (row[5], row[6]) != current:
                        if group:
                            yield from sequences.add(group)
                        group, current = [], (row[5], row[6])
                    group.append(row[:5])
            if group:
                yield from sequences.add(group)
            yield from sequences.rest()

        return in_frames(merged())

    rows = docs.select(
        F.col(key).cast("string").alias("key"), F.col(text).cast("string").alias("text")
    )
    placed = stored(rows.mapInPandas(place, PLACED), "packed")
    is_open = F.col("open") == 1
    left = placed.where(is_open)
    # Open sequences of 64 tasks meet in one, so their number stays bounded per task.
    groups = max(1, (placed.agg(F.max("task")).first()[0] or 0) // 64)
    merged = (
        left.repartition(groups, F.col("task") % groups)
        .sortWithinPartitions(F.desc("filled"), "task", "number", "offset")
        .mapInPandas(merge, PLACED)
    )
    first = placed.where(~is_open).withColumn("level", F.lit(0))
    kind = docs.schema[key].dataType
    number = F.col("number") + F.col("task") * F.lit(1 << 32) + F.col("level") * F.lit(1 << 62)
    return first.unionByName(merged.withColumn("level", F.lit(1))).select(
        F.col("key").cast(kind).alias(key),
        "start",
        "length",
        "ids",
        "doc_tokens",
        number.alias("sequence_id"),
        "offset",
    )
