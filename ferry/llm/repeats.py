"""Remove passages that already occur earlier in the corpus.

Every window of a fixed number of words gets a Rabin-Karp hash.  Spark brings
equal hashes together, finds where each occurs first, and sends the other
places back to their documents, where overlapping windows merge into the
longest removable intervals.

Hashes travel packed: one row holds many of them.  They are odd-multiplier
polynomials modulo 2**64 over well-mixed word hashes, so two different windows
agree with a probability of about 2**-58.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

BLANKS = b" \t\n\v\f\r"
BLANK = re.compile(b"[ \t\n\v\f\r]")
SLICE_BYTES = 1 << 20  # text hashed at once
BATCH_BYTES = 16 << 20  # text whose windows are compared before they travel
BUCKET_BYTES = 12 << 20  # text per bucket of hashes
GROUP_BYTES = 8 << 20  # text per group of documents that is cleaned together
LAST = (1 << 63) - 1  # stands for a missing document id

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
_RNG = np.random.default_rng(5)
BYTE_VALUES = _RNG.integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
IS_BLANK = np.isin(np.arange(256), list(BLANKS))

PACKED = StructType(
    [
        StructField("bucket", IntegerType()),
        StructField("repeated", BooleanType()),
        StructField("keys", BinaryType()),
        StructField("runs", BinaryType()),
        StructField("hashes", BinaryType()),
    ]
)
INTERVALS = ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))


def powers(base: np.uint64, n: int) -> np.ndarray:
    values = np.full(n, base, np.uint64)
    values[:1] = 1
    return np.cumprod(values)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each start and end, from running sums."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers(BASE, len(values)))])
    return mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(values))[starts])


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word of a text in UTF-8."""
    hashes, places, at = [], [], 0
    while at < len(data):
        stop = BLANK.search(data, at + SLICE_BYTES)
        end = stop.start() if stop else len(data)
        part = np.frombuffer(data, np.uint8, end - at, at)
        blank = np.concatenate([[True], IS_BLANK[part], [True]])
        starts = np.flatnonzero(blank[:-1] & ~blank[1:])
        ends = np.flatnonzero(~blank[:-1] & blank[1:])
        hashes.append(rolling(BYTE_VALUES[part], starts, ends))
        places.append(starts + at)
        at = end
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(places)


def windows(texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, document and first word of every window; words count from the first text on.

    The last array holds the number of words before each text and in all texts.
    """
    encoded = [text.encode() for text in texts]
    hashes, places = word_hashes(b"\n".join(encoded))
    begins = np.cumsum([0, *(len(one) + 1 for one in encoded)])
    offsets = np.searchsorted(places, begins)
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    starts = np.arange(max(0, len(hashes) - size + 1))
    starts = starts[doc[starts] == doc[starts + size - 1]]
    return rolling(hashes, starts, starts + size), starts, offsets


def runs_of(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values begin, and how long they are."""
    begins = np.flatnonzero(np.r_[np.ones(min(1, len(values)), bool), values[1:] != values[:-1]])
    return begins, np.diff(np.r_[begins, len(values)])


def packed(bucket: np.ndarray, repeated: bool, keys: np.ndarray, hashes: np.ndarray) -> list[tuple]:
    """One row per bucket with its hashes and the documents they come from."""
    order = np.lexsort((keys, bucket))
    bucket, keys, hashes = bucket[order], keys[order], hashes[order]
    rows = []
    for begin, length in zip(*runs_of(bucket)):
        own = keys[begin : begin + length]
        first, runs = runs_of(own)
        part = hashes[begin : begin + length]
        values = (own[first].tobytes(), runs.astype(np.uint32).tobytes(), part.tobytes())
        rows.append((int(bucket[begin]), repeated, *values))
    return rows


def unpacked(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Document and hash of each entry of packed rows."""
    keys = np.frombuffer(b"".join(rows["keys"]), np.int64)
    runs = np.frombuffer(b"".join(rows["runs"]), np.uint32)
    return np.repeat(keys, runs), np.frombuffer(b"".join(rows["hashes"]), np.uint64)


def later(keys: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries that are the first of their hash, and entries whose hash has a smaller document."""
    order = np.lexsort((keys, hashes))
    begins, runs = runs_of(hashes[order])
    first = order[begins]
    smallest = np.repeat(keys[first], runs)
    return first, order[keys[order] > smallest]


def slices(keys: np.ndarray, texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Parts of a batch with about ``BATCH_BYTES`` of text each."""
    part = np.cumsum([len(text) for text in texts]) // BATCH_BYTES
    for begin, length in zip(*runs_of(part)):
        yield keys[begin : begin + length], texts[begin : begin + length]


def spread(keys: np.ndarray, groups: int) -> np.ndarray:
    """The group of documents each key belongs to."""
    return (mixed(keys.astype(np.uint64)) % np.uint64(groups)).astype(np.int64)


def remove_repeats(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 20
) -> DataFrame:
    """``key``, ``n_words``, ``n_removed``, ``removed`` and ``kept_text`` of every document.

    A word goes if a window of ``window`` words over it also starts earlier: in
    a document with a smaller ``key`` or further up in the same one.  All
    windows are judged on the texts as they came.  ``removed`` lists the
    longest intervals of removed words (end exclusive), ``kept_text`` has the
    rest joined by single spaces.  Keys are integers; null keys come last, null
    texts have no words, and of rows that share a key neither is earlier.
    """
    rows = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("key"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
    )
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, groups = total // BUCKET_BYTES + 1, total // GROUP_BYTES + 1

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, texts in slices(batch["key"].to_numpy(), batch["text"].tolist()):
                hashes, starts, offsets = windows(texts, window)
                own = np.repeat(keys, np.diff(offsets))[starts]
                first, repeated = later(own, hashes)
                bucket = (hashes[first] % np.uint64(buckets)).astype(np.int64)
                found = packed(bucket, False, own[first], hashes[first])
                # Known repeats only pass through, so any bucket will do for them.
                found += packed(own[repeated] % buckets, True, own[repeated], hashes[repeated])
                yield pd.DataFrame(found, columns=PACKED.names)

    def judged(bucket: pd.DataFrame) -> pd.DataFrame:
        known = unpacked(bucket[bucket["repeated"]])
        keys, hashes = unpacked(bucket[~bucket["repeated"]])
        _, repeated = later(keys, hashes)
        keys = np.concatenate([known[0], keys[repeated]])
        hashes = np.concatenate([known[1], hashes[repeated]])
        return pd.DataFrame(packed(spread(keys, groups), True, keys, hashes), columns=PACKED.names)

    def cleaned(texts: pd.DataFrame, repeated: pd.DataFrame) -> pd.DataFrame:
        found = []
        gone = np.unique(entry(*unpacked(repeated)))
        for keys, part in slices(texts["key"].to_numpy(), texts["text"].tolist()):
            hashes, starts, offsets = windows(part, window)
            doc = np.repeat(np.arange(len(part)), np.diff(offsets))
            goes = np.isin(entry(keys[doc[starts]], hashes), gone)
            order = np.lexsort((starts, hashes, doc[starts]))
            again = (np.diff(hashes[order]) == 0) & (np.diff(doc[starts][order]) == 0)
            goes[order[1:][again]] = True
            edges = np.zeros(offsets[-1] + 1, np.int64)
            np.add.at(edges, starts[goes], 1)
            np.add.at(edges, starts[goes] + window, -1)
            covered = np.cumsum(edges[:-1]) > 0
            for i, body in enumerate(part):
                found.append((keys[i], *without(body, covered[offsets[i] : offsets[i + 1]])))
        return pd.DataFrame(found, columns=result.names)

    result = StructType(
        [
            StructField("key", LongType()),
            StructField("n_words", LongType()),
            StructField("n_removed", LongType()),
            StructField("removed", INTERVALS),
            StructField("kept_text", StringType()),
        ]
    )
    places = rows.mapInPandas(hashed, PACKED).groupBy("bucket").applyInPandas(judged, PACKED)

    def grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(bucket=spread(batch["key"].to_numpy(), groups))

    with_group = StructType([*rows.schema, StructField("bucket", IntegerType())])
    texts = rows.mapInPandas(grouped, with_group).groupBy("bucket")
    cleaned_docs = texts.cogroup(places.groupBy("bucket")).applyInPandas(cleaned, result)
    kind = docs.schema[key].dataType
    original = F.when(F.col("key") != LAST, F.col("key")).cast(kind)
    return cleaned_docs.withColumn("key", original).withColumnRenamed("key", key)


def entry(keys: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One number for a hash in a document."""
    return hashes ^ mixed(keys.astype(np.uint64) + np.uint64(1))


def without(text: str, covered: np.ndarray) -> tuple[int, int, list[tuple[int, int]], str]:
    """Words, removed words, their intervals, and the remaining text."""
    words = text.encode().split()
    if not covered.any():
        return len(words), 0, [], b" ".join(words).decode()
    begins, runs = runs_of(covered)
    intervals = [(int(b), int(b + n)) for b, n in zip(begins, runs) if covered[b]]
    kept = [word for word, gone in zip(words, covered.tolist()) if not gone]
    return len(words), int(covered.sum()), intervals, b" ".join(kept).decode()
