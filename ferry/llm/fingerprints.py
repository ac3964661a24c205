"""Near-duplicate documents by 64-bit fingerprints of their word shingles.

Fingerprints that differ in few bits differ in few of their eight bytes, so they
share all others.  An inverted index lists fingerprints by the bytes they have
at fixed positions; for each pair of a list the shared bytes are counted, pairs
below the guaranteed number are dropped and the rest is compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ferry.operators.components import components
from ferry.workspace import stored

SEED = 42
BYTES = 8
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BATCH = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The fingerprint as a signed 64-bit number; 0 for a text without words."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle)))) if n > 1 else [b" ".join(words)]
    hashes = (xxhash.xxh64_intdigest(one, SEED) for one in shingles)
    ones = np.zeros(8 * BYTES, np.int64)
    while len(part := np.fromiter(islice(hashes, BATCH), np.dtype(">u8"))):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, BYTES), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = 3) -> DataFrame:
    """Add ``fingerprint``: a bit is set where more than half of the shingle hashes have it."""

    @F.pandas_udf(LongType())
    def of_texts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(one, shingle) for one in texts], dtype="int64")

    return docs.withColumn("fingerprint", of_texts.asNondeterministic()(F.col(text).cast("string")))


def close_pairs(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints at most ``max_bits`` bits apart.

    Each fingerprint is listed under every choice of the bytes that such a pair
    must share.  Only ``max_bits`` bytes vary inside a list, so its length has a
    bound that does not depend on the number of documents.
    """
    shared = BYTES - max_bits
    masks = []
    for free in combinations(range(BYTES), max_bits):
        mask = sum(0xFF << (8 * at) for at in range(BYTES) if at not in free)
        masks.append(F.lit(mask - (1 << 64) if mask >> 63 else mask))
    slots = F.posexplode(F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks)))
    index = distinct.select("fingerprint", slots.alias("positions", "bytes"))
    left = index.withColumnRenamed("fingerprint", "a")
    right = index.withColumnRenamed("fingerprint", "b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    equal_bytes = sum(
        F.when(differing.bitwiseAND(F.shiftleft(F.lit(0xFF).cast("long"), 8 * at)) == 0, 1).otherwise(0)
        for at in range(BYTES)
    )
    # Merged, as the file the lists are made from looks small enough to be sent around whole.
    candidates = left.join(right.hint("merge"), ["positions", "bytes"]).where(F.col("a") < F.col("b"))
    verified = candidates.where((equal_bytes >= shared) & (F.bit_count(differing) <= max_bits))
    return verified.select("a", "b").distinct()


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 2
) -> DataFrame:
    """``key``, ``text_hash``, ``fingerprint`` and its component for every document.

    ``component_id`` is the smallest key reachable over fingerprints at most
    ``max_bits`` apart, ``component`` the smallest such fingerprint.  Null and empty texts share the fingerprint 0.  A null
    key never names a component unless all keys of it are null.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    rows = with_fingerprint(rows, shingle=shingle)
    rows = stored(rows.select("key", F.xxhash64("text").alias("text_hash"), "fingerprint"), "fingerprints")
    classes = stored(rows.groupBy("fingerprint").agg(F.min("key").alias("first")), "fingerprint-classes")
    linked = components(close_pairs(classes.select("fingerprint"), max_bits))
    labelled = classes.join(linked.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    named = labelled.join(names.hint("merge"), "component").select("fingerprint", "component", "component_id")
    return rows.join(named.hint("merge"), "fingerprint").select(
        F.col("key").alias(key), "text_hash", "fingerprint", "component", "component_id"
    )


def keep_one_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest doc_id.

    Of equal rows one stays, of rows that share only that doc_id the one with
    the smaller text digest.  Columns stay as they are.
    """
    found = near_duplicates(docs, shingle=shingle, max_bits=max_bits)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    counted = found.groupBy("component", row.alias("row")).agg(F.count("*").alias("rows"))
    first = counted.groupBy("component").agg(F.min("row").alias("first"))
    judged = counted.join(first, "component").select(
        F.col("row.doc_id").alias("key"),
        F.col("row.text_hash").alias("hash"),
        F.col("row").eqNullSafe(F.col("first")).alias("stays"),
        "rows",
    )
    judged = stored(judged.where("NOT stays OR rows > 1"), "judged")
    text_hash = F.xxhash64(F.col("text").cast("string")).alias("text_hash")
    keyed = docs.select(F.struct("*").alias("row"), "doc_id", text_hash)
    same = F.col("doc_id").eqNullSafe(F.col("key")) & (F.col("text_hash") == F.col("hash"))
    single = keyed.join(judged, same, "left_anti")
    repeated = keyed.join(judged.where("stays"), same, "left_semi")
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text_hash"])).select("row.*")
