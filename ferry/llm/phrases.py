"""Frequent phrases of a corpus and how firmly their words belong together.

The corpus is cut into shards that one task can mine completely.  A phrase found
``min_count`` times in all must be found in some shard at least as often as the
shard's share of the text demands, so each shard only reports what reaches its own, lower limit.
The reports are hashes and are summed over all shards; hashes that may reach
``min_count`` go back to the shards, which count those phrases word for word.
Equal hashes of different phrases therefore cost a little work, never a wrong count.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ferry.llm.repeats import rolling, runs_of, word_hashes
from ferry.workspace import stored

SHARD_BYTES = 4 << 20
ENDS = b".,;:!?\v\f\r"  # end a piece of text as \n does
PLAIN = bytes.maketrans(bytes(range(65, 91)) + ENDS, bytes(range(97, 123)) + b"\n" * len(ENDS))
REPORTS = "lang string, bucket long, part long, local_limit long, hashes binary, counts binary"
CANDIDATES = "lang string, part long, bucket long, hashes binary"
COUNTS = "lang string, phrase string, count long"
# Decimals hold the products of counts up to 10**14.
A, L, R = (f"CAST({name} AS decimal(14,0))" for name in "alr")
SCORE = f"(1000000BD * {A} * {A}) DIV ({L} * {R})"


def plain_text(texts: list[str]) -> bytes:
    """All texts in lower case, with a line for each piece that phrases stay within."""
    return "\n".join(texts).encode().translate(PLAIN)


def phrase_hashes(data: bytes, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first word of every phrase of ``n`` words."""
    words, places = word_hashes(data)
    piece = np.searchsorted(np.flatnonzero(np.frombuffer(data, np.uint8) == 10), places)
    starts = np.arange(max(0, len(words) - n + 1))
    starts = starts[piece[starts] == piece[starts + n - 1]]
    return rolling(words, starts, starts + n), starts


def keyed(hashes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each hash, and the half of it that travels."""
    return (hashes % np.uint64(buckets)).astype(np.int64), (hashes >> np.uint64(32)).astype(np.uint32)


def mine(shard: pd.DataFrame, max_words: int, min_count: int) -> pd.DataFrame:
    """The phrases of one language that reach the shard's own limit, one row per bucket of hashes."""
    lang, part, buckets, total = shard[["lang", "part", "buckets", "bytes"]].iloc[0]
    own = sum(len(text.encode()) for text in shard["text"])
    limit = max(1, -(-min_count * own // max(1, int(total))))
    data = plain_text(shard["text"].tolist())
    found = [np.unique(phrase_hashes(data, n)[0], return_counts=True) for n in range(1, max_words + 1)]
    hashes, counts = (np.concatenate(one) for one in zip(*found))
    frequent = counts >= limit
    bucket, half = keyed(hashes[frequent], buckets)
    counts = np.minimum(counts[frequent], min_count).astype(np.uint32)  # more tells nothing new
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    rows = []
    for at, (begin, end) in enumerate(zip(edges, edges[1:])):
        # A shard that kept phrases back must learn of all candidates, so it reports to every bucket.
        if end > begin or limit > 1:
            here = order[begin:end]
            rows.append((lang, at, part, limit, half[here].tobytes(), counts[here].tobytes()))
    return pd.DataFrame(rows, columns=["lang", "bucket", "part", "local_limit", "hashes", "counts"])


def unite(reports: pd.DataFrame, min_count: int) -> pd.DataFrame:
    """The hashes of a bucket that may reach ``min_count``, for each shard that has to count them."""
    hashes = np.frombuffer(b"".join(reports["hashes"]), np.uint32)
    counts = np.frombuffer(b"".join(reports["counts"]), np.uint32)
    order = np.argsort(hashes, kind="stable")
    begins, runs = runs_of(hashes[order])
    kept_back = int((reports["local_limit"] - 1).sum())
    sums = np.add.reduceat(counts[order].astype(np.int64), begins) if len(begins) else begins
    frequent = sums + kept_back >= min_count
    candidates = hashes[order][begins[frequent]]
    chosen = np.zeros(len(hashes), bool)
    chosen[order] = np.repeat(frequent, runs)
    rows, at = [], 0
    for row in reports.itertuples():
        end = at + len(row.hashes) // 4
        own = hashes[at:end][chosen[at:end]] if row.local_limit == 1 else candidates
        at = end
        if len(own):
            rows.append((row.lang, row.part, row.bucket, own.tobytes()))
    return pd.DataFrame(rows, columns=["lang", "part", "bucket", "hashes"])


def count(shard: pd.DataFrame, candidates: pd.DataFrame, max_words: int) -> pd.DataFrame:
    """How often each candidate of one language occurs in the shard, and, under null, its number of words."""
    lang, buckets = shard[["lang", "buckets"]].iloc[0]
    data = plain_text(shard["text"].tolist())
    words = np.array([*data.split(), b""], object)[:-1]
    sizes = [len(one) // 4 for one in candidates["hashes"]]
    wanted = np.repeat(candidates["bucket"].to_numpy(np.int64), sizes) << 32
    wanted = np.sort(wanted | np.frombuffer(b"".join(candidates["hashes"]), np.uint32))
    counts: Counter[bytes] = Counter()
    for n in range(1, max_words + 1):
        hashes, starts = phrase_hashes(data, n)
        bucket, half = keyed(hashes, buckets)
        key = bucket << 32 | half
        place = np.searchsorted(wanted, key)
        here = starts[place < len(wanted)][wanted[place[place < len(wanted)]] == key[place < len(wanted)]]
        counts.update(map(b" ".join, zip(*(words[here + k].tolist() for k in range(n)))))
    phrases = [None, *(phrase.decode() for phrase in counts)]
    return pd.DataFrame({"lang": lang, "phrase": phrases, "count": [len(words), *counts.values()]})


def frequent_phrases(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``lang``, ``phrase`` and exact ``count`` of all phrases of up to ``max_words`` words found ``min_count`` times.

    Words are in lower case (A-Z only) and joined by single spaces.  Phrases stay
    within pieces of text that end at ``.,;:!?`` and line ends.  Each language
    is counted on its own, a null one as ``und``; the row with a null phrase
    has the number of all words of a language.  Null texts are empty.  Shards
    hold documents of all languages; the key only spreads them, and equal rows
    share a shard.
    """
    rows = docs.select(
        F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        F.xxhash64(F.col(key), F.col(text)).alias("spread"),
    )
    sizes = rows.groupBy("lang").agg(F.sum(F.octet_length("text")).alias("bytes"))
    buckets = F.floor(F.col("bytes") / (2 * shard_bytes)) + 1
    sizes = stored(sizes.withColumn("buckets", buckets), "languages")
    parts = (sizes.agg(F.sum("bytes")).first()[0] or 0) // shard_bytes + 1
    part = F.pmod("spread", F.lit(parts)).alias("part")
    shards = rows.join(sizes, "lang").select("lang", part, "buckets", "bytes", "text").groupBy("part")

    def mined(shard: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([mine(own, max_words, min_count) for _, own in shard.groupby("lang")])

    def counted(shard: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = [
            count(own, candidates[candidates["lang"] == lang], max_words) for lang, own in shard.groupby("lang")
        ]
        return pd.concat(found) if found else pd.DataFrame(columns=["lang", "phrase", "count"])

    reports = shards.applyInPandas(mined, REPORTS)
    candidates = reports.groupBy("lang", "bucket").applyInPandas(lambda own: unite(own, min_count), CANDIDATES)
    counts = shards.cogroup(candidates.groupBy("part")).applyInPandas(counted, COUNTS)
    counts = counts.groupBy("lang", "phrase").agg(F.sum("count").alias("count"))
    return counts.where((F.col("count") >= min_count) | F.col("phrase").isNull())


def collocations(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    max_words: int = 3,
    min_count: int = 10,
    contained_percent: int = 50,
    top: int = 2000,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most firmly.

    A phrase of ``a`` occurrences is cut where its parts, found ``l`` and ``r``
    times, tell least of each other: its ``score`` is the lowest whole part of
    1,000,000 * a * a / (l * r), of equal ones that of the first cut.  A phrase
    goes if it lies in a longer frequent phrase that has at least
    ``contained_percent`` of its occurrences.  ``n`` counts all words of the
    language; ties in rank go to the more frequent, then to the smaller phrase.
    See ``frequent_phrases`` for how texts are read.
    """
    counts = frequent_phrases(docs, key, text, lang, max_words, min_count, shard_bytes)
    counts = stored(counts, "phrases")
    known = counts.where("phrase IS NOT NULL")
    words = F.split("phrase", " ")
    phrases = known.where(F.size(words) > 1).withColumn("words", words)

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1))
    cuts = phrases.select("lang", "phrase", "words", F.col("count").alias("a"), cut.alias("cut"))
    cuts = cuts.select(
        "lang",
        "phrase",
        "a",
        "cut",
        F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("cut") + 1, F.size("words")), " ").alias("rest"),
    )
    part = lambda column, count: known.select("lang", F.col("phrase").alias(column), F.col("count").alias(count))
    cuts = cuts.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    cuts = cuts.withColumn("score", F.expr(SCORE))
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    inner = F.expr(
        "flatten(transform(sequence(2, size(words) - 1), n -> "
        "transform(sequence(1, size(words) - n + 1), at -> array_join(slice(words, at, n), ' '))))"
    )
    longer = phrases.where(F.size("words") > 2).select("lang", F.explode(inner).alias("phrase"), "count")
    longer = longer.groupBy("lang", "phrase").agg(F.max("count").alias("longer"))
    alone = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer") < contained_percent * F.col("a"), F.lit(True))
    )
    found = alone.select("lang", "phrase", "a", "least.l", "least.r", "least.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # Many groups first, so that no language has all its phrases ranked in one task.
    best = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(64))).orderBy(*order)
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    totals = counts.where("phrase IS NULL").select("lang", F.col("count").alias("n"))
    return (
        ranked.where(F.col("rank") <= top)
        .join(totals, "lang")
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )
