import random
import re
from collections import Counter, defaultdict

import pytest

from ferry.llm.phrases import SCORE, collocations, frequent_phrases


def plain(text):
    text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [re.findall(r"[^\x20\x09]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", text)]


def brute_counts(docs, max_words):
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang in docs:
        lang = "und" if lang is None else lang
        for words in plain(text):
            totals[lang] += len(words)
            for n in range(1, max_words + 1):
                counts[lang].update(" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return counts, totals


def brute(docs, max_words, min_count, percent, top):
    counts, totals = brute_counts(docs, max_words)
    rows = []
    for lang, found in counts.items():
        candidates = {p: a for p, a in found.items() if a >= min_count and " " in p}
        scored = []
        for phrase, a in candidates.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and 100 * b >= percent * a for other, b in candidates.items()):
                continue
            words, cuts = phrase.split(" "), []
            for k in range(1, len(words)):
                left, right = found[" ".join(words[:k])], found[" ".join(words[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, phrase.encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    rng = random.Random(8)
    words = ["the", "Of", "new", "york", "city", "hot", "dog", "é", "É", "a", "漢字", "x-y", "in"]
    rows = []
    for key in range(300):
        text = "".join(
            rng.choice(words) + rng.choice([" ", "  ", "\t", " ", " ", ", ", ".", "\n", "\r\n", "!"])
            for _ in range(rng.randrange(60))
        )
        text += "New  York City hall\v" * rng.randrange(3)
        rows.append((key, text, rng.choice(["en", "en", "en", "de", None, "und", "rare"][: 7 if key < 40 else 5])))
    return rows + [(900, None, "en"), (901, "", None), (902, " . ", "only"), (903, "tick tock " * 2_000, "en")]


@pytest.mark.parametrize("shard_bytes", [300, 4_000, 1 << 22])
@pytest.mark.parametrize("max_words, percent, top", [(3, 50, 2000), (4, 80, 7)])
def test_matches_brute_force(spark, docs, shard_bytes, max_words, percent, top):
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(4)
    found = collocations(
        table, max_words=max_words, min_count=6, contained_percent=percent, top=top, shard_bytes=shard_bytes
    )
    assert sorted(map(tuple, found.collect())) == brute(docs, max_words, 6, percent, top)


def test_counts_of_single_words(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found = {(r.lang, r.phrase): r["count"] for r in frequent_phrases(table, max_words=1, min_count=1).collect()}
    counts, totals = brute_counts(docs, 1)
    expected = {(lang, phrase): a for lang, own in counts.items() for phrase, a in own.items()}
    assert found == expected | {(lang, None): totals[lang] for lang in {"en", "de", "und", "rare", "only"}}


def test_odd_rows(spark, odd_docs):
    found = collocations(odd_docs.withColumn("lang", odd_docs["source"]))
    assert [(r.lang, r.phrase, r.a) for r in found.collect()] == [("c", "word word word", 29_998)]
    assert collocations(odd_docs.withColumn("lang", odd_docs["source"]).limit(0)).count() == 0


def test_large_counts_stay_exact(spark):
    """Scores use products beyond 64 bits."""
    from pyspark.sql import functions as F

    row = (99_999_999_999_999, 99_999_999_999_999, 99_999_999_999_998)
    got = spark.createDataFrame([row], "l long, r long, a long").select(F.expr(SCORE)).first()[0]
    assert got == 1_000_000 * row[2] ** 2 // (row[0] * row[1])
