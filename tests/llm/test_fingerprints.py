import random

import xxhash
from pyspark.sql import functions as F

from ferry.operators.components import components
from ferry.llm.fingerprints import close_pairs, fingerprint, keep_one_each, near_duplicates
from ferry.workspace import stored


def brute_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            return label


def test_fingerprint_matches_brute_force(prose):
    for text in [None, "", "One", "One two", "a b c", prose(50), prose(51), "É É é A a"]:
        assert fingerprint(text, 3) % (1 << 64) == brute_fingerprint(text)


def test_pairs_match_brute_force(spark):
    rng = random.Random(1)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    values = [rng.getrandbits(64) for _ in range(60)]
    values += [v ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for v in values for _ in range(4)]
    values = sorted({signed(v) for v in values})
    expected = {
        (a, b) for a in values for b in values if a < b and ((a ^ b) % (1 << 64)).bit_count() <= 2
    }
    distinct = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = [(r.a, r.b) for r in close_pairs(distinct, 2).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_pairs_are_found_without_sending_the_lists_to_the_driver(spark):
    distinct = stored(spark.range(500).select(F.xxhash64("id").alias("fingerprint")), "fingerprints")
    assert "Broadcast" not in plan_of(close_pairs(distinct, 2))
    assert "Broadcast" not in plan_of(near_duplicates(distinct.select(F.col("fingerprint").alias("doc_id"), F.lit("a").alias("text"))))


def plan_of(df):
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_components_match_brute_force(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 40)] + [(100, k) for k in range(101, 140)]
    links += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(70)] + [(7, 7)]
    found = components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = groups({n for link in links for n in link}, links)
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == {
        n: c for n, c in expected.items() if any(n in link and link[0] != link[1] for link in links)
    }


def test_documents_and_their_copies(spark, prose):
    base = prose(400)
    rows = [(9, base), (3, base), (5, prose(300)), (3, base), (8, None), (7, " ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    assert found == {9: 3, 3: 3, 5: 5, 8: 7, 7: 7}
    assert sorted(r.doc_id for r in keep_one_each(docs).collect()) == [3, 5, 7]


def test_odd_rows(odd_docs):
    assert near_duplicates(odd_docs).count() == odd_docs.count()
    kept = keep_one_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == [1, 4, 4, 6, 7]
    assert keep_one_each(odd_docs.limit(0)).count() == 0
