from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ferry.llm import jobs, merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def level_up(nodes):
    return [h(*nodes[at : at + 2]) for at in range(0, len(nodes), 2)]


def root_of(nodes):
    while len(nodes) > 1:
        nodes = level_up(nodes)
    return nodes[0]


def beside(nodes, at):
    found = []
    while len(nodes) > 1:
        found += [one for i, one in enumerate(nodes) if i // 2 == at // 2 and i != at]
        nodes, at = level_up(nodes), at // 2
    return found


def brute(rows):
    """All results for (key, branch, digest, changed), each version built as a tree of its own."""
    names = sorted({branch for _, branch, _, _ in rows}, key=lambda b: (b is not None, (b or "").encode()))
    trees = [sorted((r for r in rows if r[1] == name), key=lambda r: (r[0] is not None, r[0], r[2])) for name in names]
    leaves = [[r[2] for r in tree] for tree in trees]
    subroots = [root_of(own) for own in leaves]
    results = []
    for place, tree in enumerate(trees):
        for at, (key, _, digest, changed) in enumerate(tree):
            version = leaves[place][:at] + [changed] + leaves[place][at + 1 :]
            root = root_of(subroots[:place] + [root_of(version)] + subroots[place + 1 :])
            proof = beside(leaves[place], at) + beside(subroots, place)
            results.append((key, digest, subroots[place], root_of(subroots), h(*proof), root))
    return results


@pytest.mark.parametrize("height", [1, 2, 8])
@pytest.mark.parametrize("sizes", [{"en": 37, None: 5, "": 1, "\u00e9": 9, "zz": 16}, {"en": 1}, {"en": 2, "de": 1}])
def test_matches_brute_force(spark, sizes, height):
    rows = []
    for branch, size in sizes.items():
        for at in range(size):
            leaf = h(str(branch), str(at))
            rows.append((at * 7 % 41 - 3, branch, leaf, h(leaf) if at % 3 == 0 else leaf))
    leaves = spark.createDataFrame(rows, "key long, branch string, digest string, changed string")
    found = merkle.versions(leaves.repartition(3), height).collect()
    got = [
        (r.key, r.leaf, r.subroot, r.root, h(*r.siblings), r.version_root)
        for r in found
    ]
    assert sorted(got) == sorted(brute(rows))
    for row in found:
        assert len(row.copied) == len(row.siblings) // 2
        assert (row.version_root == row.root) == (row.leaf in {r[3] for r in rows})


def test_null_and_repeated_keys(spark):
    rows = [(None, "a", h("1"), h("1")), (5, "a", h("2"), h("x")), (5, "a", h("2"), h("2")), (2**60 + 1, "a", h("3"), h("3"))]
    found = merkle.versions(spark.createDataFrame(rows, "key long, branch string, digest string, changed string")).collect()
    assert sorted((r.key for r in found if r.key), key=int) == [5, 5, 2**60 + 1]
    assert {r.root for r in found} == {root_of([h("1"), h("2"), h("2"), h("3")])}
    assert sum(r.version_root != r.root for r in found) == 1


def test_no_leaves(spark):
    nothing = spark.createDataFrame([], "key long, branch string, digest string, changed string")
    assert merkle.versions(nothing).count() == 0


def test_row_digest(spark):
    row = spark.createDataFrame([(7, None, "\u00e9\n")], "a long, b string, c string")
    digest = row.select(merkle.row_digest([F.col("a"), F.col("b"), F.col("c")])).first()[0]
    assert digest == h("1:7", "-", "3:\u00e9\n")


def test_manifest_of_documents(spark, tmp_path):
    rows = [(i, f"text {i}", "en" if i % 3 else None, f"s{i % 2}", None if i == 14 else 6 + i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in jobs.dataset_manifest(spark, str(tmp_path)).collect()}

    def leaf(key, text, lang, source, size):
        values = [str(key), source, lang, None if size is None else str(size), text]
        return h(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))

    from zlib import crc32

    tampered = lambda key, size: size is not None and crc32(str(key).encode()) % 7 == 0
    leaves = [(r[0], r[2], leaf(*r), leaf(*r[:4], r[4] + 1) if tampered(r[0], r[4]) else leaf(*r)) for r in rows]
    for key, own, subroot, root, proof, version in brute(leaves):
        assert tuple(found[key]) == (key, own, subroot, root, proof, version, version == root)
    assert 0 < sum(not r.verified for r in found.values()) < 40
