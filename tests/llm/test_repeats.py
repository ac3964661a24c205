import pytest

from ferry.llm.repeats import remove_repeats


def brute(docs, size):
    """First start of every window, then the words of windows that start later."""
    words = {key: (text or "").encode().split() for key, text in docs}
    first = {}
    for key in sorted(words):
        for at in range(len(words[key]) - size + 1):
            first.setdefault(tuple(words[key][at : at + size]), (key, at))
    kept = {}
    for key, own in words.items():
        gone = set()
        for at in range(len(own) - size + 1):
            if first[tuple(own[at : at + size])] < (key, at):
                gone.update(range(at, at + size))
        kept[key] = (len(own), len(gone), b" ".join(w for i, w in enumerate(own) if i not in gone).decode())
    return kept


@pytest.mark.parametrize("tiny", [False, True])
def test_matches_brute_force(spark, prose, tiny, monkeypatch):
    if tiny:  # many slices, buckets and groups
        for name, value in (("SLICE_BYTES", 50), ("BATCH_BYTES", 900), ("BUCKET_BYTES", 2_000), ("GROUP_BYTES", 3_000)):
            monkeypatch.setattr(f"ferry.llm.repeats.{name}", value)
    shared = [prose(25) for _ in range(6)]
    docs = [(i, f"{prose(i % 40)}\n{shared[i % 6]}\t{prose(i * 7 % 30)}  {shared[i % 4]}") for i in range(120)]
    docs += [(500, "tick tock " * 60), (501, None), (502, ""), (-3, shared[2]), (503, " é ü " * 30)]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    found = {r.doc_id: r for r in remove_repeats(table).collect()}
    expected = brute(docs, 20)
    assert {k: (r.n_words, r.n_removed, r.kept_text) for k, r in found.items()} == expected
    for row in found.values():
        assert sum(span.end - span.start for span in row.removed) == row.n_removed


def test_odd_rows(odd_docs):
    found = remove_repeats(odd_docs).collect()
    assert len(found) == odd_docs.count()
    assert {r.n_removed for r in found if r.doc_id == 4} == {0}
    assert remove_repeats(odd_docs.limit(0)).count() == 0
