import pytest

from ferry.llm.mixing import CYCLE, mix, take_mix


def brute_targets(sizes, share=1.5, most=2.0):
    """Share out step by step: whoever is above its limit is set to it, the others share the rest."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {name: CYCLE[i % 3] for i, name in enumerate(names)}
    full = set()
    while True:
        rest = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        total = sum(weights[s] for s in names if s not in full)
        targets = {s: most * sizes[s] if s in full else rest * weights[s] / total for s in names}
        above = {s for s in names if targets[s] > most * sizes[s]} - full
        if not above:
            return targets
        full |= above


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i % 7 == 6 else f"s{i % 7 % 5}", 20 + i * 37 % 200) for i in range(3_000)]
    return spark.createDataFrame(rows, "key long, source string, size long")


def test_targets_and_copies(docs):
    rows = mix(docs).collect()
    sizes, taken = {}, {}
    for row in rows:
        sizes[row.source] = sizes.get(row.source, 0) + row["size"]
        taken[row.source] = taken.get(row.source, 0) + row["size"] * row.copies
        assert 0 <= row.copies <= 2
    expected = brute_targets(sizes)
    for row in rows:
        assert row.target == pytest.approx(expected[row.source])
    for source, words in taken.items():
        assert words == pytest.approx(expected[source], abs=120)


def test_result_does_not_depend_on_partitions(docs):
    first = {r.key: r.copies for r in mix(docs).collect()}
    assert first == {r.key: r.copies for r in mix(docs.repartition(5)).collect()}


def test_blocks_meet_in_a_tree(docs, monkeypatch):
    monkeypatch.setattr("ferry.llm.mixing.BLOCK_ROWS", 50)
    rows = mix(docs).collect()
    assert len(rows) == 3_000
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, abs=220)


def test_odd_rows(odd_docs):
    taken = take_mix(odd_docs)
    assert taken.columns == odd_docs.columns
    assert set(map(str, taken.collect())) <= set(map(str, odd_docs.collect()))
    assert take_mix(odd_docs.limit(0)).count() == 0
