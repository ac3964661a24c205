"""Persons under changing ids against a plain union-find, on rows made up for the test."""

import random

from ferry.operators import identities
from ferry.operators.components import components
from ferry.operators.identities import resolve_identities

SCHEMA = "file_id long, record_pos long, source_id string, email string"


def persons_of(rows):
    """Smallest source id reachable from each record, by merging sets one record at a time."""
    parent = {}

    def root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    keys = {}
    for file_id, pos, source, email in rows:
        own = [(0, source)] if source is not None else []
        own += [(1, email.casefold())] if email else []
        keys[file_id, pos] = own
        for one, other in zip(own, own[1:]):
            low, high = sorted([root(one), root(other)])
            parent[high] = low
    best = {place: root(own[0]) if own else (1, None) for place, own in keys.items()}
    return {place: name if kind == 0 else None for place, (kind, name) in best.items()}


def test_chains_of_ids_and_emails(spark):
    draw = random.Random(5)
    ids = [None, *(f"{era}-{i}" for era in ("old", "new") for i in range(150))]
    emails = [None, "", "no at sign", *(f"P{i}@x.example" for i in range(280)), *(f"p{i}@X.example" for i in range(0, 280, 3))]
    rows = [(i % 7, i, draw.choice(ids), draw.choice(emails)) for i in range(330)]
    rows += [(8, 0, None, "STRASSE@x"), (8, 1, "new-x", "straße@x"), (8, 2, None, " straße@x"), (8, 3, None, None)]
    found = resolve_identities(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()
    expected = persons_of(rows)
    assert len(found) == len(rows)
    assert {(r.file_id, r.record_pos): r.person_id for r in found} == expected
    assert expected[8, 0] == "new-x" and expected[8, 2] is None
    assert resolve_identities(spark.createDataFrame([], SCHEMA)).count() == 0


def test_only_source_ids_are_linked(spark, monkeypatch):
    linked = []
    monkeypatch.setattr(identities, "components", lambda links: (linked.extend(map(tuple, links.collect())), components(links))[1])
    rows = [(1, 0, "b", "X@x"), (1, 1, "a", "x@x"), (1, 2, None, "x@X"), (1, 3, "c", "y@x"), (1, 4, None, "z@x")]
    found = identities.resolve_identities(spark.createDataFrame(rows, SCHEMA)).orderBy("record_pos").collect()
    assert [r.person_id for r in found] == ["a", "a", "a", "c", None]
    assert sorted(linked) == [("a", "a"), ("b", "a"), ("c", "c")]
