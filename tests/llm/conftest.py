import random

import pytest

WORDS = [f"w{i}" for i in range(400)]

# Odd documents every operator must take: nulls, empty and blank texts, repeated rows and keys,
# equal texts under different keys, and a long text.
ODD_ROWS = [
    (1, None, None),
    (2, "", "a"),
    (3, " \t\n ", "a"),
    (None, "one two", "b"),
    (4, "one", "b"),
    (4, "one", "b"),
    (4, "another text under the same key", "b"),
    (5, "one", None),
    (6, "word " * 30_000, "c"),
    (7, "é ü — 漢字   x", "c"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with odd rows and a column whose name the operators use themselves."""
    rows = [(key, text, source, len(text or ""), "mine") for key, text, source in ODD_ROWS]
    schema = "doc_id long, text string, source string, n_chars long, key string"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def prose():
    """A function that makes up a text of ``n`` random words."""
    rng = random.Random(3)
    return lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
