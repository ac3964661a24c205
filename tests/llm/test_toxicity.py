import numpy as np
import pytest

from ferry.llm import toxicity

INSULTS = ["numpty", "wazzock", "pillock"]  # made up for the test as the words to learn


@pytest.fixture(scope="module")
def corpus(spark):
    rng = np.random.default_rng(11)
    syllables = ["ka", "lo", "mi", "ter", "san", "ve", "ru", "don", "pel", "is"]
    word = lambda: "".join(rng.choice(syllables, rng.integers(1, 4)))
    rows = []
    for key in range(500):
        words = [word() for _ in range(40)]
        toxic = key % 4 == 0
        if toxic:
            words[key % 40] = INSULTS[key % 3] + "," * (key % 2)
        rows.append((key, " ".join(words), int(toxic)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit(corpus.where("doc_id < 400"), corpus)


def scores(spark, model, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    return [r.toxicity for r in toxicity.with_toxicity(docs, model).orderBy("at").collect()]


def test_unseen_documents(corpus, model):
    found = toxicity.with_toxicity(corpus.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in found]) >= 0.97


def test_insults_with_gaps_and_marks(spark, model):
    hidden = ["kalo w.a.z.z.o.c.k miter", "kalo p i l l o c k miter", "PIL-LOCK", "numptyy kalo", "wazzocks"]
    assert min(scores(spark, model, hidden)) >= 0.5
    inserted = scores(spark, model, ["wazxzock", "kalo"])
    assert inserted[0] > 10 * inserted[1]


def test_odd_texts(spark, model, odd_docs):
    low = scores(spark, model, [None, "", " \n\t ", "...", "\u6f22\u5b57", "a" * 100_000, "kalo " * 50_000])
    assert max(low) < 0.5
    scored = toxicity.with_toxicity(odd_docs.withColumn("toxicity", odd_docs["source"]), model)
    assert scored.columns == [*odd_docs.columns, "toxicity"]
    assert scored.count() == odd_docs.count() and scored.limit(0).count() == 0


def test_kernel_equals_definition():
    """Kernel values from the definition: all pairs of equal subsequences, with their weights."""
    from itertools import combinations

    def features(word):
        spelled, found = f"^{word}$", {}
        for places in combinations(range(len(spelled)), toxicity.LENGTH):
            stretch = places[-1] - places[0] + 1
            if stretch <= toxicity.SPAN:
                part = "".join(spelled[i] for i in places)
                weight = toxicity.DECAY ** (stretch - toxicity.LENGTH)
                found.setdefault(part, []).append(weight)
        return found

    def kernel(a, b):
        a, b = features(a), features(b)
        alike = sum(sum(a[part]) * sum(b[part]) for part in a.keys() & b.keys())
        length = lambda one: np.sqrt(1 + sum(w * w for weights in one.values() for w in weights))
        return alike / length(a) / length(b)

    words = ["banana", "bandana", "ananas", "xy", "cabana"]
    got = toxicity.Landmarks(words).kernel(words)
    assert np.allclose(got, [[kernel(a, b) for b in words] for a in words])


def test_one_label_or_none(spark, corpus):
    clean = toxicity.fit(corpus, corpus.where("toxic = 0"))
    assert scores(spark, clean, ["numpty", None])[0] < 0.01
    nothing = toxicity.fit(corpus.limit(0), corpus)
    assert scores(spark, nothing, ["numpty"])[0] < 0.01
    assert scores(spark, toxicity.fit(corpus, corpus.where("toxic = 1")), ["x"])[0] > 0.99
