import corpus_pipeline
from ferry.workspace import stored


def test_stages_hand_on_documents(spark, odd_docs, prose):
    texts = [(100 + i, prose(80 + i), "s", 0, "mine") for i in range(30)]
    docs = odd_docs.unionByName(spark.createDataFrame(texts, odd_docs.schema))
    docs = docs.unionByName(docs)  # every row twice
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == odd_docs.columns, name
        if name == "near-duplicates":
            assert docs.where("doc_id >= 100").count() == 30
        assert docs.count() > 0
    empty = odd_docs.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, "").count() == 0


def test_any_other_column_passes_through(spark, prose):
    """Columns named like those the stages work with keep their values."""
    names = ["quality", "row", "_row", "_nth", "_again", "_key", "_hash", "_learned", "_copies", "key", "hash"]
    names += ["text_hash", "learned", "masked", "copies", "again", "nth", "component", "fingerprint", "size", "a.b"]
    rows = [(i, f"{prose(70)} member: user{i}@mail.example", "s", *(f"{n}-{i}" for n in names)) for i in range(8)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, ""), "stage")
        assert docs.columns == ["doc_id", "text", "source", *names], name
        found = docs.collect()
        assert found and all(tuple(r)[3:] == tuple(f"{n}-{r.doc_id}" for n in names) for r in found), name
