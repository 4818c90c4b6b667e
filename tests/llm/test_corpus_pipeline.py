"""Stages keep clean documents, drop the others and hand on all columns."""

import corpus_pipeline


def test_stages(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        new = corpus_pipeline.stored(stage(spark, docs, sf01), "stage")
        assert new.columns == docs.columns, name
        assert new.count() == before if name == "personal_data" else 0.5 * before < new.count() < before
        docs, before = new, new.count()
    packed = corpus_pipeline.pack(spark, docs, sf01)
    assert packed.select("doc_id").distinct().count() == before
    assert not docs.where("text rlike '@mail[0-9]'").count()


def test_one_document_of_each_group_stays(spark):
    rows = [(1, "a b c d e", "x"), (2, "a b c d e", "x"), (2, "a b c d e", "x"), (3, "other words are here", "x"), (None, "a b c d e", "x"), (5, None, "x"), (6, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3, 5]
