"""The corpus pipeline on made-up documents."""

import corpus_pipeline
from made_up import documents, prose


def test_stages_keep_columns_and_clean_documents(spark, odd_documents):
    clean = [(i, prose(i, 90, 900), "en", "ab"[i % 2]) for i in range(100, 160)]
    # made-up flaws: copies, signs and an unknown language
    flawed = [(200, clean[0][1], "en", "a"), (201, prose(7, 90, ending="$%#"), "en", "a"), (202, "9 " * 60, "en", "b")]
    docs = documents(spark, clean + flawed).unionByName(odd_documents)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, "").cache()
        assert kept.columns == docs.columns
        if name != "source mix":
            ids = {r["doc_id"] for r in kept.collect()}
            assert set(range(100, 160)) <= ids, name
        docs = kept
    assert not {200, 201, 202} & {r["doc_id"] for r in docs.collect()}
    places = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert places.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_run_on_an_empty_table(spark, no_documents, scratch):
    no_documents.write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).collect() == []
