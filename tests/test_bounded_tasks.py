"""Work that grows with the tables is dealt over more tasks, and searches in graphs carry numbers."""

from millrace.operators import learning
from millrace.plans import search_jobs


def plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_search_deals_documents_by_pairs_with_queries(spark, monkeypatch):
    monkeypatch.setattr(search_jobs, "PAIRS_PER_TASK", 1, raising=False)
    docs = spark.createDataFrame([(n, f"a b{n}") for n in range(60)], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a b3"), (2, "b5")], "item_id long, text string")
    found = search_jobs.best_matches(docs, queries)
    assert ", 120" in next(line for line in plan(found).splitlines() if "RepartitionByExpression" in line)
    assert {(r.item_id, r.doc_id) for r in found.where("rank = 1").collect()} == {(1, 3), (2, 5)}


def test_tag_model_predicts_a_bounded_number_of_devices_per_task(spark, monkeypatch):
    monkeypatch.setattr(learning, "DEVICES_PER_TASK", 1, raising=False)
    profiles = spark.createDataFrame([(f"d{n}", ["x"], ["t"]) for n in range(90)],
                                     "device_key string, apps array<string>, tags array<string>")
    scored = learning.predict_tags(learning.tag_evidence(profiles), profiles)
    assert any("RepartitionByExpression" in line and ", 90" in line for line in plan(scored).splitlines())
