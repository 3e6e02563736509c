"""Relevance search of a batch of query texts over all documents."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.text import whitespace_tokens
from millrace.operators.joins import maybe_broadcast
from millrace.plans.sql_text import words
from millrace.session import checkpointed
from millrace.sources.files import read_table

BEST = 10
# Pairs of query and document that one task scores, at most.
PAIRS_PER_TASK = 2_000_000


def best_matches(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """``[item_id, rank, doc_id, score]``: the ``best`` documents of each query by BM25.

    ``docs`` has ``doc_id`` and ``text``, ``queries`` ``item_id`` and ``text``.  Only terms that
    some query holds leave the scan of the documents.
    """
    asked = checkpointed(queries.select("item_id", F.explode(F.array_distinct(whitespace_tokens("text"))).alias("term")))
    words_of = docs.select("doc_id", whitespace_tokens("text").alias("words")).where(F.size("words") > 0)
    total = words_of.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("words")).alias("mean")).first()
    wanted = maybe_broadcast(asked.select("term").distinct())
    held = checkpointed(words_of.select("doc_id", F.size("words").alias("len"), F.explode("words").alias("term"))
                        .join(wanted, "term", "left_semi")
                        .groupBy("doc_id", "len", "term").agg(F.count(F.lit(1)).alias("f")))
    holders = held.groupBy("term").agg(F.count(F.lit(1)).alias("h"))
    rarity = F.log(1 + (F.lit(float(total["n"])) - F.col("h") + 0.5) / (F.col("h") + 0.5))
    terms = maybe_broadcast(checkpointed(asked.join(holders, "term").select("term", "item_id", rarity.alias("rarity"))))
    weight = F.col("rarity") * 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("len") / F.lit(total["mean"]))
    # dealt by document first: a common word links every query with every document, and these rows
    # are then summed and cut to the best ones where they are made, a bounded number in each task
    tasks = max(docs.sparkSession.sparkContext.defaultParallelism, math.ceil(total["n"] * queries.count() / PAIRS_PER_TASK))
    scores = held.repartition(tasks, "doc_id").join(terms, "term").groupBy("item_id", "doc_id").agg(F.sum(weight).alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def document_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents most relevant to each benchmark text."""
    return best_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


# SQL (DuckDB) stating the result, used by the tests.
BEST_MATCHES_SQL = f"""
WITH w AS (SELECT doc_id, {words('text')} AS t FROM documents),
d AS (SELECT doc_id, t, len(t) AS len FROM w WHERE len(t) > 0),
q AS (SELECT DISTINCT item_id, unnest({words('text')}) AS term FROM benchmark),
tf AS (SELECT doc_id, len, term, count(*) AS f FROM (SELECT doc_id, len, unnest(t) AS term FROM d) GROUP BY ALL),
h AS (SELECT term, count(*) AS h FROM tf GROUP BY term),
n AS (SELECT count(*) AS n, avg(len) AS mean FROM d)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM (SELECT item_id, doc_id, sum(ln(1 + (n - h + 0.5) / (h + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len / mean)) AS score
      FROM q JOIN tf USING (term) JOIN h USING (term), n GROUP BY ALL)
QUALIFY rank <= {BEST}"""
