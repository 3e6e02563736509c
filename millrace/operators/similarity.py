"""Pairs of nearly equal documents, by an exact set-similarity join.

* A document is the set of runs of ``SHINGLE_WORDS`` adjacent words inside its lines (a shorter
  line is one run).
* Documents with equal sets form a class; its smallest document stands for it.
* The runs of a set are put in order from rare to common.  Two sets with a Jaccard similarity
  of at least t share one of their first ``size - ceil(t * size) + 1`` runs, so only documents
  that share such a rare run are compared (prefix filtering, Bayardo et al., 2007), and only
  if their sizes allow the similarity.  No pair is missed and none below t is reported.

Sets stay tables of ``(doc, run)`` rows throughout, so a document of any size fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import whitespace_tokens
from millrace.session import checkpointed

SHINGLE_WORDS = 3
# keeps products such as 0.8 * 35 from rounding up to the next whole number
ROUNDING = 1e-9


def shingle_hashes(docs: DataFrame, doc: str, text: str) -> DataFrame:
    """Distinct ``(doc, h)`` word-shingle hashes."""
    words = whitespace_tokens(text)
    n = F.size(words)
    k = SHINGLE_WORDS
    grams = F.when(n < k, F.array(F.array_join(words, " "))).otherwise(
        F.transform(F.sequence(F.lit(1), n - k + 1), lambda i: F.array_join(F.slice(words, i, k), " ")))
    return (docs.where(n > 0).select(F.col(doc).alias("doc"), F.explode(grams).alias("g"))
            .select("doc", F.xxhash64("g").alias("h")).distinct())


def near_duplicates(docs: DataFrame, doc: str, text: str, threshold: float = 0.8) -> DataFrame:
    """``[doc_a, doc_b, similarity]`` with ``doc_a < doc_b`` and a similarity of ``threshold`` or more.

    All such pairs of classes of equal documents are listed by their representatives; every
    other member of a class is paired with its representative only.
    """
    runs = checkpointed(shingle_hashes(docs, doc, text))
    kind = ["size", "mix_a", "mix_b"]
    sets = runs.groupBy("doc").agg(F.count(F.lit(1)).alias("size"), F.bit_xor("h").alias("mix_a"),
                                   F.bit_xor(F.xxhash64(F.lit(1), "h")).alias("mix_b"))
    sets = checkpointed(sets.join(sets.groupBy(*kind).agg(F.min("doc").alias("first")), kind)
                        .select("doc", "size", "first"))
    copies = sets.where(F.col("doc") != F.col("first")).select(
        F.col("first").alias("doc_a"), F.col("doc").alias("doc_b"), F.lit(1.0).alias("similarity"))

    runs = runs.join(sets.where(F.col("doc") == F.col("first")).select("doc", "size"), "doc")
    holders = runs.groupBy("h").agg(F.count(F.lit(1)).alias("n"))
    place = F.row_number().over(Window.partitionBy("doc").orderBy("n", "h"))
    least_shared = F.ceil(F.col("size") * threshold - ROUNDING)
    rare = checkpointed(runs.join(holders, "h").withColumn("place", place)
                        .where((F.col("place") <= F.col("size") - least_shared + 1) & (F.col("n") > 1))
                        .select("h", "doc", "size"))
    a, b = (rare.select("h", F.col("doc").alias(f"doc_{x}"), F.col("size").alias(f"size_{x}")) for x in "ab")
    alike = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold - ROUNDING
    pairs = checkpointed(a.join(b, "h").where((F.col("doc_a") < F.col("doc_b")) & alike).drop("h").distinct())

    of_a = pairs.join(runs.select(F.col("doc").alias("doc_a"), "h"), "doc_a")
    shared = (of_a.join(runs.select(F.col("doc").alias("doc_b"), "h"), ["doc_b", "h"])
              .groupBy("doc_a", "doc_b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("both")))
    similarity = F.col("both") / (F.col("size_a") + F.col("size_b") - F.col("both"))
    found = (shared.select("doc_a", "doc_b", similarity.alias("similarity"))
             .where(F.col("similarity") >= threshold - ROUNDING))
    return copies.unionByName(found)
