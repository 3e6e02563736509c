"""Bounded samples of labelled texts, on which the classifiers are trained."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.tables import stored

SAMPLE_ROWS = 20_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE_ROWS) -> DataFrame:
    """``[text, label]`` of at most ``most`` rows of ``labels``, drawn by a hash of ``doc_id``.

    Rows without an id or a label teach nothing.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    draw = F.xxhash64(F.lit(label), "doc_id")
    # hashes are spread evenly, so only about twice as many rows as wanted need to be sorted
    highest = min(2.0 ** 63 - 1024, -2.0 ** 63 + 2.0 ** 64 * 2 * most / max(known.count(), 1))
    drawn = (known.where(draw <= int(highest)).select("doc_id", F.col(label).cast("int").alias("label"))
             .orderBy(draw, "doc_id").limit(most))
    drawn = stored(drawn, "labelled_ids")
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "label")
