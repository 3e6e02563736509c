"""Inverted indexes: item or term to the sorted list of ids that hold it.

A posting list is one output row by definition, so a very common term's list is built in
one task; ``collect_list`` still runs a partial aggregate per task first, and sorting uses
Spark's binary string order, which is code-point order.  Where consumers can read a list
in parts, ``buckets=n`` splits every list by a hash of the id into up to ``n`` rows
(``bucket`` column), each sorted, so a term held by a third of all rows is built by ``n``
tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.text import distinct_items, join_list, split_fields


def postings(pairs: DataFrame, term: str, id_col: str, sep: str, out_term: str, out_ids: str,
             buckets: int | None = None) -> DataFrame:
    """``[term, ids]`` from ``(term, id)`` rows: every id, repeats kept, sorted and joined.

    With ``buckets``, ``[term, bucket, ids]``: one row per term and hash slice of its ids.
    """
    keys = [term]
    if buckets:
        pairs = pairs.withColumn("bucket", F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets)).cast("int"))
        keys.append("bucket")
    return pairs.groupBy(*keys).agg(
        join_list(F.sort_array(F.collect_list(id_col)), sep).alias(out_ids)
    ).withColumnRenamed(term, out_term)


def inverted_index(df: DataFrame, id_col: str = "id", items: str = "items", sep: str = ",",
                   buckets: int | None = None) -> DataFrame:
    """``[item, ids]`` from ``(id, items array)`` rows; repeated and empty items are kept."""
    pairs = df.select(id_col, F.explode(items).alias("item"))
    return postings(pairs, "item", id_col, sep, "item", "ids", buckets)


def term_index(df: DataFrame, doc: str = "doc", text: str = "text", sep: str = " ",
               buckets: int | None = None) -> DataFrame:
    """``[term, docs]``: terms split at single spaces, counted once per line."""
    pairs = df.select(doc, F.explode(distinct_items(split_fields(text, " "))).alias("term"))
    return postings(pairs, "term", doc, sep, "term", "docs", buckets)


def term_postings(df: DataFrame, doc: str = "doc", text: str = "text") -> DataFrame:
    """``(term, doc)`` rows, one per distinct term of each line (for incremental merges)."""
    return df.select(F.explode(distinct_items(split_fields(text, " "))).alias("term"), F.col(doc).alias("doc"))
