"""Counting, summing and deduplicating operators.

Every aggregation here is a plain ``groupBy``, so Spark runs a partial (map-side) aggregate
before the shuffle: a word that makes up a third of the corpus is combined in every task
and crosses the network once per task, never once per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.text import whitespace_tokens
from millrace.operators.parsing import explode_tokens


def word_count(df: DataFrame, col: str = "line") -> DataFrame:
    """``[word, n]``: occurrences of each whitespace-separated word."""
    words = df.select(F.explode(whitespace_tokens(col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def token_count(df: DataFrame, col: str, sep: str) -> DataFrame:
    """``[token, n]``: occurrences of each ``String.split(sep)`` token."""
    return explode_tokens(df, col, sep).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """``[key, total]`` with a 64-bit sum."""
    return df.groupBy(key).agg(F.sum(F.col(value).cast("bigint")).alias(name))


def max_by_key(df: DataFrame, key: str, value: str, floor: int | None = None,
               name: str = "max") -> DataFrame:
    """``[key, max]``; ``floor`` makes the maximum start there (a running max seeded at ``floor``)."""
    m = F.max(value)
    if floor is not None:
        m = F.greatest(m, F.lit(floor))
    return df.groupBy(key).agg(m.alias(name))


def distinct_lines(df: DataFrame, col: str = "line") -> DataFrame:
    """Exact whole-value deduplication."""
    return df.select(col).distinct()


def vocabulary(df: DataFrame, col: str = "line", sep: str = " ") -> DataFrame:
    """Distinct ``String.split(sep)`` tokens: ``[token]``."""
    return explode_tokens(df, col, sep).distinct()


def row_counts(frames: dict[str, DataFrame]) -> DataFrame:
    """``[dataset, n_rows]``, one row per named input, in one Spark job per input."""
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("dataset"), "n_rows")
             for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank_name: str = "rank") -> DataFrame:
    """Rows numbered 1..n inside each group by ``order``.

    The ``row_number() <= n`` filter lets Spark insert a per-partition group limit before the
    shuffle, so a hot group sends at most ``n`` rows per task, not all of its rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n)
            .withColumn(rank_name, F.col(rank_name).cast("int")))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order``, numbered from 1.

    ``orderBy(...).limit(n)`` plans a per-partition top-n and a merge of n rows per task;
    the numbering then runs over those ``n`` rows only.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
