"""Frequent item pairs and itemsets over transactions ``(line_id, items array)``.

Support thresholds are compared exactly in integers (``count * q >= L * p`` for a support
``p/q``), so a set right at the threshold is never lost to floating-point rounding.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import maybe_broadcast


def _meets(count_col: str, total: int, support: float) -> F.Column:
    frac = Fraction(str(support))
    return F.col(count_col) * F.lit(frac.denominator) >= F.lit(total * frac.numerator)


def frequent_pairs(tx: DataFrame, support: float, items: str = "items") -> DataFrame:
    """``[item_a, item_b, support]`` for item pairs held by at least ``support`` of transactions.

    Items below the threshold on their own cannot be in a frequent pair, so transactions are
    cut down to frequent items (a set of at most ``avg items / support`` entries, checked
    before broadcasting) before pairing items inside each transaction.
    """
    total = tx.count()
    occ = tx.select("line_id", F.explode(items).alias("item"))
    singles = occ.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(_meets("n", total, support))
    kept = occ.join(maybe_broadcast(singles.select("item")), "item")
    a = kept.select("line_id", F.col("item").alias("item_a"))
    b = kept.select("line_id", F.col("item").alias("item_b"))
    pairs = a.join(b, "line_id").where(F.col("item_a") < F.col("item_b"))
    return (pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("support"))
            .where(_meets("support", total, support)))


def frequent_itemsets(tx: DataFrame, support: float, items: str = "items") -> DataFrame:
    """``[items, size, support]`` for every non-empty itemset held by ``support`` of transactions.

    Mining runs Spark's parallel FP-growth; the exact threshold is applied afterwards.
    """
    from pyspark.ml.fpm import FPGrowth

    total = tx.count()
    nonempty = tx.where(F.size(items) > 0).select(F.col(items).alias("items"))
    n_nonempty = nonempty.count()
    if n_nonempty == 0 or total == 0:
        return tx.sparkSession.createDataFrame([], "items array<string>, size int, support bigint")
    min_support = min(1.0, (support * total) / n_nonempty) * (1 - 1e-9)
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(nonempty)
    sets = model.freqItemsets
    return (sets.where(_meets("freq", total, support))
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("bigint").alias("support")))
