"""Compare two versions of a keyed table by checksums, and patch one into the other.

Both versions are first summed up in ``LEAVES`` hash buckets of their keys.  Only buckets whose
checksums differ are joined row by row, so comparing almost equal tables moves almost no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpointed

LEAVES = 1 << 16


def _leaf(key: str) -> F.Column:
    return F.pmod(F.xxhash64(key), F.lit(LEAVES)).cast("int")


def _checksums(rows: DataFrame, key: str, name: str) -> DataFrame:
    # null flags keep (null, x) and (x, null) apart
    row = F.xxhash64(*rows.columns, *[F.col(f"`{c}`").isNull() for c in rows.columns])
    return rows.groupBy(_leaf(key).alias("leaf")).agg(
        F.struct(F.count(F.lit(1)).alias("n"), F.sum(row.cast("decimal(38,0)")).alias("sum")).alias(name))


def differing_leaves(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``[leaf]``: the buckets in which two tables with the same columns don't hold the same rows."""
    both = _checksums(old, key, "a").join(_checksums(new.select(old.columns), key, "b"), "leaf", "full")
    return both.where(~F.col("a").eqNullSafe(F.col("b"))).select("leaf")


def differences(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``[key, change, changed_columns, row]`` for every key whose row differs.

    ``change`` is ``added``, ``removed`` or ``changed``; ``row`` is the new version's row, null if it
    was removed.  Null equals null and NaN equals NaN.  Keys are neither null nor repeated.
    """
    leaves = F.broadcast(checkpointed(differing_leaves(old, new, key)))  # at most LEAVES numbers

    def side(rows: DataFrame, name: str) -> DataFrame:
        return (rows.withColumn("leaf", _leaf(key)).join(leaves, "leaf", "left_semi")
                .select(F.col(key), F.struct(*old.columns).alias(name)))

    both = side(old, "a").join(side(new, "b"), key, "full")
    changed = F.filter(F.array(*[F.when(~F.col("a")[c].eqNullSafe(F.col("b")[c]), F.lit(c)) for c in old.columns]),
                       lambda c: c.isNotNull())
    change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
    found = both.select(key, change.alias("change"),
                        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
                        F.col("b").alias("row"))
    return found.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def patched(old: DataFrame, patch: DataFrame, key: str) -> DataFrame:
    """``old`` with the ``differences`` in ``patch`` applied."""
    kept = old.join(patch.select(key), key, "left_anti").select(old.columns)
    return kept.unionByName(patch.where("change <> 'removed'").select("row.*"))


def written_patch(old: DataFrame, new: DataFrame, key: str, path: str) -> DataFrame:
    """Write the differences as Parquet and return them, once they are known to turn ``old`` into ``new``."""
    differences(old, new, key).write.parquet(path)
    patch = old.sparkSession.read.parquet(path)
    if not differing_leaves(patched(old, patch, key), new, key).isEmpty():
        raise RuntimeError(f"the patch {path} doesn't lead to the new version; are keys repeated?")
    return patch
