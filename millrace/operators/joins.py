"""Joins: two-hop self-joins and lookups, with broadcasts only behind a size check.

A side is broadcast only after counting it (an action that returns one number) and
finding it under ``max_rows``; otherwise the join is left to the planner (sort-merge with
adaptive skew splitting), so a lookup table that grows with the data never lands whole in
every executor's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 256 * 1024 * 1024


def _row_bytes(df: DataFrame) -> F.Column:
    """Approximate in-memory bytes of a row: text and binary lengths plus 8 per other value, also in arrays."""
    parts = [F.lit(8 * len(df.columns))]
    for field in df.schema.fields:
        t = field.dataType.simpleString()
        if t in ("string", "binary"):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        elif t.startswith("array<string"):
            parts.append(F.coalesce(F.octet_length(F.array_join(F.col(field.name), "")), F.lit(0)))
        elif t.startswith("array<"):
            parts.append(8 * F.coalesce(F.array_size(F.col(field.name)), F.lit(0)))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows and about ``max_bytes``, else ``df``.

    Every task counts its own rows and bytes, so the check moves two numbers per task.  It
    computes ``df`` once; pass a checkpointed or stored table if that is expensive.  A side
    that fails the check is joined by the planner's shuffle join instead.
    """
    probe = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    n, b = probe["n"], probe["b"] or 0
    return F.broadcast(df) if n <= max_rows and b <= max_bytes else df


def two_hop_join(edges: DataFrame, child: str = "child", parent: str = "parent",
                 names: tuple[str, str] = ("grandchild", "grandparent")) -> DataFrame:
    """One row per pair of edges (a, b) with a.parent = b.child: ``(a.child, b.parent)``.

    Repeated edges repeat rows; self-loops and cycles are kept.  The join key of a node with
    many children is hot on one side only; adaptive execution splits that side.
    """
    a = edges.select(F.col(child).alias("_a_child"), F.col(parent).alias("_mid"))
    b = edges.select(F.col(child).alias("_mid"), F.col(parent).alias("_b_parent"))
    return a.join(b, "_mid").select(F.col("_a_child").alias(names[0]), F.col("_b_parent").alias(names[1]))


def lookup_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                how: str = "inner", max_broadcast_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Many-to-many equi-join; the right side is broadcast when it is proven small."""
    r = maybe_broadcast(right, max_broadcast_rows)
    return left.join(r, left[left_key] == r[right_key], how)
