"""Connected components of a link table, labelled by their smallest member.

Alternates the two star steps of Kiveris et al., "Connected components in MapReduce and
beyond" (2014): every node hands its larger, then its smaller neighbours over to the
smallest one it knows, until every component is one star around its smallest node.  Both
steps are a grouped minimum and a join on it, so a node with very many links is combined
before the shuffle and split by adaptive execution after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.session import checkpointed


def _star(edges: DataFrame) -> DataFrame:
    """Link each ``v`` of ``(u, v)`` rows to the smallest node among ``u`` and its ``v``."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return edges.join(least, "u")


def component_labels(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``[node, component]`` for every node that has a link to another node.

    Links may repeat, point either way or to the node itself; those with a null end count
    for nothing.  The result holds no isolated node.
    """
    a, b = F.col(a), F.col(b)
    edges = checkpointed(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                         .distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_star(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small = _star(large)
        edges = checkpointed(small.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
                             .unionByName(small.select("u", F.col("m").alias("v"))).distinct())
        # equal sums of both ends over two rounds: no link moved
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
