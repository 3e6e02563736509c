"""Audience expansion: rank devices by how much their item set looks like a seed audience's.

The seed audience is summarised as one weighted item profile: each item's weight is the
share of seed devices holding it times its inverse device frequency over all devices,
``(s_a / S) * ln(N / n_a)``, so items every device has count for nothing and items
typical of the seeds count most.  A candidate device (not a seed) is scored by the cosine
between its binary item vector and that profile::

    score(d) = sum(w_a for a in d) / (sqrt(|d|) * ||w||)

Everything is joins and sums keyed by item or device: no device is ever paired with
another, so an item held by a third of all devices costs one row per holder, and the
profile (one row per item) is broadcast only after a size check.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import session
from millrace.operators.joins import maybe_broadcast


def seed_profile(items: DataFrame, seeds: DataFrame, key: str = "device_key",
                 item: str = "app") -> tuple[DataFrame, float]:
    """``([item, weight], norm)`` for distinct ``(key, item)`` rows and a table of seed keys.

    Only seeds holding at least one item count towards ``S``; ``N`` counts devices with at
    least one item.  ``norm`` is the profile's Euclidean length (0.0 when it is empty).  The
    profile (one row per item some seed holds) is checkpointed, so scoring reads it back
    instead of recomputing it from the rows.
    """
    seed_keys = seeds.select(key).distinct().withColumn("_seed", F.lit(True))
    flagged = items.join(seed_keys, key, "left").select(
        key, item, F.coalesce(F.col("_seed"), F.lit(False)).alias("_seed"))
    totals = (flagged.groupBy(key).agg(F.max("_seed").alias("_seed"))
              .agg(F.count(F.lit(1)).alias("n_all"), F.count_if("_seed").alias("n_seed")).first())
    n_all, n_seed = totals["n_all"], totals["n_seed"]
    if n_all == 0 or n_seed == 0:
        return items.sparkSession.createDataFrame([], f"{item} string, weight double"), 0.0
    holders = flagged.groupBy(item).agg(F.count(F.lit(1)).alias("_n"), F.count_if("_seed").alias("_s"))
    weight = (F.col("_s") / F.lit(float(n_seed))) * F.log(F.lit(float(n_all)) / F.col("_n"))
    profile = session.checkpointed(holders.where(F.col("_s") > 0).select(item, weight.alias("weight")))
    norm = profile.agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("n")).first()["n"] or 0.0
    return profile, float(norm)


def lookalike_scores(items: DataFrame, seeds: DataFrame, key: str = "device_key",
                     item: str = "app") -> DataFrame:
    """``[key, shared_<item>s, <item>s, score]`` for every non-seed device sharing an item with the seeds.

    ``items`` holds distinct ``(key, item)`` rows.  ``shared`` counts the device's items that
    some seed also holds; ``score`` is the cosine described in the module notes.
    """
    items = items.select(key, item).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        profile, norm = seed_profile(items, seeds, key, item)
        if norm == 0.0 or math.isnan(norm):
            return items.sparkSession.createDataFrame(
                [], f"{key} string, shared_{item}s bigint, {item}s bigint, score double")
        candidates = items.join(seeds.select(key).distinct(), key, "left_anti")
        scored = (candidates.join(maybe_broadcast(profile), item, "left")
                  .groupBy(key).agg(F.count("weight").alias(f"shared_{item}s"),
                                    F.count(F.lit(1)).alias(f"{item}s"),
                                    F.sum("weight").alias("_dot")))
        score = F.col("_dot") / (F.sqrt(F.col(f"{item}s").cast("double")) * F.lit(norm))
        return (scored.where(F.col(f"shared_{item}s") > 0)
                .select(key, f"shared_{item}s", f"{item}s", score.alias("score")))
    finally:
        # the returned plan reads the source again; the cache only served the counts above
        items.unpersist()
