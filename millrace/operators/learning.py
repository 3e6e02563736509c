"""Models over device profiles with Spark ML: tag prediction from apps, audience segments.

A device profile is one row per device with the distinct apps and distinct interest tags
of all its reports.  It is built by one grouped aggregation whose sets are combined inside
each task before the shuffle, so a device with a third of all reports sends one small set
per task, bounded by the app and tag vocabularies rather than by its row count.

* ``tag_evidence`` counts devices by app and tag and turns the counts into a naive Bayes
  model; ``predict_tags`` joins it to the apps of every profile and sums it up.  Neither the
  number of Spark jobs nor the driver's memory depends on the vocabularies.
* ``segment_devices`` clusters profiles with k-means under cosine distance on tag and app
  vectors, hashed to a width that grows with the vocabulary and scaled to unit length.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace import session
from millrace.operators.joins import maybe_broadcast

HELD_OUT_PERCENT = 20
# An app never seen with a tag still counts as if this share of its devices held the tag.
LEAST_SHARE = 0.05
# An app on this many devices is trusted half.
HALF_TRUST = 2.0
# Devices whose tags one task predicts, at most.
DEVICES_PER_TASK = 50_000
# Slots of a hashed vector for each distinct value, so that few values share one.
SLOTS_PER_VALUE = 4


def device_profiles(rows: DataFrame, key: str = "device_key", apps: str = "app_list",
                    tags: str = "tags") -> DataFrame:
    """``[key, apps, tags]``: sorted distinct apps and tags over each device's rows.

    Devices whose rows hold no app and no tag keep a row with two empty arrays.
    """
    entries = F.concat(
        F.transform(F.coalesce(F.col(apps), F.array().cast("array<string>")),
                    lambda a: F.struct(F.lit("a").alias("kind"), a.alias("value"))),
        F.transform(F.coalesce(F.col(tags), F.array().cast("array<string>")),
                    lambda t: F.struct(F.lit("t").alias("kind"), t.alias("value"))))
    exploded = rows.select(key, F.explode_outer(entries).alias("e"))
    return exploded.groupBy(key).agg(
        F.array_sort(F.collect_set(F.when(F.col("e.kind") == "a", F.col("e.value")))).alias("apps"),
        F.array_sort(F.collect_set(F.when(F.col("e.kind") == "t", F.col("e.value")))).alias("tags"))


def held_out(key: str = "device_key", percent: int = HELD_OUT_PERCENT) -> F.Column:
    """True for the devices kept out of training: a fixed hash slice of the key space."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(100)) < percent


def tag_evidence(profiles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Learn from profiles how much each app speaks for each tag: ``(apps, pairs, tags)``.

    A shrunk naive Bayes model from counts of devices, made by one aggregation per table:

    * ``tags``: ``prior``, the log-odds of holding the tag, and ``absent``, what an app counts
      for the tag whose holders never have it;
    * ``apps``: ``trust``, from 0 to 1 with the number of devices that have the app, so an app
      seen on a single device says little and one never seen says nothing;
    * ``pairs``: ``weight``, what a shared app and tag add to ``absent`` times ``trust``.
    """
    apps = profiles.select("apps", "tags", F.explode("apps").alias("app"))
    holders = session.checkpointed(apps.groupBy("app").agg(F.count(F.lit(1)).alias("n")))
    pairs = session.checkpointed(apps.select("app", F.explode("tags").alias("tag"))
                                 .groupBy("app", "tag").agg(F.count(F.lit(1)).alias("c")))
    n_devices = float(profiles.count())
    installs = float(holders.agg(F.sum("n")).first()[0] or 0)
    of_tag = pairs.groupBy("tag").agg(F.sum("c").alias("m"))
    floor = F.lit(LEAST_SHARE * installs)
    tags = (profiles.select(F.explode("tags").alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("d"))
            .join(of_tag, "tag", "left").fillna(0, subset=["m"])
            .select("tag", F.log((F.col("d") + 1) / (n_devices - F.col("d") + 1)).alias("prior"),
                    F.coalesce(F.log(floor / (F.col("m") + floor))
                               - F.log((installs + floor) / (installs - F.col("m") + floor)), F.lit(0.0))
                    .alias("absent")))
    trust = F.col("n") / (F.col("n") + HALF_TRUST)
    share = F.col("c") / F.col("n")
    gain = (F.log((share + LEAST_SHARE) / LEAST_SHARE)
            - F.log((1 - share + LEAST_SHARE) / (1 + LEAST_SHARE)))
    return (holders.select("app", trust.alias("trust")),
            session.checkpointed(pairs.join(holders, "app").select("app", "tag", (trust * gain).alias("weight"))),
            session.checkpointed(tags))


def predict_tags(evidence: tuple[DataFrame, DataFrame, DataFrame], profiles: DataFrame,
                 key: str = "device_key") -> DataFrame:
    """Add ``predicted`` to every profile: its tags of probability 0.5 or more, likeliest first.

    Each entry holds ``tag`` and ``probability``.  A device without known apps gets only tags
    that most devices hold.
    """
    apps, pairs, tags = evidence
    # a task sums up every tag of its devices, so it gets a bounded number of them
    tasks = max(profiles.sparkSession.sparkContext.defaultParallelism, math.ceil(profiles.count() / DEVICES_PER_TASK))
    installed = profiles.repartition(tasks, key).select(key, F.explode("apps").alias("app"))
    trust = installed.join(maybe_broadcast(apps), "app").groupBy(key).agg(F.sum("trust").alias("trust"))
    shared = installed.join(maybe_broadcast(pairs), "app").groupBy(key, "tag").agg(F.sum("weight").alias("weight"))
    # tags of most devices can be likely without any evidence; there are at most twice as many
    # of them as a device has tags on average
    common = [r["tag"] for r in tags.where("prior >= 0").select("tag").collect()]
    by_prior = profiles.select(key, F.explode(F.lit(common).cast("array<string>")).alias("tag"), F.lit(0.0).alias("weight"))
    odds = F.col("prior") + F.coalesce("trust", F.lit(0.0)) * F.col("absent") + F.col("weight")
    likely = (shared.unionByName(by_prior).groupBy(key, "tag").agg(F.sum("weight").alias("weight"))
              .join(maybe_broadcast(tags), "tag").join(trust, key, "left")
              .select(key, "tag", (1 / (1 + F.exp(-odds))).alias("probability")).where("probability >= 0.5"))
    listed = likely.groupBy(key).agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("probability")).alias("order"), "tag", "probability"))).alias("found"))
    none = F.array().cast("array<struct<tag:string,probability:double>>")
    found = F.transform("found", lambda f: F.struct(f["tag"].alias("tag"), f["probability"].alias("probability")))
    return (profiles.join(listed, key, "left").withColumn("predicted", F.coalesce(found, none)).drop("found"))


def tag_model_quality(scored: DataFrame, key: str = "device_key") -> DataFrame:
    """Per tag over the given profiles: accuracy, precision, recall and the majority-class accuracy.

    ``scored`` has ``tags`` and ``predicted``.  Precision is null for a tag never predicted,
    recall for a tag never held.
    """
    n = scored.count()
    held = scored.select(key, F.explode("tags").alias("tag"), F.lit(True).alias("a"), F.lit(False).alias("p"))
    said = scored.select(key, F.explode("predicted.tag").alias("tag"), F.lit(False).alias("a"), F.lit(True).alias("p"))
    both = held.unionByName(said).groupBy(key, "tag").agg(F.max("a").alias("a"), F.max("p").alias("p"))
    share = F.count_if("a") / F.lit(float(n))
    return both.groupBy("tag").agg(
        F.lit(n).alias("devices"),
        (1 - F.count_if(F.col("a") != F.col("p")) / F.lit(float(n))).alias("accuracy"),
        F.try_divide(F.count_if(F.col("a") & F.col("p")), F.count_if("p")).alias("precision"),
        F.try_divide(F.count_if(F.col("a") & F.col("p")), F.count_if("a")).alias("recall"),
        F.greatest(share, 1 - share).alias("baseline_accuracy"))


def _hashed_width(profiles: DataFrame, names: str) -> int:
    """A power of two with at least ``SLOTS_PER_VALUE`` slots for each distinct value of an array column."""
    n = profiles.select(F.explode(names).alias("value")).agg(F.approx_count_distinct("value")).first()[0]
    return 1 << (SLOTS_PER_VALUE * max(n, 4) - 1).bit_length()


def segment_devices(profiles: DataFrame, k: int = 8, seed: int = 7, max_iter: int = 20,
                    restarts: int = 3, key: str = "device_key") -> DataFrame:
    """``[key, segment, n_tags, n_apps]``; devices with neither tags nor apps get a null segment.

    Tags and apps are each turned into a binary vector and scaled to unit length before
    they are joined, so a device's ten apps do not drown out its three tags; cosine
    distance then compares profiles by direction only.  k-means can settle in a poor local
    optimum (two centres in one audience), so ``restarts`` fits from different seeds run
    side by side and the one with the lowest total distance is kept.
    """
    has_any = (F.size("tags") > 0) | (F.size("apps") > 0)
    usable = profiles.where(has_any).persist(StorageLevel.MEMORY_AND_DISK)
    feats = None
    empty = profiles.where(~has_any).select(key, F.lit(None).cast("int").alias("segment"), "tags", "apps")
    out_cols = [key, "segment", F.size("tags").alias("n_tags"), F.size("apps").alias("n_apps")]
    if usable.isEmpty():
        usable.unpersist()
        return empty.select(*out_cols)
    try:
        feats = usable
        for names, vector in (("tags", "_tv"), ("apps", "_av")):
            feats = HashingTF(inputCol=names, outputCol=vector, binary=True,
                              numFeatures=_hashed_width(usable, names)).transform(feats)
        feats = Normalizer(inputCol="_tv", outputCol="_tn", p=2.0).transform(feats)
        feats = Normalizer(inputCol="_av", outputCol="_an", p=2.0).transform(feats)
        feats = VectorAssembler(inputCols=["_tn", "_an"], outputCol="features").transform(feats)
        feats = feats.select(key, "tags", "apps", "features").persist(StorageLevel.MEMORY_AND_DISK)

        def fit(s: int):
            return KMeans(k=k, seed=s, maxIter=max_iter, distanceMeasure="cosine",
                          featuresCol="features", predictionCol="segment").fit(feats)

        with ThreadPoolExecutor(max_workers=max(1, restarts)) as pool:
            fits = list(pool.map(fit, [seed + i for i in range(max(1, restarts))]))
        model = min(fits, key=lambda m: m.summary.trainingCost)
        assigned = model.transform(feats).select(key, F.col("segment").cast("int").alias("segment"), "tags", "apps")
    finally:
        usable.unpersist()
        if feats is not None:
            feats.unpersist()
    return assigned.unionByName(empty).select(*out_cols)
