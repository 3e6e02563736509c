"""Recommendations from what people with similar item sets have."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from millrace.operators.joins import maybe_broadcast
from millrace.session import checkpointed

# Owned items and pairs of items that one task scores at a time, at most.
OWNED_BLOCK = 5_000_000
CLOSE_BLOCK = 10_000_000
# Fewer owned items than this are not worth a task of their own.
LEAST_OWNED_BLOCK = 100_000


def numbered_items(owned: DataFrame, item: str) -> DataFrame:
    """``[item, number]``: a number for each distinct item, in the order of the items."""
    return checkpointed(owned.select(item).distinct().orderBy(item)).withColumn("number", F.monotonically_increasing_id())


def item_neighbours(own: DataFrame) -> DataFrame:
    """``[number, other, closeness]``: how typical ``other`` is for owners of item ``number``.

    ``own`` holds an array of distinct item numbers, ``own``, for each owner; every pair with a common
    owner is listed.  Closeness is the number of common owners over the geometric mean of both items'
    owners, less for pairs with few common owners.  An item's closeness to itself is minus infinity,
    so a sum over the items of a key rules out what the key has.
    """
    # each pair once, the smaller number first: half the rows to count
    firsts = own.select(F.array_sort("own").alias("own")).select("own", F.posexplode("own").alias("at", "a"))
    both = checkpointed(firsts.select("a", F.explode(F.slice("own", F.col("at") + 1, F.size("own"))).alias("b"))
                        .groupBy("a", "b").agg(F.count(F.lit(1)).alias("both")))
    owners = checkpointed(both.where("a = b").select("a", "both"))
    closeness = F.col("both") / F.sqrt(F.col("n_a") * F.col("n_b")) * F.col("both") / (F.col("both") + 2)
    close = (both.join(maybe_broadcast(owners.toDF("a", "n_a")), "a").join(maybe_broadcast(owners.toDF("b", "n_b")), "b")
             .select("a", "b", F.when(F.col("a") == F.col("b"), float("-inf")).otherwise(closeness).alias("closeness")))
    return close.toDF("number", "other", "closeness").unionByName(
        close.where("a != b").toDF("other", "number", "closeness"))


def _flat(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Where each list starts and the last one ends, and the values of all lists in a row."""
    lengths = lists.combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]), lists.combine_chunks().flatten().to_numpy()


def _best_of_block(owned: pa.Table, close: pa.Table, best: int) -> list[pa.Array]:
    """Keys, items and scores: the ``best`` of the other items in ``close`` for each key of ``owned``."""
    numbers = close["number"].to_numpy()
    order = np.argsort(numbers)
    starts, values = _flat(close["others"])
    closeness = _flat(close["closeness"])[1]
    others, b = np.unique(values, return_inverse=True)
    row_of = lambda wanted: order[np.minimum(np.searchsorted(numbers, wanted, sorter=order), len(order) - 1)]
    # every item is close to itself, so each of the others has a row with its name
    names = close["item"].combine_chunks().take(pa.array(row_of(others)))
    of_key, mine = _flat(owned["own"])
    rows = row_of(mine)
    rows[numbers[rows] != mine] = -1
    at_other, scores, found_to = [np.empty(0, np.int64)], [np.empty(0)], [0]
    for k in range(len(owned)):
        runs = [slice(starts[i], starts[i + 1]) for i in rows[of_key[k]:of_key[k + 1]] if i >= 0]
        found = np.empty(0, np.int64)
        if runs:
            score = np.bincount(np.concatenate([b[r] for r in runs]), np.concatenate([closeness[r] for r in runs]), len(others))
            found = np.flatnonzero(score > 0)
            if len(found) > best:
                found = found[score[found] >= np.partition(score[found], -best)[-best]]
            found = found[np.argsort(-score[found], kind="stable")][:best]
            at_other.append(found)
            scores.append(score[found])
        found_to.append(found_to[-1] + len(found))
    ends = pa.array(found_to, pa.int32())
    return [owned.column(0).combine_chunks(), pa.ListArray.from_arrays(ends, names.take(pa.array(np.concatenate(at_other)))),
            pa.ListArray.from_arrays(ends, pa.array(np.concatenate(scores)))]


def _best_scored(own: DataFrame, items: DataFrame, key: str, item: str, best: int) -> DataFrame:
    """``[key, items]`` with up to ``best`` items each key lacks, by summed closeness.

    Keys and scored items are dealt into blocks, and every pair of blocks is a task of its own, so
    all pairs of items count and no table has to fit into one task.  Each block of keys takes a copy
    of all pairs along, so both travel as one row per key and per item, and blocks are large.
    """
    close = item_neighbours(own)
    n_owned = own.agg(F.sum(F.size("own"))).first()[0] or 0
    least = min(own.sparkSession.sparkContext.defaultParallelism, n_owned // LEAST_OWNED_BLOCK)
    key_blocks = max(1, least, math.ceil(n_owned / OWNED_BLOCK))
    item_blocks = max(1, math.ceil(close.count() / CLOSE_BLOCK))
    block = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    packed = checkpointed(close.groupBy("number", block("other", item_blocks).alias("of_item"))
                          .agg(F.collect_list(F.struct("other", "closeness")).alias("close"))
                          .join(maybe_broadcast(items), "number")
                          .select("number", F.col(item).alias("item"), F.col("close.other").alias("others"),
                                  F.col("close.closeness").alias("closeness"), "of_item"))
    left = own.select(key, "own", block(key, key_blocks).alias("of_key"), every(item_blocks).alias("of_item"))
    right = packed.select("*", every(key_blocks).alias("of_key"))

    def score(mine: pa.Table, pairs: pa.Table) -> pa.Table:
        if not len(pairs):  # nothing to recommend in this block
            mine = mine.slice(0, 0)
        return pa.table(_best_of_block(mine.select([key, "own"]), pairs, best), names=[key, "items", "scores"])

    schema = StructType([own.schema[key], StructField("items", ArrayType(items.schema[item].dataType)),
                         StructField("scores", ArrayType(DoubleType()))])
    scored = (left.groupBy("of_key", "of_item").cogroup(right.groupBy("of_key", "of_item"))
              .applyInArrow(score, schema))
    if item_blocks == 1:
        return scored.select(key, "items")
    ranked = F.transform(F.arrays_zip("scores", "items"), lambda s: F.struct((-s["scores"]).alias("order"), s["items"].alias("item")))
    return (scored.groupBy(key).agg(F.slice(F.array_sort(F.flatten(F.collect_list(ranked))), 1, best).alias("found"))
            .select(key, F.col("found.item").alias("items")))


def recommend(owned: DataFrame, keys: DataFrame, key: str, item: str, best: int = 10) -> DataFrame:
    """``[key, items]``: for every row of ``keys``, the ``best`` items it lacks, likeliest first.

    Where items with common owners are too few, the most common items it lacks fill the list.
    """
    owned = owned.select(key, item).dropna()
    items = numbered_items(owned, item)
    own = checkpointed(owned.join(maybe_broadcast(items), item).groupBy(key)
                       .agg(F.array_sort(F.collect_set("number")).alias("own")))
    full = checkpointed(_best_scored(own, items, key, item, best))
    none = lambda name, kind: F.coalesce(name, F.array().cast(kind)).alias(name)
    found = (keys.select(key).join(full, key, "left").join(own, key, "left")
             .select(key, none("items", full.schema["items"].dataType), none("own", "array<bigint>")))
    # enough common items to fill any of the short lists: as many as the largest of their owners has, and more
    most = found.where(F.size("items") < best).agg(F.max(F.size("own"))).first()[0]
    if most is None:
        return found.select(key, "items")
    common = (own.select(F.explode("own").alias("number")).groupBy("number").count().join(items, "number")
              .orderBy(F.desc("count"), item).limit(most + 2 * best)
              .agg(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("order"), F.col(item).alias("item"), "number")))
                   .alias("common")))
    lacks = F.filter("common", lambda c: ~F.array_contains("own", c["number"]) & ~F.array_contains("items", c["item"]))
    filled = F.slice(F.concat("items", F.transform(lacks, lambda c: c["item"])), 1, best)
    return found.crossJoin(F.broadcast(common)).select(
        key, F.when(F.size("items") < best, filled).otherwise(F.col("items")).alias("items"))
