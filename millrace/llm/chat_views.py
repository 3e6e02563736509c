"""Training views of multi-party dialogues, one for every participant.

In a participant's view their own turns are the assistant's; all other participants are users
with their names; ``system`` turns stay instructions.  Only the view's own turns are to be
learned, and the mask lists where they stand in the rendered text.

A dialogue of any length is rendered in parts of ``PART_TURNS`` turns, so no task gathers a
whole one.  Turns are sorted over the cluster, counted inside each sorted partition, and the
counts of earlier partitions are added for dialogues that cross a border.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.tables import small_side, stored

PART_TURNS = 256
SYSTEM = "system"


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the partition and each turn's running number within its dialogue there."""
    task = TaskContext.get().partitionId()
    last, seen = object(), 0
    for batch in batches:
        ids = batch.column("conv_id").to_pylist()
        numbers = np.empty(len(ids), np.int64)
        for i, conv in enumerate(ids):
            seen = seen + 1 if conv == last else 0
            last = conv
            numbers[i] = seen
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(ids), task, np.int32)), pa.array(numbers)],
            names=[*batch.schema.names, "task", "number"])


def _turn_numbers(turns: DataFrame) -> DataFrame:
    """Number the turns of each dialogue from 0 in the order of turn, speaker and text."""
    order = ["conv_id", "turn", "speaker", "text"]
    numbered = stored(turns.repartitionByRange(*order).sortWithinPartitions(*order)
                      .mapInArrow(_numbered, "conv_id long, turn long, speaker string, text string, task int, "
                                             "number long"), "dialogue_turns")
    here = numbered.groupBy("conv_id", "task").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # only dialogues that cross a border: at most one row per partition
    before = stored(here.withColumn("before", F.sum("n").over(earlier)).where("before > 0")
                    .select(F.col("conv_id").alias("conv"), F.col("task").alias("at"), "before"), "dialogue_borders")
    return (numbered.join(small_side(before), F.col("conv_id").eqNullSafe(F.col("conv")) & (F.col("task") == F.col("at")),
                          "left")
            .withColumn("number", F.col("number") + F.coalesce("before", F.lit(0)))
            .select("conv_id", "number", "speaker", "text"))


def _heading(speaker: Column, own: Column) -> Column:
    # a name cannot hold the signs that close its heading
    name = F.translate(F.coalesce(speaker, F.lit("unknown")), "<|>\n", "    ")
    return (F.when(speaker.eqNullSafe(own), F.lit("<|assistant|>\n"))
            .when(speaker == SYSTEM, F.lit("<|system|>\n"))
            .otherwise(F.concat(F.lit("<|user name="), name, F.lit("|>\n"))))


def perspective_views(turns: DataFrame) -> DataFrame:
    """Render ``[conv_id, turn, speaker, text]`` once for each participant of a dialogue.

    Returns ``[conv_id, speaker, part, n_turns, text, learned]``.  ``learned`` holds ``start``
    and ``end`` (characters in ``text``) of what the speaker says, with the closing mark.  The
    parts of a view follow each other by ``part``.  Everybody but ``system`` who speaks is a
    participant; turns without a speaker are shown as those of the user "unknown", who gets no
    view.  A null text is an empty turn, turns without a number come first, repeated turns are
    repeated, and rows without ``conv_id`` are taken as one dialogue.
    """
    numbered = _turn_numbers(turns.select("conv_id", "turn", "speaker", F.coalesce("text", F.lit("")).alias("text")))
    parts = (numbered.groupBy("conv_id", F.floor(F.col("number") / PART_TURNS).cast("int").alias("part"))
             .agg(F.sort_array(F.collect_list(F.struct("number", "speaker", "text"))).alias("turns")))
    participants = (turns.where(F.col("speaker") != SYSTEM).select(F.col("conv_id").alias("conv"),
                                                                   F.col("speaker").alias("own")).distinct())
    views = parts.join(participants, F.col("conv_id").eqNullSafe(F.col("conv")))
    said = F.transform("turns", lambda t: F.struct(
        _heading(t["speaker"], F.col("own")).alias("heading"), F.concat(t["text"], F.lit("<|end|>")).alias("body"),
        t["speaker"].eqNullSafe(F.col("own")).alias("own")))
    length = F.transform("said", lambda t: F.length(t["heading"]) + F.length(t["body"]) + 1)
    end = F.transform("length", lambda _, i: F.aggregate(F.slice("length", 1, i + 1), F.lit(0), lambda a, b: a + b) - 1)
    spans = F.filter(F.transform("said", lambda t, i: F.struct(
        (F.get("end", i) - F.length(t["body"])).alias("start"), F.get("end", i).alias("end"), t["own"].alias("own"))),
        lambda s: s["own"])
    return (views.withColumn("said", said).withColumn("length", length).withColumn("end", end)
            .select("conv_id", F.col("own").alias("speaker"), "part", F.size("turns").alias("n_turns"),
                    F.concat(F.array_join(F.transform("said", lambda t: F.concat(t["heading"], t["body"])), "\n"),
                             F.lit("\n")).alias("text"),
                    F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
                    .alias("learned")))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the point of view of each of its participants."""
    turns = spark.read.parquet(f"{data_dir}/conversations.parquet")
    return perspective_views(turns.withColumnRenamed("role", "speaker"))
