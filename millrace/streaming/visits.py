"""Visits of users, kept current while events arrive as a stream in any order.

A visit is a longest run of one user's events, each at most six hours after the one before.  Two
tables are kept, both in buckets of users: the distinct events, and the visits made of them.  Each
micro-batch adds its events and works out the visits of its users anew.  So late events may lengthen
or join visits, and a micro-batch that is repeated after a stop changes nothing.

A micro-batch costs as much as the buckets of its users hold; with many users choose a trigger
interval of some minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace import session
from millrace.sinks.buckets import BucketTable
from millrace.streaming.incremental import file_stream, run_stream

EVENT_COLUMNS = ["user_id", "ts", "event_id", "event_type"]
VISIT_COLUMNS = ["user_id", "visit_start", "visit_end", "events", "event_types"]
LATE = "INTERVAL 1 DAY"


def visits(events: DataFrame) -> DataFrame:
    """``VISIT_COLUMNS`` of events with a user and a time; repeated events count once.

    The day's quarters are as long as the pause that ends a visit, so no visit ends within one.
    Visits are therefore put together from a row for each user and quarter, however many events a
    user has, and events are counted by all tasks.
    """
    quarter = F.unix_date(F.to_date("ts")) * 4 + F.floor(F.hour("ts") / 6)
    events = events.withColumn("quarter", quarter)
    by_time = Window.partitionBy("user_id").orderBy("quarter")
    quarters = events.groupBy("user_id", "quarter").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    pause = F.col("first") - F.lag("last").over(by_time)
    begins = F.when(pause.isNull() | (pause > F.expr("INTERVAL 6 HOURS")), F.col("first"))
    placed = quarters.withColumn("begins", begins).select(
        "user_id", "quarter", F.last("begins", ignorenulls=True).over(by_time).alias("visit_start"))
    return events.join(placed, ["user_id", "quarter"]).groupBy("user_id", "visit_start").agg(
        F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events"),
        F.sort_array(F.collect_set("event_type")).alias("event_types"))


def _tables(spark: SparkSession, table: str) -> tuple[BucketTable, BucketTable]:
    return BucketTable(spark, table + "/events", "user_id"), BucketTable(spark, table + "/visits", "user_id")


def _with_events(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    return batch if stored is None else stored.unionByName(batch).distinct()


def _with_visits(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Visits of the users in ``new`` replace all that were stored for them."""
    return new if stored is None else stored.join(new.select("user_id").distinct(), "user_id", "left_anti").unionByName(new)


def add_events(spark: SparkSession, table: str, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch; events without a user or a time are left out.

    Events more than a day older than the newest one of all earlier micro-batches are also listed
    in ``<table>/late/batch=<batch_id>``.
    """
    events, found = _tables(spark, table)
    batch = session.checkpointed(batch.where("user_id IS NOT NULL AND ts IS NOT NULL").select(*EVENT_COLUMNS).distinct())
    newest = batch.agg(F.max("ts").cast("string")).first()[0]
    if newest is None:
        return
    notes = (events.state() or {"notes": {}})["notes"]
    # a repeated micro-batch compares with what was known before its first run
    before = notes.get("before") if notes.get("batch") == batch_id else notes.get("newest")
    late = F.col("ts") < F.lit(before).cast("timestamp_ntz") - F.expr(LATE)
    batch.where(late).write.mode("overwrite").parquet(f"{table}/late/batch={batch_id}")
    events.merge(batch, _with_events, {"batch": batch_id, "before": before, "newest": max(newest, before or newest)})
    users = batch.select("user_id").distinct()
    found.merge(visits(events.read(events.touched(batch)).join(users, "user_id", "left_semi")), _with_visits)


def user_visits(spark: SparkSession, source: str, table: str, checkpoint: str,
                max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the stream that keeps the visits in ``table`` current; returns the ``StreamingQuery``."""
    schema = spark.read.parquet(source).select(*EVENT_COLUMNS).schema
    rows = file_stream(spark, source, schema, max_files_per_trigger)
    return run_stream(rows.writeStream.foreachBatch(lambda batch, n: add_events(spark, table, batch, n)),
                      checkpoint, available_now)


def read_visits(spark: SparkSession, table: str) -> DataFrame:
    stored = _tables(spark, table)[1].read()
    if stored is None:
        return spark.createDataFrame([], "user_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz, "
                                         "events bigint, event_types array<string>")
    return stored.select(*VISIT_COLUMNS)


def read_late_events(spark: SparkSession, table: str) -> DataFrame:
    """The events that came more than a day late, with the number of their micro-batch as ``batch``."""
    return spark.read.parquet(table + "/late")
