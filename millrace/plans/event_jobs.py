"""Jobs over user events: what led to an event, and how many users stay active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.asof import preceding_of_other_kind
from millrace.sources.files import read_table


def event_preceding_step(spark: SparkSession, data_dir: str, most_rows: int | None = None) -> DataFrame:
    """Each event with the same user's latest earlier event of another type, to see what led to it."""
    events = read_table(spark, data_dir, "events").select("event_id", "user_id", "ts", "event_type")
    found = preceding_of_other_kind(events, "user_id", "ts", "event_id", "event_type", most_rows)
    return found.select(*events.columns, F.col("preceding.order").alias("prev_event_id"),
                        F.col("preceding.time").alias("prev_ts"), F.col("preceding.kind").alias("prev_event_type"))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users active on every day, and in the 7 and 28 days up to it.

    A user who is active on a day counts for the next days, too, until the window has passed.  These
    spans are merged for each user and become a +1 where one begins and a -1 where it ends.  So only
    one row for each user and active day is shuffled, however long the window is.
    """
    events = read_table(spark, data_dir, "events")
    active = (events.where("user_id IS NOT NULL AND ts IS NOT NULL")
              .select("user_id", F.to_date("ts").alias("day")).distinct())
    last = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))  # at most one row a day
    spans = {"users_1d": 1, "users_7d": 7, "users_28d": 28}
    changes = F.array(*[
        F.struct(at.alias("day"), *[F.lit(change if c == name else 0).alias(c) for c in spans])
        for name, days in spans.items()
        for at, change in ((F.greatest("day", F.date_add("last", days)), 1), (F.date_add("day", days), -1))])
    by_day = (active.withColumn("last", last).select(F.explode(changes).alias("c")).select("c.*")
              .groupBy("day").agg(*[F.sum(c).alias(c) for c in spans]))
    calendar = active.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.sequence("a", "b")).alias("day"))
    so_far = Window.orderBy("day")  # one row for each calendar day
    return calendar.join(F.broadcast(by_day), "day", "left").select(
        "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("bigint").alias(c) for c in spans])


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

PRECEDING_EVENTS_SQL = """
WITH u AS (SELECT DISTINCT event_id, user_id, ts, event_type FROM events
           WHERE user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL),
p AS (SELECT e.event_id, e.user_id, e.ts, e.event_type, max({'t': b.ts, 'i': b.event_id, 'k': b.event_type}) AS b
      FROM u e JOIN u b ON b.user_id = e.user_id AND b.ts < e.ts AND b.event_type <> e.event_type GROUP BY ALL)
SELECT e.event_id, e.user_id, e.ts, e.event_type, b.i AS prev_event_id, b.t AS prev_ts, b.k AS prev_event_type
FROM events e LEFT JOIN p USING (event_id, user_id, ts, event_type)"""

_ACTIVE_IN = "(SELECT count(DISTINCT user_id) FROM a WHERE a.day BETWEEN d.day - {n} AND d.day) AS users_{w}d"

ROLLING_USERS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, ts::DATE AS day FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
d AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM a)
SELECT day, {", ".join(_ACTIVE_IN.format(n=w - 1, w=w) for w in (1, 7, 28))} FROM d"""
