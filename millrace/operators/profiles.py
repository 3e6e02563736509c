"""Current device profiles: each device's latest attributes, merged associatively.

A profile row keeps the attributes of the device's chosen report (greatest ``last_seen``,
then ``data_date``, then ``src_file``, then the attribute values themselves, so that the
choice is deterministic), the earliest ``first_seen`` and the set of load dates.  Merging
two profile tables keeps the better chosen report, the smaller first sighting and the
union of dates, so merging days one at a time, in any order, or merging the same day
twice, gives the same table as merging everything at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.device import device_key, os_name

ATTRIBUTES = ["os", "os_version", "brand", "model", "city", "ip", "app_list", "tags", "last_seen"]
PROFILE_COLUMNS = ["device_key", *ATTRIBUTES[:-1], "first_seen", "last_seen", "days_seen", "updated_date"]


def _state(key: str, chosen: F.Column, first_seen: F.Column, dates: F.Column) -> list[F.Column]:
    return [
        F.col(key).alias("device_key"),
        *[chosen[a].alias(a) for a in ATTRIBUTES],
        chosen["updated_date"].alias("updated_date"),
        chosen["_src_file"].alias("_src_file"),
        first_seen.alias("first_seen"),
        dates.alias("_dates"),
    ]


def profile_state(rows: DataFrame) -> DataFrame:
    """Profile state from raw device rows (rows without a device key are left out)."""
    keyed = rows.select(
        device_key("device_id").alias("_key"),
        os_name("os").alias("os"),
        *[c for c in ATTRIBUTES if c != "os"],
        "first_seen", "data_date", "src_file",
    ).where(F.col("_key").isNotNull())
    report = F.struct(*[F.col(a) for a in ATTRIBUTES], F.col("data_date").alias("updated_date"),
                      F.col("src_file").alias("_src_file"))
    # the whole report is the last tie-breaker, so the choice never depends on row order
    order = F.struct("last_seen", "data_date", "src_file", report.alias("_r"))
    agg = keyed.groupBy("_key").agg(
        F.max_by(report, order).alias("_c"),
        F.min("first_seen").alias("_first"),
        F.array_sort(F.collect_set("data_date")).alias("_d"),
    )
    return agg.select(*_state("_key", F.col("_c"), F.col("_first"), F.col("_d")))


def merge_states(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Union two profile states and keep, per key, the better report and the merged history."""
    if current is None:
        return batch
    both = current.unionByName(batch)
    report = F.struct(*[F.col(a) for a in ATTRIBUTES], "updated_date", "_src_file")
    order = F.struct("last_seen", "updated_date", "_src_file", report.alias("_r"))
    agg = both.groupBy("device_key").agg(
        F.max_by(report, order).alias("_c"),
        F.min("first_seen").alias("_first"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("_dates")))).alias("_d"),
    )
    return agg.select(*_state("device_key", F.col("_c"), F.col("_first"), F.col("_d")))


def profiles(state: DataFrame) -> DataFrame:
    """The published profile columns of a profile state."""
    return state.select(
        "device_key", *ATTRIBUTES[:-1], "first_seen", "last_seen",
        F.size("_dates").cast("bigint").alias("days_seen"), "updated_date")
