"""Jobs over the daily device-profile load (``device_info``).

Rows are keyed by the normalized advertising id (trimmed, ASCII lower-cased); rows with a
missing, empty or all-zero id have no key.  Distinct-device counts are computed as
``distinct`` then ``count`` so that each shuffle carries one row per (group, device), and
a device with a third of all rows is collapsed map-side before any exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.device import (
    device_key,
    ip_prefix24,
    is_valid_ipv4,
    is_valid_uuid,
    is_zero_id,
    load_date,
    norm_city,
    os_name,
)
from millrace.operators.aggregates import top_n_per_group
from millrace.operators.joins import maybe_broadcast
from millrace.operators.profiles import merge_states, profile_state, profiles
from millrace.plans.common import output_dir
from millrace.plans.sql_text import device_key as key_sql
from millrace.plans.sql_text import load_date as date_sql
from millrace import session
from millrace.sinks.buckets import BucketTable, buckets_for
from millrace.sinks.files import partitioned_layout, place_in_input, write_parquet
from millrace.sources.files import read_table

DEVICE_COLUMNS = ["device_id", "os", "os_version", "brand", "model", "city", "ip", "app_list", "tags",
                  "event_cnt", "first_seen", "last_seen", "user_agent", "src_file", "data_date"]


def device_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_info").select(*DEVICE_COLUMNS)


def keyed(rows: DataFrame) -> DataFrame:
    """Rows with a device key, as column ``device_key``."""
    return rows.withColumn("device_key", device_key("device_id")).where(F.col("device_key").isNotNull())


def problems() -> F.Column:
    """Format problems of a row, in a fixed order."""
    os_l = os_name("os")
    checks = [
        (F.col("device_id").isNull() | ~is_valid_uuid("device_id"), "bad_device_id"),
        (is_zero_id("device_id"), "zero_device_id"),
        (F.coalesce(~os_l.isin("android", "ios"), F.lit(True)), "bad_os"),
        (F.col("ip").isNotNull() & ~is_valid_ipv4("ip"), "bad_ip"),
        (F.to_date("last_seen") < load_date("data_date"), "late_row"),
    ]
    arr = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    return F.filter(arr, lambda x: x.isNotNull())


def device_row_validation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problems of every row, written once: clean rows (late ones included) under ``kind=clean``,
    the others under ``kind=quarantine``, both by load date."""
    rows = device_rows(spark, data_dir)
    out = output_dir(spark, "device_row_validation", out_dir)
    laid = partitioned_layout(rows, "data_date", _table_bytes(spark, data_dir), place_in_input())
    serious = F.size(F.filter("problems", lambda x: x != "late_row")) > 0
    checked = laid.withColumn("problems", problems()).withColumn(
        "kind", F.when(serious, "quarantine").otherwise("clean"))
    write_parquet(checked, out, partition_by=["kind", "data_date"])
    return (spark.read.schema(checked.schema).parquet(out)
            .select("device_id", "data_date", "src_file", "last_seen", "problems"))


def _table_bytes(spark: SparkSession, data_dir: str) -> int:
    return session.path_bytes(spark, f"{data_dir.rstrip('/')}/device_info.parquet")


def device_daily_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Drop exact duplicate rows and rewrite one Parquet partition per load date.

    ``distinct`` combines copies map-side before its shuffle (a row copied a million times
    crosses the network once per task); a second exchange lays the surviving rows out by
    (data_date, row-hash slice), about one file per slice.
    """
    rows = device_rows(spark, data_dir)
    deduped = partitioned_layout(rows.distinct(), "data_date", _table_bytes(spark, data_dir), sized_by=rows)
    out = output_dir(spark, "device_daily_dedup", out_dir)
    write_parquet(deduped, out, mode="overwrite", partition_by=["data_date"])
    return spark.read.parquet(out).select(*DEVICE_COLUMNS)


def daily_partition_load(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Load rows into a table partitioned by ``data_date``.

    Dynamic partition overwrite stages every partition and moves it in at job commit, so a
    rerun replaces exactly the days it loads and a stopped run leaves no partial day.
    """
    rows = device_rows(spark, data_dir)
    out = target or output_dir(spark, "daily_partition_load", None)
    laid = partitioned_layout(rows, "data_date", _table_bytes(spark, data_dir), place_in_input())
    write_parquet(laid, out, mode="overwrite", partition_by=["data_date"])
    return spark.read.parquet(out).select(*DEVICE_COLUMNS)


def device_profile_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Upsert the loads into the current profile table and return the table.

    A new table starts from all loads but the newest, which is then merged like any later one.
    An existing table is merged with all loads, as several may have come since the last run.
    ``upsert_profiles`` merges any batch (one day, several, or a day already merged) into the
    stored table with the same result.
    """
    root = table or output_dir(spark, "device_profile_upsert", None)
    rows = device_rows(spark, data_dir)
    if profile_table(spark, root).state() is None:
        newest = F.lit(rows.agg(F.max("data_date")).first()[0])
        upsert_profiles(spark, root, rows.where(F.col("data_date") < newest),
                        buckets_for(spark, f"{data_dir}/device_info.parquet"))
        rows = rows.where(F.col("data_date") == newest)
    upsert_profiles(spark, root, rows)
    return read_profiles(spark, root)


def profile_table(spark: SparkSession, root: str, buckets: int = 1) -> BucketTable:
    return BucketTable(spark, root, "device_key", buckets)


def upsert_profiles(spark: SparkSession, root: str, rows: DataFrame, buckets: int = 1) -> int:
    """Merge raw device rows into the profile table; returns the new version.

    Only the buckets that hold a reporting device are rewritten.  A new table gets ``buckets``.
    """
    return profile_table(spark, root, buckets).merge(profile_state(rows), merge_states)


def read_profiles(spark: SparkSession, root: str) -> DataFrame:
    return profiles(profile_table(spark, root).read())


def device_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct device keys, rows and all-zero-id rows per load date, in one scan.

    The single distinct aggregate is planned as a partial aggregate by (date, key) and a
    final count, so a hot device crosses the shuffle once per task.
    """
    rows = device_rows(spark, data_dir)
    return rows.groupBy("data_date").agg(
        F.count_distinct(device_key("device_id")).alias("active_devices"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(is_zero_id("device_id")).alias("zero_id_rows"),
    )


def device_daily_active_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct devices per day (relative std. error ``rsd``)."""
    rows = keyed(device_rows(spark, data_dir))
    return rows.groupBy("data_date").agg(
        F.approx_count_distinct("device_key", rsd).cast("double").alias("approx_devices"))


def device_os_share(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = keyed(device_rows(spark, data_dir)).select(
        "data_date", "device_key", F.coalesce(os_name("os"), F.lit("unknown")).alias("os"))
    by_os = rows.distinct().groupBy("data_date", "os").agg(F.count(F.lit(1)).alias("devices"))
    by_day = (rows.select("data_date", "device_key").distinct()
              .groupBy("data_date").agg(F.count(F.lit(1)).alias("_day")))
    return by_os.join(by_day, "data_date").select(
        "data_date", "os", "devices", (F.col("devices") / F.col("_day")).alias("share"))


def device_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ``(device_key, app)`` over all rows."""
    rows = keyed(device_rows(spark, data_dir))
    return rows.select("device_key", F.explode("app_list").alias("app")).distinct()


def app_install_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_apps(spark, data_dir).groupBy("app").agg(F.count(F.lit(1)).alias("devices"))


def top_apps_per_city(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    rows = keyed(device_rows(spark, data_dir)).withColumn("city", norm_city("city")).where(F.col("city").isNotNull())
    pairs = rows.select("city", "device_key", F.explode("app_list").alias("app")).distinct()
    counts = pairs.groupBy("city", "app").agg(F.count(F.lit(1)).alias("devices"))
    top = top_n_per_group(counts, ["city"], [F.col("devices").desc(), F.col("app").asc()], n)
    return top.select("city", "rank", "app", "devices")


def tag_device_index(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = keyed(device_rows(spark, data_dir))
    pairs = rows.select(F.explode("tags").alias("tag"), "device_key")
    return (pairs.groupBy("tag").agg(F.array_sort(F.collect_set("device_key")).alias("devices"))
            .select("tag", "devices", F.size("devices").cast("bigint").alias("n_devices")))


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir)
    lag = F.datediff(load_date("data_date"), F.to_date("last_seen"))
    return (rows.select("data_date", lag.alias("lag_days")).where(F.col("lag_days") >= 1)
            .groupBy("data_date", "lag_days").agg(F.count(F.lit(1)).alias("rows"))
            .select("data_date", F.col("lag_days").cast("int").alias("lag_days"), "rows"))


def device_first_seen_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices per (first load date, days since), from one row per (device, day).

    The first day is a window minimum over each device's days: the rows are deduplicated
    map-side first, so even the busiest device brings at most one row per day, and no
    join back to a per-device table is needed.
    """
    days = keyed(device_rows(spark, data_dir)).select("device_key", "data_date").distinct()
    first = days.withColumn("cohort_date", F.min("data_date").over(Window.partitionBy("device_key")))
    offset = F.datediff(load_date("data_date"), load_date("cohort_date")).cast("int")
    return (first.select("cohort_date", offset.alias("day_offset"))
            .groupBy("cohort_date", "day_offset").agg(F.count(F.lit(1)).alias("devices")))


def ip_prefix_device_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = device_rows(spark, data_dir).select(ip_prefix24("ip").alias("ip_prefix"),
                                               device_key("device_id").alias("k"))
    # one row per (prefix, key) with its row count; keyless rows share a null key
    per_key = rows.groupBy("ip_prefix", "k").agg(F.count(F.lit(1)).alias("r"))
    return per_key.groupBy("ip_prefix").agg(
        F.count("k").alias("devices"),
        F.sum("r").alias("rows"),
    )


# Apps per slice when pairing one device's apps: a device with k apps is split into
# ceil(k / PAIR_SLICE) slices, so no single task emits all k^2 / 2 pairs of a huge set.
PAIR_SLICE = 64


def app_pair_cooccurrence(spark: SparkSession, data_dir: str, min_devices: int = 2) -> DataFrame:
    """Devices holding both apps of a pair, for pairs shared by at least ``min_devices``.

    An app on fewer than ``min_devices`` devices cannot be in such a pair, so it is dropped
    before pairing.  Each device's apps are pairs of (slice of the first app, all apps):
    the first app sits in one hash slice, the second side is copied to every slice of its
    device, so each pair is made exactly once and a device with thousands of apps is spread
    over many tasks.
    """
    apps = device_apps(spark, data_dir)
    # one row per app, checkpointed so that the size check and the join read it cheaply;
    # broadcast when small, so raw rows are never shuffled by app (an app on a third of
    # all devices would land in one task)
    common = session.checkpointed(apps.groupBy("app").agg(F.count(F.lit(1)).alias("d"))
                                  .where(F.col("d") >= min_devices).select("app"))
    kept = apps.join(maybe_broadcast(common), "app", "left_semi")
    # slices per device from its app count; the window's shuffle by device also serves the pair join
    sized = kept.withColumn("_s", F.ceil(F.count(F.lit(1)).over(Window.partitionBy("device_key"))
                                         / F.lit(PAIR_SLICE)).cast("int"))
    a = sized.select("device_key", F.col("app").alias("app_a"),
                     F.pmod(F.xxhash64("app"), F.col("_s")).cast("int").alias("_slice"))
    b = sized.select("device_key", F.col("app").alias("app_b"),
                     F.explode(F.sequence(F.lit(0), F.col("_s") - 1)).alias("_slice"))
    return (a.join(b, ["device_key", "_slice"]).where(F.col("app_a") < F.col("app_b"))
            .groupBy("app_a", "app_b").agg(F.count(F.lit(1)).alias("devices"))
            .where(F.col("devices") >= min_devices))


def device_city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report whose city differs from the device's previous report with a city.

    Reports are ordered by ``data_date`` then ``last_seen``.  The previous city is found
    inside each (device, day) first, and the last city of earlier days comes from a table
    with one row per (device, day), so a very busy device is split into its days instead
    of being sorted in a single task.
    """
    rows = (keyed(device_rows(spark, data_dir)).withColumn("city", norm_city("city"))
            .where(F.col("city").isNotNull()).select("device_key", "data_date", "last_seen", "city"))
    in_day = Window.partitionBy("device_key", "data_date").orderBy("last_seen", "city")
    with_prev = rows.withColumn("_prev", F.lag("city").over(in_day))
    day_last = rows.groupBy("device_key", "data_date").agg(
        F.max_by("city", F.struct("last_seen", "city")).alias("_last"))
    by_day = Window.partitionBy("device_key").orderBy("data_date")
    prev_day = day_last.select("device_key", "data_date", F.lag("_last").over(by_day).alias("_prev_day"))
    joined = with_prev.join(prev_day, ["device_key", "data_date"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_day"))
    return (joined.where(prev.isNotNull() & (prev != F.col("city")))
            .select("device_key", "data_date", "last_seen", prev.alias("prev_city"), "city"))


def partition_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = read_table(spark, data_dir, "device_info")
    return rows.groupBy("data_date", "src_file").agg(F.count(F.lit(1)).alias("n_rows"))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

_KEY = key_sql()
_KEYED = f"(SELECT *, {_KEY} AS k FROM device_info WHERE {_KEY} IS NOT NULL)"
_CITY = "(CASE WHEN lower(trim(city, ' ')) <> '' THEN lower(trim(city, ' ')) END)"
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
_VALID_IP = f"coalesce(regexp_full_match(ip, '{_OCTET}[.]{_OCTET}[.]{_OCTET}[.]{_OCTET}'), false)"

ROWS_PER_SOURCE_FILE_SQL = """
SELECT data_date, src_file, count(*)::BIGINT AS n_rows FROM device_info GROUP BY 1, 2"""

DAILY_ACTIVE_SQL = f"""
SELECT data_date, count(DISTINCT {_KEY})::BIGINT AS active_devices, count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE trim(device_id, ' ') = '00000000-0000-0000-0000-000000000000')::BIGINT AS zero_id_rows
FROM device_info GROUP BY data_date"""

OS_SHARE_SQL = f"""
WITH r AS (SELECT data_date, k, coalesce(lower(os), 'unknown') AS os FROM {_KEYED}),
d AS (SELECT data_date, count(DISTINCT k) AS n FROM r GROUP BY 1)
SELECT r.data_date, r.os, count(DISTINCT r.k)::BIGINT AS devices, (count(DISTINCT r.k) / any_value(d.n))::DOUBLE AS share
FROM r JOIN d USING (data_date) GROUP BY 1, 2"""

APP_INSTALLS_SQL = f"""
SELECT app, count(DISTINCT k)::BIGINT AS devices FROM (SELECT k, unnest(app_list) AS app FROM {_KEYED}) GROUP BY app"""

TOP_APPS_PER_CITY_SQL = f"""
SELECT city, rank, app, devices FROM (
  SELECT city, app, devices, row_number() OVER (PARTITION BY city ORDER BY devices DESC, app)::INTEGER AS rank
  FROM (SELECT city, app, count(DISTINCT k)::BIGINT AS devices
        FROM (SELECT {_CITY} AS city, k, unnest(app_list) AS app FROM {_KEYED}) WHERE city IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 10"""

TAG_DEVICES_SQL = f"""
SELECT tag, list_sort(list_distinct(list(k))) AS devices, count(DISTINCT k)::BIGINT AS n_devices
FROM (SELECT k, unnest(tags) AS tag FROM {_KEYED}) GROUP BY tag"""

LATE_ROWS_SQL = f"""
SELECT data_date, date_diff('day', CAST(last_seen AS DATE), {date_sql()})::INTEGER AS lag_days, count(*)::BIGINT AS rows
FROM device_info WHERE CAST(last_seen AS DATE) < {date_sql()} GROUP BY 1, 2"""

FIRST_SEEN_COHORTS_SQL = f"""
WITH d AS (SELECT DISTINCT k, data_date FROM {_KEYED}),
c AS (SELECT k, min(data_date) AS cohort_date FROM d GROUP BY k)
SELECT cohort_date, date_diff('day', {date_sql('cohort_date')}, {date_sql('d.data_date')})::INTEGER AS day_offset,
       count(*)::BIGINT AS devices
FROM d JOIN c USING (k) GROUP BY 1, 2"""

IP_PREFIX_COUNTS_SQL = f"""
SELECT CASE WHEN {_VALID_IP} THEN regexp_extract(ip, '^([0-9]+[.][0-9]+[.][0-9]+)[.]', 1) END AS ip_prefix,
       count(DISTINCT {_KEY})::BIGINT AS devices, count(*)::BIGINT AS rows
FROM device_info GROUP BY 1"""

APP_PAIRS_SQL = f"""
WITH a AS (SELECT DISTINCT k, unnest(app_list) AS app FROM {_KEYED})
SELECT x.app AS app_a, y.app AS app_b, count(*)::BIGINT AS devices
FROM a x JOIN a y ON x.k = y.k AND x.app < y.app GROUP BY 1, 2 HAVING count(*) >= 2"""

ROW_PROBLEMS_SQL = f"""
SELECT device_id, data_date, src_file, last_seen, list_filter([
  CASE WHEN device_id IS NULL OR NOT regexp_full_match(trim(device_id, ' '),
       '[0-9A-Fa-f]{{8}}-[0-9A-Fa-f]{{4}}-[0-9A-Fa-f]{{4}}-[0-9A-Fa-f]{{4}}-[0-9A-Fa-f]{{12}}') THEN 'bad_device_id' END,
  CASE WHEN trim(device_id, ' ') = '00000000-0000-0000-0000-000000000000' THEN 'zero_device_id' END,
  CASE WHEN coalesce(lower(os) NOT IN ('android', 'ios'), true) THEN 'bad_os' END,
  CASE WHEN ip IS NOT NULL AND NOT {_VALID_IP} THEN 'bad_ip' END,
  CASE WHEN CAST(last_seen AS DATE) < {date_sql()} THEN 'late_row' END], lambda x: x IS NOT NULL) AS problems
FROM device_info"""

DISTINCT_DEVICE_ROWS_SQL = "SELECT DISTINCT * FROM device_info"

ALL_DEVICE_ROWS_SQL = "SELECT * FROM device_info"

PROFILES_SQL = f"""
SELECT k AS device_key, c.os, c.os_version, c.brand, c.model, c.city, c.ip, c.app_list, c.tags,
       first_seen, c.last_seen, days_seen, c.data_date AS updated_date
FROM (SELECT k, arg_max({{'os': lower(os), 'os_version': os_version, 'brand': brand, 'model': model, 'city': city,
                          'ip': ip, 'app_list': app_list, 'tags': tags, 'last_seen': last_seen, 'data_date': data_date}},
                         {{'a': last_seen, 'b': data_date, 'c': src_file}}) AS c,
             min(first_seen) AS first_seen, count(DISTINCT data_date)::BIGINT AS days_seen
      FROM {_KEYED} GROUP BY k)"""

CITY_CHANGES_SQL = f"""
SELECT device_key, data_date, last_seen, prev_city, city FROM (
  SELECT k AS device_key, data_date, last_seen, city,
         lag(city) OVER (PARTITION BY k ORDER BY data_date, last_seen, city) AS prev_city
  FROM (SELECT k, data_date, last_seen, {_CITY} AS city FROM {_KEYED}) WHERE city IS NOT NULL)
WHERE prev_city IS NOT NULL AND prev_city <> city"""
