"""Jobs over orders and their items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.operators.joins import maybe_broadcast
from millrace.operators.near_values import closest_earlier
from millrace.operators.slices import time_slices
from millrace.session import checkpointed
from millrace.sources.files import read_table


def overlap_peaks(spans: DataFrame, key: str, start: str, end: str, most_rows: int | None = None) -> DataFrame:
    """``[key, items, peak_items, peak_start, peak_end]``: when most spans of a key overlap.

    Spans include their start and not their end, which has to be later; nulls are not allowed.  The
    peak is the first one, and it ends with the first moment that has fewer open spans.

    Starts and ends become changes of the number of open spans, summed up by moment before they are
    shuffled, and swept over in order of time.  So overlapping spans are never paired.
    """
    change = F.explode(F.array(F.struct(F.col(start).alias("moment"), F.lit(1).alias("change")),
                               F.struct(F.col(end).alias("moment"), F.lit(-1).alias("change"))))
    moments = checkpointed(spans.select(key, change.alias("c")).select(key, "c.*").groupBy(key, "moment").agg(
        F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("items")))
    # where as many spans end as start, nothing changes
    changes, cut = time_slices(moments.where("change <> 0"), key, "moment", most_rows)
    in_order = Window.partitionBy(key, "time_slice").orderBy("moment")
    swept = changes.select(key, "time_slice", "moment", F.sum("change").over(in_order).alias("open"),
                           F.lead("moment").over(in_order).alias("next"))
    if cut:
        by_slice = Window.partitionBy(key).orderBy("time_slice")
        sums = changes.where("time_slice >= 0").groupBy(key, "time_slice").agg(F.sum("change").alias("sum"), F.min("moment").alias("first"))
        carried = sums.select(key, "time_slice", F.lead("first").over(by_slice).alias("first_after"),
                              F.sum("sum").over(by_slice.rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
        swept = (swept.join(maybe_broadcast(checkpointed(carried)), [key, "time_slice"], "left")
                 .withColumn("open", F.col("open") + F.coalesce("before", F.lit(0)))
                 .withColumn("next", F.coalesce("next", "first_after")))
    peaks = swept.groupBy(key).agg(F.min(F.struct((-F.col("open")).alias("fewer"), "moment", "next")).alias("peak"))
    return moments.groupBy(key).agg(F.sum("items").alias("items")).join(peaks, key).select(
        key, "items", (-F.col("peak.fewer")).alias("peak_items"), F.col("peak.moment").alias("peak_start"),
        F.col("peak.next").alias("peak_end"))


def supplier_backlog_peaks(spark: SparkSession, data_dir: str, most_rows: int | None = None) -> DataFrame:
    """When each supplier had the most ordered but unshipped items at the same time, and how many."""
    items = read_table(spark, data_dir, "lineitem").select("l_orderkey", "l_suppkey", "l_shipdate")
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_orderdate")
    open_items = (items.where("l_suppkey IS NOT NULL").join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
                  .where("l_shipdate > o_orderdate"))
    return overlap_peaks(open_items, "l_suppkey", "o_orderdate", "l_shipdate", most_rows)


def likely_double_orders(spark: SparkSession, data_dir: str, most_rows: int | None = None) -> DataFrame:
    """Orders probably entered twice: an earlier one of the last 7 days is within 10.00 of the price.

    The customer doesn't matter, since the second entry may be under another account.
    """
    price = F.col("o_totalprice")
    usable = F.col("o_orderdate").isNotNull() & ~F.isnan(price) & (F.abs(price) < float("inf"))
    orders = read_table(spark, data_dir, "orders").where(usable).select(
        "o_orderkey", "o_orderdate", "o_custkey", F.round(price * 100).cast("long").alias("cents"))
    doubles = checkpointed(closest_earlier(orders, "o_orderkey", "o_orderdate", "cents", 7, 1000, most_rows))
    facts = orders.select("o_orderkey", F.col("o_custkey").alias("customer"), "cents")
    earlier = facts.select(F.col("o_orderkey").alias("closest"), F.col("customer").alias("first_customer"),
                           F.col("cents").alias("first_cents"))
    return doubles.join(facts, "o_orderkey").join(earlier, "closest").select(
        "o_orderkey", F.col("closest").alias("double_of"), F.abs(F.col("cents") - F.col("first_cents")).alias("cents_apart"),
        F.coalesce(F.col("customer") == F.col("first_customer"), F.lit(False)).alias("same_customer"))


# ---------------------------------------------------------------------------
# SQL (DuckDB) stating each result, used by the tests.
# ---------------------------------------------------------------------------

BACKLOG_PEAKS_SQL = """
WITH i AS (SELECT l_suppkey, o_orderdate AS a, l_shipdate AS b FROM lineitem JOIN orders ON l_orderkey = o_orderkey
           WHERE l_suppkey IS NOT NULL AND l_shipdate > o_orderdate),
m AS (SELECT DISTINCT l_suppkey, unnest([a, b]) AS t FROM i),
n AS (SELECT l_suppkey, t, count(a) AS n FROM m LEFT JOIN i USING (l_suppkey) WHERE a <= t AND t < b GROUP BY ALL),
o AS (SELECT m.l_suppkey, m.t, coalesce(n, 0) AS n FROM m LEFT JOIN n USING (l_suppkey, t)),
p AS (SELECT l_suppkey, max(n) AS peak, min(t) FILTER (n = most) AS s
      FROM (SELECT *, max(n) OVER (PARTITION BY l_suppkey) AS most FROM o) GROUP BY ALL)
SELECT p.l_suppkey, (SELECT count(*) FROM i WHERE i.l_suppkey = p.l_suppkey) AS items, peak AS peak_items,
       s AS peak_start, min(o.t) AS peak_end
FROM p JOIN o ON o.l_suppkey = p.l_suppkey AND o.t > s AND o.n < peak GROUP BY ALL"""

DOUBLE_ORDERS_SQL = """
WITH o AS (SELECT *, round(o_totalprice * 100)::BIGINT AS c FROM orders
           WHERE o_orderdate IS NOT NULL AND o_totalprice IS NOT NULL AND isfinite(o_totalprice))
SELECT b.o_orderkey, a.o_orderkey AS double_of, abs(a.c - b.c) AS cents_apart,
       coalesce(a.o_custkey = b.o_custkey, false) AS same_customer
FROM o b JOIN o a ON a.c BETWEEN b.c - 1000 AND b.c + 1000 AND a.o_orderdate >= b.o_orderdate - INTERVAL 7 DAYS
  AND (a.o_orderdate < b.o_orderdate OR a.o_orderdate = b.o_orderdate AND a.o_orderkey < b.o_orderkey)
QUALIFY row_number() OVER (PARTITION BY b.o_orderkey ORDER BY abs(a.c - b.c), a.o_orderdate DESC, a.o_orderkey DESC) = 1"""
