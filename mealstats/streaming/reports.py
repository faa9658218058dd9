"""Streaming forms of the reports that cannot reuse the batch operator as it is.

The batch operators in `mealstats.operators` run unchanged on a streaming DataFrame wherever
Structured Streaming supports their plan (stream-static joins, aggregations in update mode).
This module holds the rest:

* exact distinct orders, kept with a streaming de-duplication instead of COUNT(DISTINCT);
* line-to-runner matching across two streams, which Spark supports only in append mode, so the
  matches of each micro-batch are summed up on their own;
* hourly event-time windows with a watermark, each emitted once closed, so state for old
  windows is dropped;
* a points table refreshed per batch by merging each batch's totals into the previous version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealstats.functions.delivery import is_delivered
from mealstats.operators.loyalty import loyalty_points
from mealstats.plans.storage import exists, list_dirs
from mealstats.streaming.io import BATCH_COL

OID = "order_id"


def distinct_orders(order_lines: DataFrame) -> DataFrame:
    """Running exact count of distinct non-null order ids on an order-line stream.

    Each order id is kept once in the de-duplication state, spread over the state store's
    partitions by id, so an order seen again in a later batch or after a restart is not
    counted twice.
    """
    firsts = order_lines.select(OID).dropDuplicates([OID])
    return firsts.agg(F.count(OID).alias("total_unique_orders"))


def matched_delivered_lines(
    order_lines: DataFrame, runner_rows: DataFrame, *cols: str | Column
) -> DataFrame:
    """Lines of delivered orders, matched across two streams by order_id.

    Both sides are kept in join state with no time bound, since a runner row may arrive long
    before or after its order's lines and no match may be lost.
    """
    delivered = runner_rows.where(is_delivered("distance")).select(OID)
    return order_lines.select(OID, *cols).join(delivered, OID, "inner")


def changes_per_customer(matched_lines: DataFrame) -> DataFrame:
    """Running with/without-change counts per customer over matched delivered lines with `changed`."""
    return matched_lines.groupBy(F.col("customer_id").alias("customer")).agg(
        F.count_if("changed").alias("with_change"), F.count_if(~F.col("changed")).alias("no_change")
    )


def wall_clock_instant(ts: str = "order_time"):
    """The instant whose UTC clock reads the same as a TIMESTAMP_NTZ wall-clock value.

    Watermarks need an instant; building it from the wall-clock fields in UTC makes one-hour
    windows line up with wall-clock hours whatever the session time zone.
    """
    c = F.col(ts)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c),
        F.extract(F.lit("SECOND"), c), F.lit("UTC"),
    )


def wall_clock_window_start(width: str = "1 hour", ts: str = "order_time"):
    """Start of the `width` window holding a TIMESTAMP_NTZ value, as TIMESTAMP_NTZ.

    The line's own wall-clock time minus its offset into the window: both sides stay
    TIMESTAMP_NTZ, so no session time zone (or its daylight-saving gaps) ever shifts an hour.
    """
    event = wall_clock_instant(ts)
    window = F.window(event, width)
    offset_micros = F.unix_micros(event) - F.unix_micros(window.start)
    return F.col(ts) - F.make_dt_interval(secs=offset_micros / F.lit(1_000_000))


def closed_hourly_windows(
    order_lines: DataFrame, lateness: str = "4 days", width: str = "1 hour"
) -> DataFrame:
    """Pizzas and distinct orders per event-time window, each emitted once it is closed.

    Run in append mode: a window's row is emitted when the watermark (latest event time seen
    minus `lateness`) passes its end, after which no line can change it; its state is then
    dropped. Lines with a null order_time are left out. Lines are first counted per (window,
    order) so that the distinct-order count is exact, then per window; both aggregations are
    bounded by the watermark.
    """
    timed = order_lines.where(F.col("order_time").isNotNull()).withColumn(
        "__event", wall_clock_instant("order_time")
    )
    timed = timed.withWatermark("__event", lateness)
    per_order = timed.groupBy(
        F.window("__event", width).alias("__w"),
        wall_clock_window_start(width).alias("window_start"),
        OID,
    ).agg(F.count(F.lit(1)).alias("lines"))
    return per_order.groupBy("__w", "window_start").agg(
        F.sum("lines").alias("total_pizza"), F.count(OID).alias("total_orders")
    ).select("window_start", "total_pizza", "total_orders")


def hourly_windows(order_lines: DataFrame, width: str = "1 hour") -> DataFrame:
    """The same figures as `closed_hourly_windows` over a batch of lines, windows open or not."""
    timed = order_lines.where(F.col("order_time").isNotNull())
    return timed.groupBy(wall_clock_window_start(width).alias("window_start")).agg(
        F.count(F.lit(1)).alias("total_pizza"), F.count_distinct(OID).alias("total_orders")
    )


def points_versions(spark, table_dir: str) -> list[int]:
    """Batch ids of completed versions of a refreshed points table."""
    done = []
    for name in list_dirs(spark, table_dir):
        if name.startswith(f"{BATCH_COL}=") and exists(spark, f"{table_dir}/{name}/_SUCCESS"):
            done.append(int(name.split("=", 1)[1]))
    return sorted(done)


def refresh_points(
    menu: DataFrame,
    table_dir: str,
    rate: int = 10,
    multiplier: int = 2,
    bonus_id: int = 1,
):
    """foreachBatch function merging each purchase batch's points into a stored points table.

    Version `batch_id` of the table is the newest earlier version plus the batch's per-customer
    totals, written under that batch id. A batch replayed after a stop is merged onto the same
    earlier version again and overwrites its own folder, so no batch is lost or counted twice.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = loyalty_points(batch, menu, rate=rate, multiplier=multiplier, bonus_id=bonus_id)
        earlier = [v for v in points_versions(spark, table_dir) if v < batch_id]
        if earlier:
            previous = spark.read.parquet(f"{table_dir}/{BATCH_COL}={earlier[-1]}")
            fresh = previous.unionByName(fresh)
        merged = fresh.groupBy("customer_id").agg(F.sum("total_points").alias("total_points"))
        merged.write.mode("overwrite").parquet(f"{table_dir}/{BATCH_COL}={batch_id}")

    return merge
