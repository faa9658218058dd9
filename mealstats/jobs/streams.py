"""Streaming jobs: each consumes what has arrived in a table folder, then returns its result.

Every job takes a session, the folder whose `<table>.parquet` file or folder is streamed, an
optional work folder (holding the query checkpoint and the stored result; by default a fresh
folder under the session's checkpoint folder) and an optional cap on files per micro-batch.
A job started again with the same work folder resumes from its checkpoint: files already
consumed are not read again, and new files are added to the stored result exactly once.

Lookup tables (menu, members, pizza_names) are read as ordinary tables from the same folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.functions.delivery import has_any_change
from mealstats.operators import delivery, delivery_times, loyalty
from mealstats.operators.delivery import named_lines
from mealstats.plans.storage import new_work_dir
from mealstats.sources.tables import read_table
from mealstats.streaming import io
from mealstats.streaming import reports as sr


# Stored update batches after which a run snapshots the current result, so that reading it
# never scans more than this many batches on top of one snapshot.
COMPACT_AFTER_BATCHES = 8


def _work(spark: SparkSession, work_dir: str | None, name: str) -> str:
    return work_dir or new_work_dir(spark, f"streams/{name}")


def _run_update(
    spark: SparkSession, aggregated: DataFrame, keys: Sequence[str], work: str, step: str = "result"
) -> DataFrame:
    schema = aggregated.schema
    io.start_update_query(aggregated, f"{work}/{step}", f"{work}/checkpoints/{step}").awaitTermination()
    io.compact(spark, f"{work}/{step}", keys, schema, COMPACT_AFTER_BATCHES)
    return io.read_current(spark, f"{work}/{step}", keys, schema)


def _run_append(spark: SparkSession, rows: DataFrame, work: str, step: str) -> DataFrame:
    schema = rows.schema
    io.start_append_query(rows, f"{work}/{step}", f"{work}/checkpoints/{step}").awaitTermination()
    return io.read_appended(spark, f"{work}/{step}", schema)


def stream_customer_spend(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `customer_spend` over streamed purchases; menu is a fixed lookup."""
    work = _work(spark, work_dir, "customer_spend")
    purchases = io.read_stream(spark, tables_dir, "purchases", max_files)
    agg = loyalty.customer_spend(purchases, read_table(spark, tables_dir, "menu"))
    return _run_update(spark, agg, ["customer_id"], work)


def stream_loyalty_points(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `loyalty_points` over streamed purchases; menu is a fixed lookup."""
    work = _work(spark, work_dir, "loyalty_points")
    purchases = io.read_stream(spark, tables_dir, "purchases", max_files)
    agg = loyalty.loyalty_points(purchases, read_table(spark, tables_dir, "menu"))
    return _run_update(spark, agg, ["customer_id"], work)


def stream_promo_points_total(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `promo_points_total` over streamed purchases, late rows included.

    The report runs on every micro-batch and its points add up, so the stream keeps no state.
    """
    work = _work(spark, work_dir, "promo_points_total")
    purchases = io.read_stream(spark, tables_dir, "purchases", max_files)
    members, menu = (read_table(spark, tables_dir, t) for t in ("members", "menu"))

    def points(batch: DataFrame) -> DataFrame:
        return loyalty.promo_points_total(batch, members, menu)

    return _run_summed(spark, purchases, points, ["customer_id"], work)


def stream_membership_status(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Each streamed purchase flagged as in `membership_status`, appended exactly once."""
    work = _work(spark, work_dir, "membership_status")
    purchases = io.read_stream(spark, tables_dir, "purchases", max_files)
    rows = loyalty.membership_status(
        purchases, read_table(spark, tables_dir, "menu"), read_table(spark, tables_dir, "members")
    )
    return _run_append(spark, rows, work, "flagged")


def stream_volume_by_hour(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `volume_by_hour` over streamed order lines."""
    work = _work(spark, work_dir, "volume_by_hour")
    lines = io.read_stream(spark, tables_dir, "customer_orders", max_files)
    return _run_update(spark, delivery.volume_by_hour(lines), ["day_hr"], work)


def stream_volume_by_weekday(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `volume_by_weekday` (two-day shifted labels) over streamed order lines."""
    work = _work(spark, work_dir, "volume_by_weekday")
    lines = io.read_stream(spark, tables_dir, "customer_orders", max_files)
    return _run_update(spark, delivery.volume_by_weekday(lines), ["day_of_week"], work)


def stream_unique_orders(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running exact count of distinct orders over streamed order lines (one row)."""
    work = _work(spark, work_dir, "unique_orders")
    lines = io.read_stream(spark, tables_dir, "customer_orders", max_files)
    return _run_update(spark, sr.distinct_orders(lines), [], work)


def stream_deliveries_by_runner(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `deliveries_by_runner` over streamed runner rows."""
    work = _work(spark, work_dir, "deliveries_by_runner")
    runs = io.read_stream(spark, tables_dir, "runner_orders", max_files)
    return _run_update(spark, delivery.deliveries_by_runner(runs), ["runner_id"], work)


def _run_summed(
    spark: SparkSession,
    rows: DataFrame,
    summarize,
    keys: Sequence[str],
    work: str,
    step: str = "result",
) -> DataFrame:
    schema = summarize(spark.createDataFrame([], rows.schema)).schema
    result_dir = f"{work}/{step}"
    io.start_summary_query(
        rows, summarize, result_dir, f"{work}/checkpoints/{step}"
    ).awaitTermination()
    io.compact(spark, result_dir, keys, schema, COMPACT_AFTER_BATCHES, summed=True)
    return io.read_current(spark, result_dir, keys, schema, summed=True)


def _matched(
    spark: SparkSession, tables_dir: str, max_files: int | None, *cols: str | Column
) -> DataFrame:
    """Lines of delivered orders, matched across the order-line and runner streams."""
    lines = io.read_stream(spark, tables_dir, "customer_orders", max_files)
    runs = io.read_stream(spark, tables_dir, "runner_orders", max_files)
    return sr.matched_delivered_lines(lines, runs, *cols)


def stream_delivered_by_type(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `delivered_by_type` from streamed order lines joined to streamed runner rows.

    Each micro-batch's new matches are counted per pizza name and stored; the result is the
    sum of those counts.
    """
    work = _work(spark, work_dir, "delivered_by_type")
    matched = _matched(spark, tables_dir, max_files, "pizza_id")
    pizza_names = read_table(spark, tables_dir, "pizza_names")

    def per_name(batch: DataFrame) -> DataFrame:
        return (
            named_lines(batch, pizza_names)
            .groupBy(F.col("__label").alias("selection"))
            .agg(F.count("pizza_id").alias("delivered_pizza_count"))
        )

    return _run_summed(spark, matched, per_name, ["selection"], work)


def stream_changes_by_customer(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Running `changes_by_customer` from streamed order lines joined to streamed runner rows.

    Each micro-batch's new matches are counted per customer and stored; the result is the sum
    of those counts, sorted by customer. The join takes and keeps whether a line has changes, not
    their texts.
    """
    work = _work(spark, work_dir, "changes_by_customer")
    changed = has_any_change().alias("changed")
    matched = _matched(spark, tables_dir, max_files, "customer_id", changed)
    current = _run_summed(spark, matched, sr.changes_per_customer, ["customer"], work)
    return current.orderBy("customer")


def stream_late_pickups(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Orders that no runner picked up within an hour, from streamed order lines and pickups.

    Both streams meet in one state row per order, its earliest order and pickup times, which either side may
    start and correct however late it comes. Only orders that changed are stored with each batch.
    """
    work = _work(spark, work_dir, "late_pickups")
    lines = io.read_stream(spark, tables_dir, "customer_orders", max_files).select("order_id", "order_time")
    pickups = io.read_stream(spark, tables_dir, "runner_pickups", max_files).select("order_id", "pickup_time")
    times = lines.unionByName(pickups, allowMissingColumns=True).groupBy("order_id").agg(
        F.min("order_time").alias("order_time"), F.min("pickup_time").alias("pickup_time")
    )
    return delivery_times.late_pickups(_run_update(spark, times, ["order_id"], work))


def stream_hourly_order_windows(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Pizzas and distinct orders per one-hour event-time window, with four days' lateness.

    The stream appends each window to a file sink once the watermark closes it (exactly once
    across restarts). Windows still open when the input is used up all start after the newest
    closed window, so they are counted from the table's lines past that point (a filter on
    order_time that Parquet statistics push into the scan) and added to the closed ones.
    """
    work = _work(spark, work_dir, "hourly_order_windows")
    lines = io.read_stream(spark, tables_dir, "customer_orders", max_files)
    closed_rows = sr.closed_hourly_windows(lines)
    closed = _run_append(spark, closed_rows, work, "closed")
    newest = closed.agg(F.max("window_start").cast("string")).first()[0]
    tail = read_table(spark, tables_dir, "customer_orders")
    if newest is not None:
        boundary = F.lit(newest).cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
        tail = tail.where(F.col("order_time") >= boundary)
    still_open = sr.hourly_windows(tail)
    return closed.unionByName(still_open)


def daily_points_refresh(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Refresh the stored points-per-customer table with every purchase batch that arrived.

    Each batch is merged into the previous version of the table (see
    `mealstats.streaming.reports.refresh_points`); returns the newest version.
    """
    work = _work(spark, work_dir, "daily_points_refresh")
    purchases = io.read_stream(spark, tables_dir, "purchases", max_files)
    menu = read_table(spark, tables_dir, "menu")
    table_dir = f"{work}/points"
    (
        purchases.writeStream.foreachBatch(sr.refresh_points(menu, table_dir))
        .option("checkpointLocation", f"{work}/checkpoints/points")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    versions = sr.points_versions(spark, table_dir)
    schema = loyalty.loyalty_points(read_table(spark, tables_dir, "purchases"), menu).schema
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/{io.BATCH_COL}={versions[-1]}")
