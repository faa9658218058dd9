"""Streaming jobs equal their batch reports after a stop and restart between batches of files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mealstats.jobs import delivery as dj
from mealstats.jobs import loyalty as lj
from mealstats.jobs import streams
from mealstats.streaming import io
from mealstats.streaming import reports as sr
from tests.oracle import bag

STREAMED = {"purchases", "customer_orders", "runner_orders", "runner_pickups"}
LOOKUPS = {"menu", "members", "pizza_names"}


def _stage(spark, src: str, dest: str, parts: int, first: int, in_order: bool = False) -> list:
    """Write lookups whole and the streamed tables split into `parts` files; the first
    `first` files now, returning writers for the rest. With `in_order`, files hold consecutive
    rows of the source, as they arrived; otherwise rows are dealt out at random."""
    for name in LOOKUPS:
        spark.read.parquet(f"{src}/{name}.parquet").coalesce(1).write.parquet(
            f"{dest}/{name}.parquet")
    later = []
    for name in STREAMED:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if in_order:
            n = df.count()
            indexed = df.coalesce(1).withColumn("__i", F.monotonically_increasing_id())
            step = n // parts + 1
            pieces = [indexed.where((F.col("__i") >= i * step) & (F.col("__i") < (i + 1) * step))
                      .drop("__i") for i in range(parts)]
        else:
            pieces = df.randomSplit([1.0] * parts, seed=11)
        for i, piece in enumerate(pieces):
            def write(piece=piece, name=name):
                piece.coalesce(1).write.mode("append").parquet(f"{dest}/{name}.parquet")
            if i < first:
                write()
            else:
                later.append(write)
    return later


def _full_copy(spark, src, dest):
    for name in STREAMED | LOOKUPS:
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(f"{dest}/{name}.parquet")


CASES = {
    "customer_spend": (streams.stream_customer_spend, lj.customer_spend),
    "loyalty_points": (streams.stream_loyalty_points, lj.loyalty_points),
    "promo_points_total": (streams.stream_promo_points_total, lj.promo_points_total),
    "membership_status": (streams.stream_membership_status, lj.membership_status),
    "volume_by_hour": (streams.stream_volume_by_hour, dj.volume_by_hour),
    "volume_by_weekday": (streams.stream_volume_by_weekday, dj.volume_by_weekday),
    "unique_orders": (streams.stream_unique_orders, dj.unique_orders),
    "deliveries_by_runner": (streams.stream_deliveries_by_runner, dj.deliveries_by_runner),
    "delivered_by_type": (streams.stream_delivered_by_type, dj.delivered_by_type),
    "changes_by_customer": (streams.stream_changes_by_customer, dj.changes_by_customer),
    "daily_points_refresh": (streams.daily_points_refresh, lj.loyalty_points),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_batch_after_restart(spark, data_root, tmp_path, name):
    src = f"{data_root}/odd"
    incoming = str(tmp_path / "incoming")
    work = str(tmp_path / "work")
    later = _stage(spark, src, incoming, parts=3, first=1)
    job, batch_job = CASES[name]
    job(spark, incoming, work, max_files=1)
    for write in later:
        write()
    got = job(spark, incoming, work, max_files=1)
    full = str(tmp_path / "full")
    _full_copy(spark, src, full)
    want = batch_job(spark, full)
    assert got.schema.simpleString() == want.schema.simpleString()
    assert bag(got.collect()) == bag(want.collect())


def test_hourly_windows_match_batch_counts(spark, data_root, tmp_path):
    # Uses tables that keep the arrival promise (at most three days late); the odd copy is
    # shuffled, so most of its rows would be later than any watermark allows.
    src = f"{data_root}/sf0.01"
    incoming = str(tmp_path / "incoming")
    work = str(tmp_path / "work")
    later = _stage(spark, src, incoming, parts=3, first=2, in_order=True)
    streams.stream_hourly_order_windows(spark, incoming, work, max_files=1)
    for write in later:
        write()
    got = streams.stream_hourly_order_windows(spark, incoming, work, max_files=1)
    assert [f.dataType.simpleString() for f in got.schema.fields] == [
        "timestamp_ntz", "bigint", "bigint"]
    from tests.oracle import sql_rows
    _, want = sql_rows(
        src,
        "SELECT date_trunc('hour', order_time), COUNT(*), COUNT(DISTINCT order_id) "
        "FROM customer_orders WHERE order_time IS NOT NULL GROUP BY 1",
    )
    assert bag(got.collect()) == bag(want)
    # Each closed window was emitted once, with its final figures.
    closed = [tuple(r) for r in spark.read.parquet(f"{work}/closed").collect()]
    assert closed
    assert len({r[0] for r in closed}) == len(closed)
    assert not bag(closed) - bag(want)


def test_late_pickups_match_sql_after_restart(spark, data_root, tmp_path):
    from mealstats.operators.delivery_times import LATE_PICKUPS_SQL
    from tests.oracle import sql_rows
    src, incoming, work = f"{data_root}/odd", str(tmp_path / "incoming"), str(tmp_path / "work")
    later = _stage(spark, src, incoming, parts=3, first=1)
    streams.stream_late_pickups(spark, incoming, work, max_files=1)
    for write in later:
        write()
    got = streams.stream_late_pickups(spark, incoming, work, max_files=1)
    _, want = sql_rows(src, LATE_PICKUPS_SQL)
    assert want and bag(got.collect()) == bag(want)


@pytest.mark.parametrize("name", ["customer_spend", "changes_by_customer"])
def test_snapshot_plus_newer_batches_equals_batch(spark, data_root, tmp_path, monkeypatch, name):
    src = f"{data_root}/odd"
    incoming = str(tmp_path / "incoming")
    work = str(tmp_path / "work")
    job, batch_job = CASES[name]
    later = _stage(spark, src, incoming, parts=3, first=1)
    monkeypatch.setattr(streams, "COMPACT_AFTER_BATCHES", 1)
    job(spark, incoming, work, max_files=1)
    from mealstats.streaming.io import SNAPSHOTS
    from mealstats.plans.storage import list_dirs
    assert list_dirs(spark, f"{work}/result/{SNAPSHOTS}") == ["upto=0"]
    for write in later:
        write()
    monkeypatch.setattr(streams, "COMPACT_AFTER_BATCHES", 100)
    got = job(spark, incoming, work, max_files=1)
    assert list_dirs(spark, f"{work}/result/{SNAPSHOTS}") == ["upto=0"]
    full = str(tmp_path / "full")
    _full_copy(spark, src, full)
    assert bag(got.collect()) == bag(batch_job(spark, full).collect())


def test_rows_of_the_state_are_not_counted(spark, data_root, tmp_path):
    """Counting them would look up every key before it is written."""
    lines = io.read_stream(spark, f"{data_root}/sf0.001", "customer_orders")
    query = io.start_update_query(sr.distinct_orders(lines), str(tmp_path / "result"), str(tmp_path / "checkpoint"))
    query.awaitTermination()
    states = [state for progress in query.recentProgress for state in progress["stateOperators"]]
    assert max(state["numRowsUpdated"] for state in states) > 1
    assert max(state["numRowsTotal"] for state in states) <= 0


def test_texts_of_changes_stay_out_of_the_stream_join(spark, tmp_path, monkeypatch):
    tables = str(tmp_path / "tables")
    lines = [(1, 7, None, None), (1, 7, "", None), (1, 7, "", None), (2, 7, None, " "), (2, None, "2", "4"), (3, 8, "2", None)]
    runs = [(1, "5km"), (1, "5km"), (2, ""), (3, "0 "), (4, "3km")]
    for name, rows, columns in [
        ("customer_orders", lines, "order_id bigint, customer_id bigint, exclusions string, extras string"),
        ("runner_orders", runs, "order_id bigint, distance string"),
    ]:
        spark.createDataFrame(rows, columns).write.parquet(f"{tables}/{name}.parquet")
    joined = []
    start = io.start_summary_query
    monkeypatch.setattr(io, "start_summary_query", lambda rows, *rest: joined.append(rows) or start(rows, *rest))
    found = streams.stream_changes_by_customer(spark, tables, str(tmp_path / "work")).collect()
    # A runner row that comes twice matches its order's lines twice.
    assert [tuple(r) for r in found] == [(None, 1, 0), (7, 5, 2)]
    assert "string" not in dict(joined[0].dtypes).values()
