"""Landing files and merging keyed batches: exact rows, refused files, idempotent reruns."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mealstats.jobs import loading
from mealstats.sources import landing
from mealstats.sources.schemas import CUSTOMER_ORDERS, MEMBERS, PURCHASES
from mealstats.sources.tables import SchemaMismatch
from tests.oracle import bag


def test_land_purchases_exact_and_rerun_adds_nothing(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    table = str(tmp_path / "purchases")
    first = loading.load_purchases(spark, src, table).collect()
    want = spark.read.parquet(f"{src}/purchases.parquet").collect()
    assert bag(first) == bag(want)
    again = loading.load_purchases(spark, src, table).collect()
    assert bag(again) == bag(want)


def test_land_order_lines_keeps_text_and_wall_clock(spark, data_root, tmp_path):
    src = f"{data_root}/odd"
    table = str(tmp_path / "customer_orders")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        got = loading.load_customer_orders(spark, src, table)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
    assert got.schema == CUSTOMER_ORDERS
    want = spark.read.parquet(f"{src}/customer_orders.parquet").collect()
    assert bag(got.collect()) == bag(want)


def test_mismatched_file_is_refused(spark, tmp_path):
    bad = str(tmp_path / "bad.parquet")
    wrong = T.StructType([T.StructField("customer_id", T.StringType()),
                          T.StructField("order_date", T.DateType()),
                          T.StructField("product_id", T.LongType())])
    spark.createDataFrame([("7", dt.date(2021, 1, 1), 1)], wrong).coalesce(1).write.parquet(bad)
    good = str(tmp_path / "good.parquet")
    spark.createDataFrame([(7, dt.date(2021, 1, 1), 1)], PURCHASES).coalesce(1).write.parquet(good)
    files = landing.parquet_files(spark, bad) + landing.parquet_files(spark, good)
    result = landing.land_files(spark, files, str(tmp_path / "t"), PURCHASES)
    assert len(result.rejected) == 1 and all("bad.parquet" in f for f in result.rejected)
    assert [tuple(r) for r in result.table.collect()] == [(7, dt.date(2021, 1, 1), 1)]


def test_merge_members_in_batches_equals_table(spark, data_root, tmp_path):
    members = spark.read.parquet(f"{data_root}/sf0.001/members.parquet")
    table = str(tmp_path / "members")
    parts = members.randomSplit([1.0, 1.0, 1.0], seed=7)
    for p in parts:
        landing.merge_keyed(spark, p, table, "customer_id", MEMBERS)
    again = landing.merge_keyed(spark, parts[1], table, "customer_id", MEMBERS)
    assert bag(again.table.collect()) == bag(members.collect())


def test_merge_replaces_inserts_and_refuses_null_keys(spark, tmp_path):
    table = str(tmp_path / "members")
    d = dt.date
    first = spark.createDataFrame([(1, d(2021, 1, 1)), (2, None)], MEMBERS)
    landing.merge_keyed(spark, first, table, "customer_id", MEMBERS)
    second = spark.createDataFrame([(2, d(2021, 2, 2)), (3, d(2021, 3, 3)), (None, d(2021, 4, 4))],
                                   MEMBERS)
    result = landing.merge_keyed(spark, second, table, "customer_id", MEMBERS)
    assert result.refused_null_keys == 1
    assert sorted(tuple(r) for r in result.table.collect()) == [
        (1, d(2021, 1, 1)), (2, d(2021, 2, 2)), (3, d(2021, 3, 3))]


def test_load_runner_orders_job(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    table = str(tmp_path / "runner_orders")
    first = loading.load_runner_orders(spark, src, table).collect()
    second = loading.load_runner_orders(spark, src, table).collect()
    want = spark.read.parquet(f"{src}/runner_orders.parquet").collect()
    assert bag(first) == bag(want) == bag(second)


def test_job_raises_on_refused_file(spark, tmp_path):
    src = tmp_path / "incoming"
    src.mkdir()
    spark.range(3).withColumn("x", F.lit("a")).write.parquet(str(src / "purchases.parquet"))
    with pytest.raises(SchemaMismatch):
        loading.load_purchases(spark, str(src), str(tmp_path / "t"))


def test_file_that_lacks_a_column_is_refused_by_name(spark, tmp_path):
    folder = f"{tmp_path}/members.parquet"
    for part, columns in (("a", ["customer_id", "join_date"]), ("b", ["customer_id"])):
        rows = spark.createDataFrame([(1, None)], "customer_id bigint, join_date date").select(*columns)
        rows.coalesce(1).write.parquet(f"{folder}/{part}")
    with pytest.raises(SchemaMismatch, match="/b/part-"):
        loading.upsert_members(spark, str(tmp_path))
