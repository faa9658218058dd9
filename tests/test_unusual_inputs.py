"""Inputs of unusual shape: sub-second times, sub-folders, mixed columns, odd names, long ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mealstats import cli
from mealstats.jobs import loading
from mealstats.operators import toppings
from mealstats.sources.schemas import CUSTOMER_ORDERS, MEMBERS, PURCHASES
from mealstats.sources.tables import SchemaMismatch, read_table
from mealstats.streaming.reports import hourly_windows


def _orders(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_ORDERS)


def test_times_with_fractions_share_their_hour(spark):
    times = [dt.datetime(2021, 3, 14, 2, m, 59, 999_999 - m) for m in range(60)]
    rows = hourly_windows(_orders(spark, [(i, 1, 1, None, None, t) for i, t in enumerate(times)])).collect()
    assert [tuple(r) for r in rows] == [(dt.datetime(2021, 3, 14, 2), 60, 60)]


def test_files_in_sub_folders_are_landed(spark, tmp_path):
    for i, folder in enumerate(("purchases.parquet", "purchases.parquet/day=1", "purchases.parquet/_old")):
        rows = spark.createDataFrame([(i, dt.date(2021, 1, 1), 1)], PURCHASES)
        rows.coalesce(1).write.mode("append").parquet(str(tmp_path / folder))
    table = loading.load_purchases(spark, str(tmp_path), str(tmp_path / "table"))
    assert sorted(r.customer_id for r in table.collect()) == [0, 1]


def test_a_file_with_other_columns_is_refused(spark, tmp_path):
    folder = str(tmp_path / "members.parquet")
    good = spark.createDataFrame([(1, dt.date(2021, 1, 1))], MEMBERS)
    good.write.parquet(folder)
    good.withColumnRenamed("customer_id", "customer").write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch):
        read_table(spark, str(tmp_path), "members")


def test_topping_ids_may_be_as_long_as_a_bigint(spark):
    typed = "9223372036854775807, 9223372036854775808, 0007,x"
    rows = toppings.topping_change_counts(_orders(spark, [(1, 1, 1, typed, None, None)])).collect()
    assert sorted(r.topping_id for r in rows) == [7, 2**63 - 1]


def test_loads_from_the_command_line_add_to_the_table(spark, tmp_path):
    table = str(tmp_path / "members")
    for i in range(2):
        batch = str(tmp_path / f"batch{i}")
        spark.createDataFrame([(i, dt.date(2021, 1, 1))], MEMBERS).write.parquet(f"{batch}/members.parquet")
        assert cli.main(["upsert_members", batch, table]) == 0
    merged = loading.upsert_members(spark, str(tmp_path / "batch0"), table)
    assert sorted(r.customer_id for r in merged.collect()) == [0, 1]


def test_parameters_from_the_command_line(spark, data_root, tmp_path):
    points = []
    for month in ("2021-01-31", "2021-03-01"):
        out = str(tmp_path / month)
        assert cli.main(["promo_points_total", f"{data_root}/sf0.001", out, "--set", f"as_of={month}"]) == 0
        points.append(spark.read.parquet(out).agg(F.sum("points")).first()[0])
    assert points[0] < points[1]
