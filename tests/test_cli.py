"""The command-line runner finds every report job and writes a report's result."""

from __future__ import annotations

from mealstats import cli
from mealstats.jobs import loyalty
from tests.oracle import bag


def test_lists_report_jobs_only():
    names = set(cli.jobs())
    assert {"promo_points_total", "runner_delivery_summary", "stream_customer_spend",
            "load_purchases", "topping_change_counts"} <= names
    assert "loyalty_results" not in names and "main" not in names


def test_runs_a_report(spark, data_root, tmp_path):
    out = str(tmp_path / "out")
    assert cli.main(["customer_spend", f"{data_root}/odd", out]) == 0
    written = spark.read.parquet(out).collect()
    assert bag(written) == bag(loyalty.customer_spend(spark, f"{data_root}/odd").collect())
