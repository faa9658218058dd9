"""Estimating reports as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealstats.operators import approx
from mealstats.sources.tables import delivery_tables, read_table


def approx_visit_days(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.approx.approx_visit_days`."""
    return approx.approx_visit_days(read_table(spark, tables_dir, "purchases"))


def approx_unique_orders(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.approx.approx_unique_orders`."""
    return approx.approx_unique_orders(read_table(spark, tables_dir, "customer_orders"))


def approx_daily_customers(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.approx.approx_daily_customers`."""
    return approx.approx_daily_customers(read_table(spark, tables_dir, "purchases"))


def approx_top_products(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.approx.approx_top_products`."""
    return approx.approx_top_products(
        read_table(spark, tables_dir, "purchases"), read_table(spark, tables_dir, "menu")
    )


def approx_order_size_quantiles(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.approx.approx_order_size_quantiles`."""
    t = delivery_tables(spark, tables_dir)
    return approx.approx_order_size_quantiles(t.customer_orders, t.runner_orders, **options)
