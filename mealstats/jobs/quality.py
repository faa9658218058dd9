"""Data checks as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealstats.operators import quality
from mealstats.plans.storage import new_work_dir
from mealstats.sources.tables import delivery_tables, loyalty_tables, read_table


def check_dimension_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report null and repeated keys of the lookup tables, failing the run if there are any.

    The four-row report is computed once and collected (it is one row per lookup table); it is
    returned as a DataFrame after the check passes, and DimensionKeyError is raised otherwise.
    """
    tables = {
        name: read_table(spark, tables_dir, name)
        for name in ("menu", "pizza_names", "members", "runner_orders")
    }
    report = quality.dimension_key_report(tables)
    rows = report.collect()
    quality.assert_dimension_keys(rows)
    return spark.createDataFrame(rows, report.schema)


def purchases_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.quality.purchases_quality_report`."""
    t = loyalty_tables(spark, tables_dir)
    return quality.purchases_quality_report(t.purchases, t.menu)


def orders_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.quality.orders_quality_report`."""
    t = delivery_tables(spark, tables_dir)
    return quality.orders_quality_report(t.customer_orders, t.runner_orders, t.pizza_names)


def quarantine_unpriced_purchases(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None
) -> DataFrame:
    """Write purchase rows that cannot be priced to a quarantine table and return that table.

    The table goes to `quarantine_dir`, or to a fresh folder under the session's checkpoint
    folder. The purchases table itself is left as it is.
    """
    t = loyalty_tables(spark, tables_dir)
    target = quarantine_dir or new_work_dir(spark, "quarantine/unpriced_purchases")
    quality.unpriced_purchases(t.purchases, t.menu).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
