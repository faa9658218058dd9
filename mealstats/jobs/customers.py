"""Customer activity and what customers buy next, as jobs over a folder of Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from mealstats.operators import customers, next_dishes
from mealstats.plans.storage import cut_lineage, new_work_dir
from mealstats.sources.tables import loyalty_tables, read_table


def active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.customers.active_customers`."""
    return customers.active_customers(loyalty_tables(spark, tables_dir).purchases)


def app_visits(spark: SparkSession, tables_dir: str, pause_minutes: int = 240) -> DataFrame:
    """See `mealstats.operators.customers.app_visits`."""
    return customers.app_visits(read_table(spark, tables_dir, "events"), pause_minutes)


def dish_sequences(spark: SparkSession, tables_dir: str, min_share: float = 0.05) -> DataFrame:
    """See `mealstats.operators.next_dishes.dish_sequences`."""
    t = loyalty_tables(spark, tables_dir)
    return next_dishes.dish_sequences(t.purchases, t.menu, min_share)


def dish_suggestions(spark: SparkSession, tables_dir: str, per_customer: int = 5) -> DataFrame:
    """See `mealstats.operators.next_dishes.dish_suggestions`."""
    t = loyalty_tables(spark, tables_dir)
    return next_dishes.dish_suggestions(t.purchases, t.menu, per_customer)


def erase_inactive_customers(
    spark: SparkSession, tables_dir: str, months: int = 24, output_dir: str | None = None
) -> DataFrame:
    """Write `purchases` without the identity of inactive customers and `members` without them.

    Every run writes both tables to a folder of its own under `output_dir` (by default the session's
    checkpoint folder), so a run that stopped halfway is simply run again. Returns the new purchases.
    """
    t = loyalty_tables(spark, tables_dir)
    folder = f"{output_dir}/{uuid.uuid4().hex}" if output_dir else new_work_dir(spark, "erased_customers")
    inactive = cut_lineage(customers.inactive_customers(t.purchases, t.members, months))
    kept = {
        "members": t.members.join(inactive, "customer_id", "left_anti"),
        "purchases": customers.without_identity(t.purchases, inactive),
    }
    for name, table in kept.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return read_table(spark, folder, "purchases")
