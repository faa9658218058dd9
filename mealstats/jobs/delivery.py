"""Delivery reports as jobs over a folder of Parquet tables.

Each function takes a session and the folder holding `<table>.parquet` files, reads the tables
it needs with their declared schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealstats.operators import delivery, delivery_times, demand, toppings
from mealstats.plans.storage import cut_lineage, new_work_dir
from mealstats.sources.tables import delivery_tables


def items_ordered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.items_ordered`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.items_ordered(t.customer_orders)


def unique_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.unique_orders`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.unique_orders(t.customer_orders)


def deliveries_by_runner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.deliveries_by_runner`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.deliveries_by_runner(t.runner_orders)


def delivered_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.delivered_by_type`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.delivered_by_type(t.customer_orders, t.runner_orders, t.pizza_names)


def ordered_by_customer_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.ordered_by_customer_and_type`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.ordered_by_customer_and_type(t.customer_orders, t.pizza_names)


def ordered_by_customer_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.ordered_by_customer_pivot`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.ordered_by_customer_pivot(t.customer_orders, t.pizza_names)


def delivered_order_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.delivered_order_sizes`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.delivered_order_sizes(t.customer_orders, t.runner_orders)


def largest_delivered_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.largest_delivered_order`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.largest_delivered_order(t.customer_orders, t.runner_orders)


def changes_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.changes_by_customer`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.changes_by_customer(t.customer_orders, t.runner_orders)


def changes_by_customer_nonblank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.changes_by_customer_nonblank`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.changes_by_customer_nonblank(t.customer_orders, t.runner_orders)


def delivered_with_both_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.delivered_with_both_changes`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.delivered_with_both_changes(t.customer_orders, t.runner_orders)


def volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.volume_by_hour`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.volume_by_hour(t.customer_orders)


def volume_by_weekday(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.delivery.volume_by_weekday`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.volume_by_weekday(t.customer_orders, **options)


def volume_by_true_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.volume_by_true_weekday`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.volume_by_true_weekday(t.customer_orders)


def volume_by_weekday_and_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.volume_by_weekday_and_hour`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.volume_by_weekday_and_hour(t.customer_orders)


def daily_order_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.daily_order_volume`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.daily_order_volume(t.customer_orders)


def orders_without_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.orders_without_delivery`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.orders_without_delivery(t.customer_orders, t.runner_orders)


def runner_delivery_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.runner_delivery_summary`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.runner_delivery_summary(t.runner_orders, t.customer_orders)


def customer_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.customer_order_counts`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.customer_order_counts(t.customer_orders, t.runner_orders)


def delivery_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery.delivery_kpis`."""
    t = delivery_tables(spark, tables_dir)
    return delivery.delivery_kpis(t.customer_orders, t.runner_orders)


def topping_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.toppings.topping_change_counts`."""
    t = delivery_tables(spark, tables_dir)
    return toppings.topping_change_counts(t.customer_orders)


def ingredient_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.toppings.ingredient_usage`."""
    t = delivery_tables(spark, tables_dir)
    return toppings.ingredient_usage(t.customer_orders, t.runner_orders, t.pizza_recipes, t.toppings)


def kitchen_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.toppings.kitchen_tickets`."""
    t = delivery_tables(spark, tables_dir)
    return toppings.kitchen_tickets(t.customer_orders, t.pizza_names, t.toppings)


def delivery_log(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the typed log of delivered orders as a table, and return that table.

    `output_dir`, or a fresh folder under the session's checkpoint folder, gets the table `log`,
    and in `unreadable` the orders whose distance or duration text is no number. Neither may exist.
    """
    t = delivery_tables(spark, tables_dir)
    target = output_dir or new_work_dir(spark, "delivery_log")
    log = delivery_times.delivery_log(t.runner_orders, t.customer_orders, t.runner_pickups)
    log.write.parquet(f"{target}/log")
    unreadable = delivery_times.unreadable_deliveries(t.runner_orders, t.runner_pickups)
    unreadable.write.parquet(f"{target}/unreadable")
    return spark.read.schema(log.schema).parquet(f"{target}/log")


def runner_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery_times.runner_speed`."""
    t = delivery_tables(spark, tables_dir)
    log = delivery_times.delivery_log(t.runner_orders, t.customer_orders, t.runner_pickups)
    return delivery_times.runner_speed(log)


def delivery_time_by_order_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery_times.delivery_time_by_order_size`."""
    t = delivery_tables(spark, tables_dir)
    log = delivery_times.delivery_log(t.runner_orders, t.customer_orders, t.runner_pickups)
    return delivery_times.delivery_time_by_order_size(cut_lineage(log))


def peak_runners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.delivery_times.peak_runners`."""
    t = delivery_tables(spark, tables_dir)
    log = delivery_times.delivery_log(t.runner_orders, t.customer_orders, t.runner_pickups)
    return delivery_times.peak_runners(log)


def hourly_demand_forecast(spark: SparkSession, tables_dir: str, past_weeks: int = 4) -> DataFrame:
    """See `mealstats.operators.demand.hourly_demand_forecast`."""
    return demand.hourly_demand_forecast(delivery_tables(spark, tables_dir).customer_orders, past_weeks)
