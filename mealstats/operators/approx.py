"""Estimates for very large tables: distinct counts by HyperLogLog sketch, quantiles by sketch.

Distinct counts use Spark's HLL sketch aggregate (`hll_sketch_agg`, a DataSketches HLL held as
one compact binary buffer per group): a group keeps an exact list of hashes while it is small and
switches to a fixed 2^lg_k-register sketch when it grows, so a customer with a huge history or a
day with a huge crowd costs no more memory than any other. Partial sketches merge across tasks
before the shuffle. Precision is a parameter; the defaults keep estimates well inside a 5% (2%
for the order count) bound: relative standard error is about 1.04 / sqrt(2^lg_k).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealstats.operators.delivery import delivered_order_sizes
from mealstats.plans.joins import lookup_join

CID, DATE, PID = "customer_id", "order_date", "product_id"


def distinct_estimate(col, lg_k: int):
    """Estimated number of distinct non-null values of an integer or string column; 0 if none."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k)), F.lit(0))


def approx_visit_days(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null purchase dates per customer (exact set of customers).

    Dates enter the sketch as days since the epoch; an all-null customer gets 0.
    """
    days = F.unix_date(F.col(DATE))
    return purchases.groupBy(CID).agg(distinct_estimate(days, lg_k).alias("visit_count"))


def approx_unique_orders(customer_orders: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct non-null order ids; 0 on an empty table."""
    return customer_orders.agg(
        distinct_estimate(F.col("order_id"), lg_k).alias("total_unique_orders")
    )


def approx_daily_customers(purchases: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null buyers per purchase date (exact set of dates, nulls one row)."""
    return purchases.groupBy(DATE).agg(distinct_estimate(F.col(CID), lg_k).alias("customers"))


def approx_top_products(purchases: DataFrame, menu: DataFrame, k: int = 10) -> DataFrame:
    """The k best-selling menu products with their unit counts.

    Counting per product_id is already bounded: each task holds one counter per product id it
    sees, and partial counts merge before the shuffle, so the counts returned are exact (well
    within any estimate's tolerance). Ties in count go to the lower product_id.
    """
    counts = purchases.where(F.col(PID).isNotNull()).groupBy(PID).agg(
        F.count(F.lit(1)).alias("times_purchased")
    )
    named = lookup_join(counts, menu.select(PID, "product_name"), PID)
    return named.orderBy(F.desc("times_purchased"), PID).limit(k).select(
        PID, "product_name", "times_purchased"
    )


def approx_order_size_quantiles(
    customer_orders: DataFrame,
    runner_orders: DataFrame,
    quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of delivered order size, one row per quantile.

    Each value is one of the observed sizes, within rank error 1/accuracy of the exact quantile.
    No rows when nothing is delivered.
    """
    sizes = delivered_order_sizes(customer_orders, runner_orders)
    qs = list(quantiles)
    est = sizes.agg(
        F.percentile_approx("pizza_per_order", qs, accuracy).alias("__v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"),
                         F.col("__v").alias("pizza_per_order"))
    return est.select(F.explode(F.when(F.col("__v").isNotNull(), pairs)).alias("__p")).select(
        F.col("__p.quantile").alias("quantile"),
        F.col("__p.pizza_per_order").cast("bigint").alias("pizza_per_order"),
    )
