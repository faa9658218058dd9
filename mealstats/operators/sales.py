"""Sales trend reports over purchases, menu and members: per day, per month, per joining cohort.

Purchases are counted per key before the menu is consulted wherever the report allows, so the
menu join sees aggregated rows; the menu is a lookup table joined by broadcast after a size check.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealstats.functions.calendar import month_start, months_between_months
from mealstats.operators.loyalty import daily_units
from mealstats.plans.joins import lookup_join, unsorted_join

CID, DATE, PID = "customer_id", "order_date", "product_id"
PURCHASES_PER_BLOCK = 1_000_000


def daily_revenue(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Per sales day: units (all rows), revenue of priced rows (0 if none), distinct buyers.

    Null dates form one row. The distinct-buyer count is planned keyed by (day, customer) first,
    so a busy day is spread over many tasks.
    """
    rows = lookup_join(purchases.select(CID, DATE, PID), menu.select(PID, "price"), PID, "left")
    return rows.groupBy(DATE).agg(
        F.count(F.lit(1)).alias("units"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("revenue"),
        F.count_distinct(CID).alias("customers"),
    )


DAILY_REVENUE_SQL = """
SELECT p.order_date, COUNT(*) AS units, CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS revenue,
       COUNT(DISTINCT p.customer_id) AS customers
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
GROUP BY p.order_date
"""


def _monthly_units(purchases: DataFrame) -> DataFrame:
    """Units per (month, product_id) over rows with a date and a product id."""
    rows = purchases.where(F.col(DATE).isNotNull() & F.col(PID).isNotNull())
    return rows.groupBy(month_start(DATE).alias("month"), PID).agg(
        F.count(F.lit(1)).alias("units")
    )


def product_sales_by_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Units and revenue per menu product per calendar month; ids sharing a name stay apart."""
    monthly = _monthly_units(purchases)
    named = lookup_join(monthly, menu.select(PID, "product_name", "price"), PID)
    return named.select(
        "month", PID, "product_name", "price", "units",
        (F.col("units") * F.col("price")).alias("revenue"),
    )


PRODUCT_SALES_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.product_id, m.product_name,
       m.price, COUNT(*) AS units, COUNT(*) * m.price AS revenue
FROM purchases p JOIN menu m ON p.product_id = m.product_id
WHERE p.order_date IS NOT NULL
GROUP BY 1, m.product_id, m.product_name, m.price
"""


def top_product_per_month(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Every menu product with the month's highest unit count, ties kept.

    The window runs over per-(month, product) counts, one row per product sold that month.
    """
    monthly = lookup_join(_monthly_units(purchases), menu.select(PID, "product_name"), PID)
    best = F.max("units").over(Window.partitionBy("month"))
    return (
        monthly.withColumn("__best", best)
        .where(F.col("units") == F.col("__best"))
        .select("month", PID, "product_name", F.col("units").alias("times_purchased"))
    )


TOP_PRODUCT_PER_MONTH_SQL = """
WITH c AS (
  SELECT CAST(date_trunc('month', p.order_date) AS DATE) AS month, m.product_id, m.product_name,
         COUNT(*) AS times_purchased
  FROM purchases p JOIN menu m ON p.product_id = m.product_id
  WHERE p.order_date IS NOT NULL
  GROUP BY 1, m.product_id, m.product_name)
SELECT month, product_id, product_name, times_purchased FROM c
WHERE times_purchased = (SELECT MAX(times_purchased) FROM c c2 WHERE c2.month = c.month)
"""


def member_cohort_spend(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Members' activity by joining month and calendar months since joining (negative before).

    Only members with a join date and purchases with a date count. active_members counts
    distinct customers; spend sums priced rows and is 0 when nothing adds.
    """
    joined = members.where(F.col("join_date").isNotNull()).select(CID, "join_date")
    units = daily_units(purchases.where(F.col(DATE).isNotNull()))
    rows = lookup_join(units, joined, CID)
    rows = lookup_join(rows, menu.select(PID, "price"), PID, "left")
    return rows.groupBy(
        month_start("join_date").alias("cohort_month"),
        months_between_months("join_date", DATE).alias("months_since_join"),
    ).agg(
        F.count_distinct(CID).alias("active_members"),
        F.sum("units").alias("units"),
        F.coalesce(F.sum(F.col("price") * F.col("units")), F.lit(0)).alias("spend"),
    )


MEMBER_COHORT_SPEND_SQL = """
SELECT CAST(date_trunc('month', b.join_date) AS DATE) AS cohort_month,
       CAST((year(p.order_date) - year(b.join_date)) * 12
            + month(p.order_date) - month(b.join_date) AS INTEGER) AS months_since_join,
       COUNT(DISTINCT p.customer_id) AS active_members, COUNT(*) AS units,
       CAST(COALESCE(SUM(m.price), 0) AS BIGINT) AS spend
FROM purchases p JOIN members b ON p.customer_id = b.customer_id
LEFT JOIN menu m ON p.product_id = m.product_id
WHERE b.join_date IS NOT NULL AND p.order_date IS NOT NULL
GROUP BY 1, 2
"""


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Customers still buying N calendar months after their first purchase month.

    A customer's cohort is the month of their first dated purchase; for every cohort and every
    months_since_first with any buyer, active_customers counts the cohort's customers who
    bought that month, and cohort_customers the cohort's size (its month-0 count). Rows with a
    null customer_id or order_date are left out. Purchases are reduced to distinct (customer,
    month) pairs first, so the window that finds each customer's first month holds at most one
    row per calendar month, however much a house account buys.
    """
    months = (
        purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull())
        .select(CID, month_start(DATE).alias("month"))
        .distinct()
    )
    first = F.min("month").over(Window.partitionBy(CID))
    cohorts = months.select(
        first.alias("cohort_month"),
        months_between_months(first, "month").alias("months_since_first"),
    )
    active = cohorts.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    # The window runs over the aggregate: one row per month since the cohort began.
    month0 = F.when(F.col("months_since_first") == 0, F.col("active_customers"))
    size = F.max(month0).over(Window.partitionBy("cohort_month"))
    return active.withColumn("cohort_customers", size)


CUSTOMER_RETENTION_SQL = """
WITH months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month
    FROM purchases WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), c AS (
    SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM months
), a AS (
    SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER)
               AS months_since_first,
           COUNT(*) AS active_customers
    FROM c GROUP BY 1, 2
)
SELECT a.cohort_month, a.months_since_first, a.active_customers,
       s.active_customers AS cohort_customers
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_since_first = 0
"""


LEVELS = {"all_dishes": "product_id", "all_months": "month", "all_members": "member"}


def _numbered(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each different combination of small numbers, and the combination of every row."""
    mixed = np.zeros(len(columns[0]), np.int64)
    for column in columns:
        mixed = mixed * (column.max() + 1) + column
    return np.unique(mixed, return_index=True, return_inverse=True)[1:]


def _block_subtotals(sales: pa.Table) -> pa.Table:
    """Units, revenue and different customers of some customers' sales, for every choice of the columns in LEVELS."""
    sales = sales.combine_chunks()
    codes = {
        c: pc.dictionary_encode(sales[c], null_encoding="encode").combine_chunks().indices.to_numpy().astype(np.int64)
        for c in (CID, *LEVELS.values())
    }
    units, revenue, known = (sales[c].to_numpy() for c in ("units", "revenue", "known"))
    first_sale, cell = _numbered(*(codes[c] for c in LEVELS.values()))
    parts = []
    for kept in itertools.product((True, False), repeat=len(LEVELS)):
        keys = [k for k, keep in zip(LEVELS.values(), kept) if keep]
        first_cell, group_of_cell = _numbered(np.zeros(len(first_sale), np.int64), *(codes[k][first_sale] for k in keys))
        n, group = len(first_cell), group_of_cell[cell]
        # Each customer counts once in a group.
        once = np.unique(codes[CID][known] * n + group[known])
        sums = {"units": np.zeros(n, np.int64), "revenue": np.zeros(n, np.int64), "customers": np.bincount(once % n, minlength=n)}
        np.add.at(sums["units"], group, units)
        np.add.at(sums["revenue"], group, revenue)
        shown = sales.take(first_sale[first_cell])
        columns = {name: np.full(n, not keep) for name, keep in zip(LEVELS, kept)}
        columns |= {k: shown[k] if k in keys else pa.nulls(n, shown[k].type) for k in LEVELS.values()}
        parts.append(pa.table(columns | sums))
    return pa.concat_tables(parts)


def sales_subtotals(purchases: DataFrame, members: DataFrame, menu: DataFrame) -> DataFrame:
    """Units, revenue and buyers by dish, month and membership, with all subtotals and the grand total.

    `all_dishes`, `all_months` and `all_members` say which columns a row sums over. Customers are dealt into blocks of
    about PURCHASES_PER_BLOCK purchases, so that what a task keeps in memory does not grow with the table. As each
    customer is in one block only, the blocks' subtotals add up.
    """
    blocks = max(purchases.sparkSession.sparkContext.defaultParallelism, math.ceil(purchases.count() / PURCHASES_PER_BLOCK))
    rows = lookup_join(daily_units(purchases), menu.select("product_id", "price"), "product_id")
    rows = unsorted_join(rows, members.select("customer_id", "join_date"), "customer_id", "left")
    joined = F.coalesce(F.col("join_date") <= F.col("order_date"), F.lit(False))
    sales = rows.select(
        F.pmod(F.xxhash64("customer_id"), F.lit(blocks)).alias("block"), "customer_id", "product_id",
        month_start("order_date").alias("month"), F.when(joined, "Y").otherwise("N").alias("member"), "units",
        F.coalesce(F.col("units") * F.col("price"), F.lit(0)).alias("revenue"), F.col("customer_id").isNotNull().alias("known"),
    )
    subtotals = sales.groupBy("block").applyInArrow(
        _block_subtotals, "all_dishes boolean, all_months boolean, all_members boolean, product_id bigint, month date, "
        "member string, units bigint, revenue bigint, customers bigint",
    )
    return subtotals.groupBy(*LEVELS, *LEVELS.values()).agg(*(F.sum(c).alias(c) for c in ("units", "revenue", "customers")))


SALES_SUBTOTALS_SQL = """
WITH sales AS (
    SELECT product_id, CAST(date_trunc('month', order_date) AS DATE) AS month, customer_id, price,
           CASE WHEN join_date <= order_date THEN 'Y' ELSE 'N' END AS member
    FROM purchases JOIN menu USING (product_id) LEFT JOIN members USING (customer_id)
)
SELECT GROUPING(product_id) = 1 AS all_dishes, GROUPING(month) = 1 AS all_months, GROUPING(member) = 1 AS all_members,
       product_id, month, member, COUNT(*) AS units, CAST(COALESCE(SUM(price), 0) AS BIGINT) AS revenue,
       COUNT(DISTINCT customer_id) AS customers
FROM sales GROUP BY CUBE (product_id, month, member)
"""
