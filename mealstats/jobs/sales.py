"""Sales trend reports as jobs over a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealstats.operators import dish_sets as sets
from mealstats.operators import marketing, sales
from mealstats.sources.tables import loyalty_tables


def daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.sales.daily_revenue`."""
    t = loyalty_tables(spark, tables_dir)
    return sales.daily_revenue(t.purchases, t.menu)


def product_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.sales.product_sales_by_month`."""
    t = loyalty_tables(spark, tables_dir)
    return sales.product_sales_by_month(t.purchases, t.menu)


def top_product_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.sales.top_product_per_month`."""
    t = loyalty_tables(spark, tables_dir)
    return sales.top_product_per_month(t.purchases, t.menu)


def member_cohort_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.sales.member_cohort_spend`."""
    t = loyalty_tables(spark, tables_dir)
    return sales.member_cohort_spend(t.purchases, t.members, t.menu)


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.sales.customer_retention`."""
    t = loyalty_tables(spark, tables_dir)
    return sales.customer_retention(t.purchases)


def promotion_campaigns(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.marketing.promotion_campaigns`."""
    t = loyalty_tables(spark, tables_dir)
    return marketing.promotion_campaigns(t.purchases, t.members, t.menu, **options)


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.marketing.customer_value_scores`."""
    t = loyalty_tables(spark, tables_dir)
    return marketing.customer_value_scores(t.purchases, t.menu)


def dishes_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.marketing.dishes_bought_together`."""
    t = loyalty_tables(spark, tables_dir)
    return marketing.dishes_bought_together(t.purchases, t.menu)


def dish_sets(spark: SparkSession, tables_dir: str, min_share: float = 0.002, min_dishes: int = 3) -> DataFrame:
    """See `mealstats.operators.dish_sets.dish_sets`."""
    t = loyalty_tables(spark, tables_dir)
    return sets.dish_sets(t.purchases, t.menu, min_share, min_dishes)


def sales_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.sales.sales_subtotals`."""
    t = loyalty_tables(spark, tables_dir)
    return sales.sales_subtotals(t.purchases, t.members, t.menu)
