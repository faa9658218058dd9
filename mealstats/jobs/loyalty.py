"""Loyalty reports as jobs over a folder of Parquet tables.

Each function takes a session and the folder holding `<table>.parquet` files, reads the tables
it needs with their declared schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mealstats.operators import loyalty
from mealstats.sources.tables import loyalty_tables


def customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.customer_spend`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.customer_spend(t.purchases, t.menu)


def visit_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.visit_days`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.visit_days(t.purchases)


def visit_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.visit_gaps`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.visit_gaps(t.purchases)


def first_purchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.first_purchase`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.first_purchase(t.purchases, t.menu)


def top_product(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.top_product`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.top_product(t.purchases, t.menu, **options)


def favorite_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.favorite_product`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.favorite_product(t.purchases, t.menu)


def first_after_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.first_after_joining`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.first_after_joining(t.purchases, t.members, t.menu)


def last_before_joining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.last_before_joining`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.last_before_joining(t.purchases, t.members, t.menu)


def last_before_joining_priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.last_before_joining_priced`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.last_before_joining_priced(t.purchases, t.members, t.menu)


def pre_membership_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.pre_membership_totals`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.pre_membership_totals(t.purchases, t.members, t.menu)


def pre_membership_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.pre_membership_units`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.pre_membership_units(t.purchases, t.members, t.menu)


def loyalty_points(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.loyalty_points`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.loyalty_points(t.purchases, t.menu, **options)


def member_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.member_purchases`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.member_purchases(t.purchases, t.menu, t.members)


def promo_points_total(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.promo_points_total`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.promo_points_total(t.purchases, t.members, t.menu, **options)


def promo_points_through_month_end(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.promo_points_through_month_end`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.promo_points_through_month_end(t.purchases, t.members, t.menu, **options)


def promo_points_detail(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.promo_points_detail`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.promo_points_detail(t.purchases, t.members, t.menu, **options)


def membership_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.membership_status`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.membership_status(t.purchases, t.menu, t.members)


def member_purchase_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.member_purchase_rank`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.member_purchase_rank(t.purchases, t.menu, t.members)


def customer_loyalty_summary(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.customer_loyalty_summary`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.customer_loyalty_summary(t.purchases, t.menu, t.members, **options)


def member_conversion_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """See `mealstats.operators.loyalty.member_conversion_summary`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.member_conversion_summary(t.purchases, t.members, t.menu)


def monthly_points_statement(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """See `mealstats.operators.loyalty.monthly_points_statement`."""
    t = loyalty_tables(spark, tables_dir)
    return loyalty.monthly_points_statement(t.purchases, t.members, t.menu, **options)
