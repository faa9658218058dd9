"""Month-end versions of the loyalty points table, of which only the newest are kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.functions.calendar import month_start
from mealstats.functions.points import bonus_points
from mealstats.plans.joins import lookup_join
from mealstats.plans.storage import new_work_dir, remove_tree
from mealstats.sources.tables import loyalty_tables

VERSION = "version_month date, customer_id bigint, total_points bigint"


def retain_points_versions(
    spark: SparkSession, tables_dir: str, keep: int = 3, table_dir: str | None = None
) -> DataFrame:
    """Store the points table as of every month's end, and return the newest `keep` versions.

    A version adds one month's points to the version before it; purchases without a date are in
    all of them. An older version is removed once a newer one is complete, so a run that stops
    halfway leaves complete versions behind. Every run writes to a folder of its own under
    `table_dir` (by default the session's checkpoint folder) and removes only its own versions.
    """
    if keep < 1:
        raise ValueError("keep must be at least 1")
    folder = f"{table_dir}/{uuid.uuid4().hex}" if table_dir else new_work_dir(spark, "points_versions")
    t = loyalty_tables(spark, tables_dir)
    priced = lookup_join(t.purchases, t.menu.select("product_id", "price", F.lit(1).alias("on_menu")),
                         "product_id", "left")
    monthly = priced.groupBy(month_start("order_date").alias("month"), "customer_id").agg(
        F.sum(bonus_points()).alias("total_points"), F.count("on_menu").alias("on_menu")
    )
    # The rows of a month lie together, so that a version skips the files of other months.
    monthly.hint("rebalance", "month").write.parquet(f"{folder}/monthly")
    monthly = spark.read.schema(monthly.schema).parquet(f"{folder}/monthly")
    months = [r.month for r in monthly.where("month IS NOT NULL").select("month").distinct().sort("month").collect()]

    points = monthly.where("on_menu > 0").select("month", "customer_id", "total_points")
    latest = points.where("month IS NULL").drop("month")
    versions: list[str] = []
    for month in months:
        added = points.where(F.col("month") == F.lit(month)).drop("month")
        version = latest.unionByName(added).groupBy("customer_id").agg(
            F.sum("total_points").alias("total_points")
        )
        path = f"{folder}/versions/version_month={month}"
        version.write.parquet(path)
        latest = spark.read.schema(version.schema).parquet(path)
        versions.append(path)
        if len(versions) > keep:
            remove_tree(spark, versions.pop(0))
    if not versions:
        return spark.createDataFrame([], VERSION)
    kept = spark.read.schema(VERSION).option("basePath", f"{folder}/versions").parquet(*versions)
    return kept.select("version_month", "customer_id", "total_points")
