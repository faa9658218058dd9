"""Month-end versions of the points table against the points report over the same purchases."""

import os
from datetime import date

from pyspark.sql import functions as F

from mealstats.jobs.points import retain_points_versions
from tests.oracle import bag


def test_purchases_without_dates_make_no_version(spark, tmp_path):
    spark.createDataFrame([(1, None, 1)], "customer_id bigint, order_date date, product_id bigint").write.parquet(
        f"{tmp_path}/purchases.parquet")
    spark.createDataFrame([(1, "sushi", 8)], "product_id bigint, product_name string, price bigint").write.parquet(
        f"{tmp_path}/menu.parquet")
    assert retain_points_versions(spark, str(tmp_path)).collect() == []


def test_unknown_customers_dates_dishes_and_prices(spark, tmp_path):
    day = date.fromisoformat
    purchases = [
        (1, None, 2), (None, None, 2), (1, day("2021-01-05"), 1), (1, day("2021-01-05"), 1), (None, day("2021-01-31"), 2),
        (2, day("2021-02-01"), 9), (2, day("2021-03-01"), 3), (None, day("2021-03-02"), 2), (3, day("2021-03-02"), None),
    ]
    spark.createDataFrame(purchases, "customer_id bigint, order_date date, product_id bigint").write.parquet(
        f"{tmp_path}/purchases.parquet")
    menu = [(1, "sushi", 10), (2, "curry", 15), (3, "ramen", None)]
    spark.createDataFrame(menu, "product_id bigint, product_name string, price bigint").write.parquet(
        f"{tmp_path}/menu.parquet")
    found = retain_points_versions(spark, str(tmp_path), table_dir=f"{tmp_path}/points").collect()
    first = [(1, 550), (None, 300)]
    assert bag(found) == bag(
        [(day("2021-01-01"), *row) for row in first]
        + [(day("2021-02-01"), *row) for row in first]  # nothing on the menu was bought
        + [(day("2021-03-01"), *row) for row in [(1, 550), (None, 450), (2, None)]]
    )


def test_the_stored_points_of_a_month_lie_together(spark, data_root, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        retain_points_versions(spark, f"{data_root}/sf0.001", table_dir=str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    stored = spark.read.parquet(f"{tmp_path}/*/monthly").select("month", F.input_file_name().alias("file"))
    files = stored.distinct().groupBy("month").count().collect()
    assert len(files) > 1 and {r["count"] for r in files} == {1}


def test_no_purchases_make_no_version(spark, tmp_path):
    spark.createDataFrame([], "customer_id bigint, order_date date, product_id bigint").write.parquet(
        f"{tmp_path}/purchases.parquet")
    spark.createDataFrame([(1, "sushi", 8)], "product_id bigint, product_name string, price bigint").write.parquet(
        f"{tmp_path}/menu.parquet")
    assert retain_points_versions(spark, str(tmp_path)).collect() == []
