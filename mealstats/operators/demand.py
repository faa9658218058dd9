"""How many pizzas to expect, hour by hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Weeks that a forecast looks back, and how much less each earlier one counts.
WEEKS_BACK = 8
FADING = 0.8


def hourly_demand_forecast(order_lines: DataFrame, past_weeks: int = 4) -> DataFrame:
    """Pizzas expected in every hour of the week after the latest order, and of the `past_weeks` before it.

    An hour is expected to be like the same hour of the same weekday in the weeks before, of which newer ones
    count more. Only weeks before the hour's own week are used, so the past weeks show how well the forecast
    does: `actual_pizzas` holds what was ordered, null for the coming week.
    """
    hours = order_lines.where(F.col("order_time").isNotNull()).groupBy(
        F.to_date("order_time").alias("day"), F.hour("order_time").alias("hour")
    ).agg(F.count(F.lit(1)).alias("pizzas"))
    span = hours.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("last IS NOT NULL")
    days = F.sequence(F.date_sub("last", 7 * past_weeks - 1), F.date_add("last", 7))
    wanted = span.select("first", "last", F.explode(days).alias("day")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")
    )
    back = F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BACK))).alias("weeks")
    looked_up = wanted.select("*", back).withColumn("then", F.date_sub("day", F.col("weeks") * 7))
    counts = hours.select(F.col("day").alias("then"), "hour", "pizzas")
    weight = F.when((F.col("weeks") > 0) & (F.col("then") >= F.col("first")), F.pow(F.lit(FADING), F.col("weeks")))
    pizzas = F.coalesce("pizzas", F.lit(0))
    start = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours=F.col("hour"))
    return (
        looked_up.join(counts, ["then", "hour"], "left").groupBy("day", "hour", "last")
        .agg(
            F.coalesce(F.sum(weight * pizzas) / F.sum(weight), F.lit(0.0)).alias("expected_pizzas"),
            F.max(F.when((F.col("weeks") == 0) & (F.col("day") <= F.col("last")), pizzas)).alias("actual_pizzas"),
        )
        .select(start.alias("hour_start"), "expected_pizzas", "actual_pizzas")
    )
