"""Declared schemas of the restaurant tables.

Every column is nullable: the reports define what happens to null and dirty values, so nothing
is rejected at read time except a file whose columns do not match the declaration.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("product_id", T.LongType()),
    ]
)

MENU = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("price", T.LongType()),
    ]
)

MEMBERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("join_date", T.DateType()),
    ]
)

CUSTOMER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("pizza_id", T.LongType()),
        T.StructField("exclusions", T.StringType()),
        T.StructField("extras", T.StringType()),
        T.StructField("order_time", T.TimestampNTZType()),
    ]
)

RUNNER_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("runner_id", T.LongType()),
        T.StructField("distance", T.StringType()),
    ]
)

PIZZA_NAMES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("pizza_name", T.StringType()),
    ]
)

RUNNER_PICKUPS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("pickup_time", T.TimestampNTZType()),
        T.StructField("duration", T.StringType()),
    ]
)

TOPPINGS = T.StructType(
    [
        T.StructField("topping_id", T.LongType()),
        T.StructField("topping_name", T.StringType()),
    ]
)

PIZZA_RECIPES = T.StructType(
    [
        T.StructField("pizza_id", T.LongType()),
        T.StructField("toppings", T.ArrayType(T.LongType())),
    ]
)

EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "purchases": PURCHASES,
    "menu": MENU,
    "members": MEMBERS,
    "customer_orders": CUSTOMER_ORDERS,
    "runner_orders": RUNNER_ORDERS,
    "pizza_names": PIZZA_NAMES,
    "runner_pickups": RUNNER_PICKUPS,
    "toppings": TOPPINGS,
    "pizza_recipes": PIZZA_RECIPES,
    "events": EVENTS,
}

# Lookup tables and the column each is keyed by; reports join on these keys and assume them unique.
DIMENSION_KEYS: dict[str, str] = {
    "menu": "product_id",
    "pizza_names": "pizza_id",
    "members": "customer_id",
    "runner_orders": "order_id",
}
