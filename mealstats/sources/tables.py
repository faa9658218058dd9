"""Reading the restaurant tables with their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mealstats.sources.schemas import SCHEMAS


class SchemaMismatch(ValueError):
    """A file's columns do not match the declared schema of its table."""


def _shape(schema: T.StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    """Raise SchemaMismatch unless `found` has exactly the declared column names and types."""
    if _shape(found) != _shape(declared):
        raise SchemaMismatch(
            f"{where}: columns {_shape(found)} do not match the declared {_shape(declared)}"
        )


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir` with its declared schema, after checking the files.

    The merged schema of all files, which Spark collects in one job, is compared with the
    declaration first, so a file with renamed or retyped columns fails loudly instead of being read
    as nulls.
    """
    declared = SCHEMAS[name]
    path = table_path(tables_dir, name)
    check_schema(spark.read.option("mergeSchema", True).parquet(path).schema, declared, path)
    return spark.read.schema(declared).parquet(path)


class _Tables:
    """Tables of one domain under a folder, each read (and checked) when first used."""

    def __init__(self, spark: SparkSession, tables_dir: str) -> None:
        self._spark = spark
        self._dir = tables_dir

    def _read(self, name: str) -> DataFrame:
        return read_table(self._spark, self._dir, name)


class LoyaltyTables(_Tables):
    @cached_property
    def purchases(self) -> DataFrame:
        return self._read("purchases")

    @cached_property
    def menu(self) -> DataFrame:
        return self._read("menu")

    @cached_property
    def members(self) -> DataFrame:
        return self._read("members")


class DeliveryTables(_Tables):
    @cached_property
    def customer_orders(self) -> DataFrame:
        return self._read("customer_orders")

    @cached_property
    def runner_orders(self) -> DataFrame:
        return self._read("runner_orders")

    @cached_property
    def pizza_names(self) -> DataFrame:
        return self._read("pizza_names")

    @cached_property
    def runner_pickups(self) -> DataFrame:
        return self._read("runner_pickups")

    @cached_property
    def toppings(self) -> DataFrame:
        return self._read("toppings")

    @cached_property
    def pizza_recipes(self) -> DataFrame:
        return self._read("pizza_recipes")


def loyalty_tables(spark: SparkSession, tables_dir: str) -> LoyaltyTables:
    """purchases, menu and members under `tables_dir`, each read when first used."""
    return LoyaltyTables(spark, tables_dir)


def delivery_tables(spark: SparkSession, tables_dir: str) -> DeliveryTables:
    """The delivery tables under `tables_dir`, each read when first used."""
    return DeliveryTables(spark, tables_dir)
