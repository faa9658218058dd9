"""Loading jobs: land raw files into the fact tables and merge keyed batches into lookup tables.

Each job takes a session, the folder holding the incoming `<table>.parquet` file or folder, and
optionally the folder of the target table; without one, the table goes to a fresh folder under
the session's checkpoint folder. Each returns the resulting table as a DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from mealstats.plans.storage import new_work_dir
from mealstats.sources import landing
from mealstats.sources.schemas import SCHEMAS
from mealstats.sources.tables import SchemaMismatch, read_table, table_path

log = logging.getLogger(__name__)


def _land(spark: SparkSession, tables_dir: str, name: str, table_dir: str | None) -> DataFrame:
    target = table_dir or f"{new_work_dir(spark, 'tables')}/{name}"
    files = landing.parquet_files(spark, table_path(tables_dir, name))
    result = landing.land_files(spark, files, target, SCHEMAS[name])
    if result.rejected:
        raise SchemaMismatch("refused files: " + "; ".join(result.rejected.values()))
    return result.table


def _merge(spark: SparkSession, tables_dir: str, name: str, key: str, table_dir: str | None) -> DataFrame:
    target = table_dir or f"{new_work_dir(spark, 'tables')}/{name}"
    files = landing.parquet_files(spark, table_path(tables_dir, name))
    if refused := landing.refused_files(spark, files, SCHEMAS[name]):
        raise SchemaMismatch("refused files: " + "; ".join(refused.values()))
    result = landing.merge_keyed(spark, read_table(spark, tables_dir, name), target, key, SCHEMAS[name])
    if result.refused_null_keys:
        log.warning("%s: %d rows without %s were refused", name, result.refused_null_keys, key)
    return result.table


def load_purchases(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Land purchase files into the purchases table, exactly their rows; reruns add nothing."""
    return _land(spark, tables_dir, "purchases", table_dir)


def load_customer_orders(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Land order-line files into the customer_orders table, text and wall-clock times as typed."""
    return _land(spark, tables_dir, "customer_orders", table_dir)


def load_runner_orders(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None
) -> DataFrame:
    """Merge runner assignment files into the runner_orders table keyed by order_id."""
    return _merge(spark, tables_dir, "runner_orders", "order_id", table_dir)


def upsert_members(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge member enrolments into the members table keyed by customer_id.

    Rows with a null customer_id are refused and their number is logged as a warning; applying the
    same batch again changes nothing.
    """
    return _merge(spark, tables_dir, "members", "customer_id", table_dir)
