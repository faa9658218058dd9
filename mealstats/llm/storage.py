"""Intermediate tables of the corpus operators, kept in the session's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mealstats.plans.storage import new_work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` once as Parquet and continue from the files.

    Work above the result is never repeated when an executor is lost, and plans built on it see
    its true size.
    """
    path = new_work_dir(df.sparkSession, f"llm/{purpose}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
