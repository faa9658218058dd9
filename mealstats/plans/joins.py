"""Joins against lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(
    fact: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join a large `fact` frame to a `lookup` frame keyed by `on`.

    Spark broadcasts the lookup side when its size in bytes is below the session's limit, and
    shuffles both sides otherwise. `fact` stays on the left, so that left joins keep all of its
    rows and a hot key in it can be split.
    """
    return fact.join(lookup, on, how)


def unsorted_join(
    fact: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """As `lookup_join`, for single rows of a `fact` frame in which one key can hold a large share.

    Each task keeps its part of the lookup side in memory and reads past the rows of `fact`. A sort-merge
    join would sort them, with all rows of a hot key in one task.
    """
    return fact.join(lookup.hint("shuffle_hash"), on, how)
