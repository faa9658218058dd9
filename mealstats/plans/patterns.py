"""Patterns that a share of all customers or visits hold, found block by block and then counted exactly."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealstats.plans.storage import cut_lineage

Keep = Callable[[tuple[int, ...], int], bool]
Grow = Callable[[pa.Table, Keep], Iterator[tuple[tuple[int, ...], int]]]
PATTERN = "pattern array<bigint>, times bigint"


def block_count(rows: DataFrame, owner: list[str], per_block: int) -> int:
    """Blocks for the rows if about `per_block` owners go to each."""
    owners = rows.agg(F.approx_count_distinct(F.xxhash64(*owner))).first()[0]
    return math.ceil(owners / per_block) or 1


def frequent_patterns(
    rows: DataFrame, owner: list[str], grow: Grow, min_share: float, blocks: int
) -> tuple[DataFrame, int]:
    """Patterns that at least `min_share` of the owners hold, with how many do (`times`), and the number of owners.

    The rows of an owner, named by the columns `owner`, go to one of the `blocks`.
    `grow(block, keep)` yields the block's patterns and their counts, and extends only those that `keep` accepts; the
    empty pattern counts the owners. What is frequent overall is so in one block at least, hence each block
    first names its frequent patterns, and then all blocks count the patterns that any block has named.
    """
    share = Fraction(str(min_share))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64(*owner), F.lit(blocks)).cast("int"))

    def table(found) -> pa.Table:
        patterns, times = zip(*found, strict=True) if (found := list(found)) else ((), ())
        return pa.table({"pattern": pa.array(patterns, pa.list_(pa.int64())), "times": pa.array(times, pa.int64())})

    def named(block: pa.Table) -> pa.Table:
        least = []

        def keep(pattern: tuple[int, ...], times: int) -> bool:
            if not pattern:
                least.append(share * times)
            return times >= max(1, least[0])

        return table(grow(block, keep))

    def counted(block: pa.Table, patterns: pa.Table) -> pa.Table:
        wanted = set(map(tuple, patterns["pattern"].to_pylist()))
        return table(grow(block, lambda pattern, _: pattern in wanted) if block.num_rows else ())

    patterns = dealt.groupBy("block").applyInArrow(named, PATTERN).select("pattern").distinct()
    everywhere = patterns.crossJoin(rows.sparkSession.range(blocks).select(F.col("id").cast("int").alias("block")))
    counts = dealt.groupBy("block").cogroup(everywhere.groupBy("block")).applyInArrow(counted, PATTERN)
    totals = cut_lineage(counts.groupBy("pattern").agg(F.sum("times").alias("times")))
    total = totals.where(F.size("pattern") == 0).agg(F.sum("times")).first()[0] or 0
    least = max(1, math.ceil(share * total))
    return totals.where((F.size("pattern") > 0) & (F.col("times") >= least)), total


def owner_numbers(block: pa.Table, owner: list[str]) -> np.ndarray:
    """The owner of each row of a block, numbered from 0."""
    number = np.zeros(block.num_rows, np.int64)
    for column in owner:
        values, at = np.unique(block[column].to_numpy(), return_inverse=True)
        number = np.unique(number * len(values) + at, return_inverse=True)[1]
    return number
