"""Per-group "first day" and "rank by date" without windows over raw rows.

A window partitioned by customer sends every row of a customer to one task; one house account can
hold a large share of all purchases, so that task would have to sort a share of the whole table.
These helpers aggregate first, where partial aggregation absorbs hot keys, and then join the
small per-group result back on the group keys *and* the date, which spreads a hot customer's rows
over as many tasks as it has dates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Join on `cols` treating null as equal to null; the right side's copies are dropped."""
    renamed = right.select(
        *[F.col(c).alias(f"__r_{c}") for c in cols],
        *[c for c in right.columns if c not in cols],
    )
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{c}" for c in cols])


def rows_at_extreme(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    *,
    latest: bool = False,
    nulls_first: bool = True,
) -> DataFrame:
    """Rows of `df` whose `order_col` is the earliest (or latest) of their group, ties kept.

    Equivalent to keeping DENSE_RANK() = 1 over PARTITION BY keys ORDER BY order_col. A null
    `order_col` ranks first when `nulls_first` (ascending SQL default) and is otherwise ignored
    unless the whole group is null. Null keys form a group of their own.
    """
    keys = list(keys)
    col = F.col(order_col)
    best = F.max(col) if latest else F.min(col)
    per_group = df.groupBy(*keys).agg(
        best.alias("__best"), F.max(col.isNull().cast("int")).alias("__has_null")
    )
    pick = F.when((F.col("__has_null") == 1) & F.lit(nulls_first), F.lit(None)).otherwise(
        F.col("__best")
    )
    per_group = per_group.select(*keys, pick.alias(order_col))
    # The per-group side grows with the number of groups, so no broadcast is forced here:
    # adaptive execution turns this join into a broadcast at run time when the measured
    # aggregate is small, and keeps a shuffle join split by (keys, date) when it is not.
    return _null_safe_join(df, per_group, [*keys, order_col], "left_semi")


def rank_by_date(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    name: str = "ranking",
    units: str | None = None,
) -> DataFrame:
    """One row per (keys, date) with RANK() of that date among the group's rows.

    The rank is 1 plus the number of the group's rows with a strictly earlier date, so equal
    dates share a rank and leave gaps (1, 1, 3). A row of `df` stands for as many rows as its
    `units` column says, if one is named. Rows are counted per (keys, date) before the
    window runs, so a group holds one row per distinct date rather than one per purchase.
    """
    keys = list(keys)
    per_date = df.groupBy(*keys, date_col).agg(
        (F.sum(units) if units else F.count(F.lit(1))).alias("__n")
    )
    before = Window.partitionBy(*keys).orderBy(date_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("__n").over(before), F.lit(0)) + 1).cast("int")
    return per_date.select(*keys, date_col, rank.alias(name))
