"""Reusable plan shapes: lookup joins, skew-safe per-group extremes, work folders."""

from mealstats.plans.extremes import rank_by_date, rows_at_extreme
from mealstats.plans.joins import lookup_join, unsorted_join
from mealstats.plans.storage import checkpoint_root, cut_lineage, new_work_dir

__all__ = [
    "checkpoint_root",
    "cut_lineage",
    "lookup_join",
    "new_work_dir",
    "rank_by_date",
    "rows_at_extreme",
    "unsorted_join",
]
