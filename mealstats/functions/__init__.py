"""Column expressions shared by the reports; all are built-in Spark expressions."""

from mealstats.functions.calendar import hour_of_day, month_start, months_between_months, weekday_name
from mealstats.functions.delivery import (
    has_any_change,
    has_both_changes,
    has_real_change,
    is_delivered,
    is_long_delivery,
    pizza_label,
)
from mealstats.functions.points import bonus_points, promo_points, promo_window_end

__all__ = [
    "bonus_points",
    "has_any_change",
    "has_both_changes",
    "has_real_change",
    "hour_of_day",
    "is_delivered",
    "is_long_delivery",
    "month_start",
    "months_between_months",
    "pizza_label",
    "promo_points",
    "promo_window_end",
    "weekday_name",
]
