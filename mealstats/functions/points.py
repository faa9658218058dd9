"""Loyalty point rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bonus_points(
    price: str | Column = "price",
    product_id: str | Column = "product_id",
    *,
    rate: int = 10,
    multiplier: int = 2,
    bonus_id: int = 1,
) -> Column:
    """`rate` points per dollar, times `multiplier` for the bonus dish chosen by id."""
    price = F.col(price) if isinstance(price, str) else price
    pid = F.col(product_id) if isinstance(product_id, str) else product_id
    return price * F.lit(rate) * F.when(pid == F.lit(bonus_id), F.lit(multiplier)).otherwise(
        F.lit(1)
    )


def promo_window_end(join_date: str | Column = "join_date", window_days: int = 7) -> Column:
    """Last day of the joining week: the join date counts as its first day."""
    jd = F.col(join_date) if isinstance(join_date, str) else join_date
    return F.date_add(jd, window_days - 1)


def promo_points(
    *,
    rate: int = 10,
    multiplier: int = 2,
    bonus_name: str = "sushi",
    window_days: int = 7,
) -> Column:
    """Promotional points of one purchase row carrying price, product_name, order_date, join_date.

    The row earns `multiplier` times the base rate when the dish name, right-trimmed, equals
    `bonus_name` exactly, or when the order falls in the joining week (join date through
    join date + window_days - 1). The two bonuses do not stack; a null join date gives no week
    bonus; purchases before joining still earn the base rate.
    """
    name_bonus = F.rtrim(F.col("product_name")) == F.lit(bonus_name)
    week_bonus = F.col("order_date").between(
        F.col("join_date"), promo_window_end("join_date", window_days)
    )
    factor = F.when(name_bonus | week_bonus, F.lit(multiplier)).otherwise(F.lit(1))
    return F.col("price") * F.lit(rate) * factor
