"""Reports for planning offers: campaign points, customer scores and dishes bought together."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealstats.functions.points import promo_points
from mealstats.operators.loyalty import daily_units, month_end
from mealstats.plans.joins import lookup_join
from mealstats.plans.storage import cut_lineage

CID, DATE, PID = "customer_id", "order_date", "product_id"


class Campaign(NamedTuple):
    """One promotion: its name, a day of its last month, and its rates."""

    name: str
    as_of: str | dt.date
    window_days: int
    bonus_name: str
    rate: int
    multiplier: int


CAMPAIGNS = [
    Campaign("january", "2021-01-31", 7, "sushi", 10, 2),
    Campaign("winter", "2022-02-10", 14, "miso soup", 10, 3),
    Campaign("year_end", "2023-12-31", 7, "sushi", 5, 2),
]


def promotion_campaigns(
    purchases: DataFrame, members: DataFrame, menu: DataFrame, campaigns: list[Campaign] = CAMPAIGNS
) -> DataFrame:
    """Points that each member earns in each campaign, from one pass over the purchases.

    A campaign counts purchases before the last day of its month, by the rules of
    `mealstats.operators.loyalty.promo_points_total`. Members without such purchases are absent.
    """
    ends = [month_end(c.as_of) for c in campaigns]
    units = daily_units(purchases.where(F.col(DATE) < F.lit(max(ends))))
    rows = lookup_join(units, members.select(CID, "join_date"), CID)
    rows = lookup_join(rows, menu.select(PID, "product_name", "price"), PID)
    totals = []
    for campaign, end in zip(campaigns, ends):
        counts = F.col(DATE) < F.lit(end)
        points = F.col("units") * promo_points(
            rate=campaign.rate, multiplier=campaign.multiplier,
            bonus_name=campaign.bonus_name, window_days=campaign.window_days,
        )
        totals.append(F.struct(
            F.lit(campaign.name).alias("campaign"),
            F.sum(F.when(counts, points)).alias("points"),
            F.count_if(counts).alias("purchases"),
        ))
    per_member = rows.groupBy(CID).agg(F.array(*totals).alias("totals"))
    return (
        per_member.select(CID, F.inline("totals"))
        .where("purchases > 0")
        .select("campaign", CID, "points")
    )


PROMOTION_CAMPAIGNS_SQL = """
WITH campaigns(campaign, cutoff, window_days, bonus_name, rate, multiplier) AS (VALUES
    ('january', DATE '2021-01-31', 7, 'sushi', 10, 2),
    ('winter', DATE '2022-02-28', 14, 'miso soup', 10, 3),
    ('year_end', DATE '2023-12-31', 7, 'sushi', 5, 2)
)
SELECT campaign, customer_id, CAST(SUM(price * rate * CASE
           WHEN rtrim(product_name, ' ') = bonus_name THEN multiplier
           WHEN order_date - join_date BETWEEN 0 AND window_days - 1 THEN multiplier
           ELSE 1 END) AS BIGINT) AS points
FROM purchases JOIN members USING (customer_id) JOIN menu USING (product_id)
JOIN campaigns ON order_date < cutoff
GROUP BY campaign, customer_id
"""


def _scores(customers: DataFrame, measure: str, score: str) -> DataFrame:
    """A score from 1 to 5 for every distinct value of `measure`, by how many customers have less.

    Customers are counted per value, and values per block of a thousand, so that neither running
    sum puts all customers in order in one place.
    """
    values = customers.groupBy(measure).agg(F.count(F.lit(1)).alias("__n"))
    values = values.withColumn("__block", F.expr(f"{measure} div 1000"))
    blocks = values.groupBy("__block").agg(F.sum("__n").alias("__in_block"))
    blocks = blocks.select(
        "__block",
        (F.sum("__in_block").over(Window.orderBy("__block")) - F.col("__in_block")).alias("__below"),
        F.sum("__in_block").over(Window.partitionBy()).alias("__all"),
    )
    in_block = F.sum("__n").over(Window.partitionBy("__block").orderBy(measure)) - F.col("__n")
    return (
        values.withColumn("__less", in_block)
        .join(blocks, "__block")
        .select(measure, F.expr("1 + 5 * (__below + __less) div __all").cast("int").alias(score))
    )


def customer_value_scores(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """How recently, how often and for how much each customer buys, each scored from 1 to 5.

    A score is one plus the fifths of all customers who do strictly worse. Days count back from the
    latest purchase of all. Customers without a dated purchase are left out.
    """
    units = daily_units(purchases.where(F.col(CID).isNotNull()))
    priced = lookup_join(units, menu.select(PID, "price"), PID, "left")
    days = priced.groupBy(CID, DATE).agg(F.sum(F.col("price") * F.col("units")).alias("sales"))
    customers = cut_lineage(
        days.groupBy(CID)
        .agg(
            F.unix_date(F.max(DATE)).alias("last_day"),
            F.count(DATE).alias("visit_count"),
            F.coalesce(F.sum("sales"), F.lit(0)).alias("total_sales"),
        )
        .where(F.col("last_day").isNotNull())
    )
    latest = purchases.agg(F.unix_date(F.max(DATE))).scalar()
    scored = customers
    for measure, score in (("last_day", "recency_score"), ("visit_count", "visit_score"),
                           ("total_sales", "sales_score")):
        scored = scored.join(_scores(customers, measure, score), measure)
    return scored.select(
        CID, (latest - F.col("last_day")).alias("recency_days"), "visit_count", "total_sales",
        "recency_score", "visit_score", "sales_score",
    )


CUSTOMER_VALUE_SCORES_SQL = """
WITH customers AS (
    SELECT customer_id, CAST((SELECT MAX(order_date) FROM purchases) - MAX(order_date) AS INTEGER) AS recency_days,
           COUNT(DISTINCT order_date) AS visit_count,
           CAST(COALESCE(SUM(price), 0) AS BIGINT) AS total_sales
    FROM purchases LEFT JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id HAVING MAX(order_date) IS NOT NULL
)
SELECT *, 1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // COUNT(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY visit_count) - 1) // COUNT(*) OVER () AS visit_score,
       1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // COUNT(*) OVER () AS sales_score
FROM customers
"""


def dishes_bought_together(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Pairs of dishes that share a visit, and how much more often than chance (`lift`).

    A visit is a customer's day. Visits with the same dishes are counted before their pairs are
    formed; a visit has at most as many dishes as the menu.
    """
    bought = purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull()).select(CID, DATE, PID)
    visits = (
        lookup_join(bought, menu.select(PID), PID)
        .groupBy(CID, DATE)
        .agg(F.array_sort(F.collect_set(PID)).alias("dishes"))
    )
    baskets = cut_lineage(visits.groupBy("dishes").agg(F.count(F.lit(1)).alias("visits")))
    # Each dish is paired with itself too, which counts its visits.
    pairs = cut_lineage(
        baskets.select("visits", "dishes", F.posexplode("dishes").alias("at", "product_a"))
        .select("visits", "product_a",
                F.explode(F.slice("dishes", F.col("at") + 1, F.size("dishes"))).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("visits").alias("visits"))
    )
    single = pairs.where("product_a = product_b")
    names = menu.select(PID, "product_name")

    def dish(side: str) -> DataFrame:
        known = single.select(F.col("product_a").alias(PID), F.col("visits").alias(f"visits_{side}"))
        return known.join(names, PID).withColumnsRenamed(
            {PID: f"product_{side}", "product_name": f"name_{side}"}
        )

    both, a, b = (F.col(c).cast("double") for c in ("visits", "visits_a", "visits_b"))
    return (
        pairs.where("product_a < product_b")
        .join(dish("a"), "product_a")
        .join(dish("b"), "product_b")
        .select(
            "product_a", "product_b", "name_a", "name_b", "visits",
            (both / a).alias("share_a"), (both / b).alias("share_b"),
            (both * baskets.agg(F.sum("visits")).scalar() / (a * b)).alias("lift"),
        )
    )


DISHES_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, order_date, product_id FROM purchases JOIN menu USING (product_id)
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
), dishes AS (
    SELECT product_id, product_name, COUNT(*) AS n FROM bought JOIN menu USING (product_id) GROUP BY ALL
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS visits
    FROM bought a JOIN bought b USING (customer_id, order_date)
    WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, a.product_name AS name_a, b.product_name AS name_b, visits,
       visits / a.n AS share_a, visits / b.n AS share_b,
       visits * (SELECT COUNT(DISTINCT (customer_id, order_date)) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN dishes a ON product_a = a.product_id JOIN dishes b ON product_b = b.product_id
"""
