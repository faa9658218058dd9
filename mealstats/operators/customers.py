"""Who is active: distinct customers over spans of days, visits to the app, and erasure of the inactive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mealstats.plans.storage import cut_lineage

CID, DATE = "customer_id", "order_date"


def active_customers(purchases: DataFrame, spans: Sequence[int] = (7, 28, 91, 365)) -> DataFrame:
    """Different customers who bought anything in the `span_days` days that end with each sales day.

    A purchase keeps its customer active for a span of days, or until their next purchase. So every customer
    and purchase day adds one on that day and takes one away later, and running sums of these changes over
    the calendar are the exact counts: nobody's days are compared with anybody else's.
    """
    dated = purchases.where(F.col(DATE).isNotNull()).select(CID, DATE)
    days = dated.where(F.col(CID).isNotNull()).distinct()
    following = F.lead(DATE).over(Window.partitionBy(CID).orderBy(DATE))
    span = F.explode(F.array(*(F.lit(s) for s in spans))).alias("span_days")
    stays = days.withColumn("next", following).select(DATE, "next", span)
    ends = F.least("next", F.date_add(DATE, F.col("span_days")))
    changes = stays.select("span_days", F.inline(F.array(
        F.struct(F.col(DATE).alias("day"), F.lit(1).alias("change")), F.struct(ends.alias("day"), F.lit(-1).alias("change")),
    )))
    # Adding nobody on every sales day gives each of them a row.
    sales_days = dated.select(DATE).distinct().select(span, F.col(DATE).alias("day"), F.lit(0).alias("change"))
    per_day = changes.unionByName(sales_days).groupBy("span_days", "day").agg(
        F.sum("change").alias("change"), F.max(F.col("change") == 0).alias("has_sales")
    )
    running = F.sum("change").over(Window.partitionBy("span_days").orderBy("day"))
    return per_day.withColumn("customers", running).where("has_sales").select("day", "span_days", "customers")


ACTIVE_CUSTOMERS_SQL = """
WITH bought AS (SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL)
SELECT day, span_days, COUNT(DISTINCT customer_id) AS customers
FROM (SELECT DISTINCT order_date AS day FROM purchases WHERE order_date IS NOT NULL)
CROSS JOIN (VALUES (7), (28), (91), (365)) spans(span_days)
LEFT JOIN bought ON order_date > day - span_days AND order_date <= day
GROUP BY day, span_days
"""


def app_visits(events: DataFrame, pause_minutes: int = 240) -> DataFrame:
    """Each user's events split into visits by pauses, and how far each visit got.

    `steps` is 1 with a view, 2 with a click after a view, 3 with a purchase after such a click, else 0.
    Events are first split within each user's days. There are few such parts a day, however many events a
    user has, and only these parts are joined across midnight.
    """
    user, pause = "user_id", F.make_dt_interval(mins=F.lit(pause_minutes))
    known = events.where(F.col(user).isNotNull() & F.col("ts").isNotNull()).select(
        user, "ts", "event_id", "event_type", F.to_date("ts").alias("day")
    )
    in_day = Window.partitionBy(user, "day").orderBy("ts")
    begins = F.coalesce(F.col("ts") - F.lag("ts").over(in_day) >= pause, F.lit(True))
    numbered = known.withColumn("begins", begins.cast("int")).withColumn("part", F.sum("begins").over(in_day))
    parts = numbered.groupBy(user, "day", "part").agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
    by_user = Window.partitionBy(user).orderBy("first")
    new = F.coalesce(F.col("first") - F.lag("last").over(by_user) >= pause, F.lit(True))
    starts = parts.withColumn("start", F.when(new, F.col("first"))).select(
        user, "day", "part", F.last("start", ignorenulls=True).over(by_user).alias("visit_start")
    )
    visited = cut_lineage(numbered.drop("begins").join(starts, [user, "day", "part"]))
    of = lambda kind: F.when(F.col("event_type") == kind, F.col("ts"))
    visits = visited.groupBy(user, "visit_start").agg(
        F.max("ts").alias("visit_end"), F.count_distinct("event_id").alias("events"), F.min(of("view")).alias("first_view"),
        F.max(of("click")).alias("last_click"), F.max(of("purchase")).alias("last_purchase"),
    )
    between = (F.col("ts") > F.col("first_view")) & (F.col("ts") < F.col("last_purchase"))
    bought = (
        visited.where("event_type = 'click'").join(visits, [user, "visit_start"]).where(between)
        .select(user, "visit_start", F.lit(True).alias("bought")).distinct()
    )
    steps = (
        F.when(F.col("bought"), 3).when(F.col("last_click") > F.col("first_view"), 2)
        .when(F.col("first_view").isNotNull(), 1).otherwise(0)
    )
    return visits.join(bought, [user, "visit_start"], "left").select(
        user, "visit_start", "visit_end", "events", steps.alias("steps")
    )


APP_VISITS_SQL = """
WITH flagged AS (
    SELECT *, COALESCE(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) >= INTERVAL 240 MINUTE, true) AS begins
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), numbered AS (
    SELECT *, SUM(begins::INT) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM flagged
), clicks AS (
    SELECT user_id, visit, MIN(c.ts) AS first_click
    FROM numbered c JOIN numbered v USING (user_id, visit)
    WHERE c.event_type = 'click' AND v.event_type = 'view' AND c.ts > v.ts GROUP BY ALL
)
SELECT user_id, MIN(ts) AS visit_start, MAX(ts) AS visit_end, COUNT(DISTINCT event_id) AS events,
       CASE WHEN bool_or(event_type = 'purchase' AND ts > first_click) THEN 3
            WHEN ANY_VALUE(first_click) IS NOT NULL THEN 2
            WHEN bool_or(event_type = 'view') THEN 1 ELSE 0 END AS steps
FROM numbered LEFT JOIN clicks USING (user_id, visit) GROUP BY user_id, visit
"""


def inactive_customers(purchases: DataFrame, members: DataFrame, months: int = 24) -> DataFrame:
    """Customers whose purchases and enrolment all lie over `months` months before the latest purchase.

    Customers without any date are not among them.
    """
    bought = purchases.groupBy(CID).agg(F.max(DATE).alias("last"))
    enrolled = members.select(CID, F.col("join_date").alias("last"))
    cutoff = purchases.agg(F.add_months(F.max(DATE), -months)).scalar()
    latest = bought.unionByName(enrolled).where(F.col(CID).isNotNull()).groupBy(CID).agg(F.max("last").alias("last"))
    return latest.where(F.col("last") < cutoff).select(CID)


def without_identity(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """`purchases` with a null customer where the customer is one of `customers`; no row is lost."""
    marked = customers.select(CID, F.lit(True).alias("erased"))
    kept = F.when(F.col("erased").isNull(), F.col(CID)).alias(CID)
    return purchases.join(marked, CID, "left").select(*(kept if c == CID else c for c in purchases.columns))


ERASED_PURCHASES_SQL = """
WITH dates AS (
    SELECT customer_id, order_date AS d FROM purchases UNION ALL SELECT customer_id, join_date FROM members
), inactive AS (
    SELECT customer_id FROM dates GROUP BY customer_id
    HAVING MAX(d) < (SELECT MAX(order_date) FROM purchases) - INTERVAL 24 MONTH
)
SELECT CASE WHEN customer_id NOT IN (SELECT customer_id FROM inactive WHERE customer_id IS NOT NULL)
            THEN customer_id END AS customer_id, order_date, product_id
FROM purchases
"""
