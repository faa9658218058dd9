"""Whole-script batch runs: every loyalty or every delivery result set, written in one run.

Each result set is its own Spark job, planned with column pruning and pushed-down filters, and
several are submitted at once; the loyalty run also shares work between result sets (see
`loyalty_report_batch`). A run writes each result set as Parquet under
`<output_dir>/<report name>`, and returns a manifest with one row per result set: its name,
where it was written and how many rows it holds. Reports that define an order (member_purchases,
top_product, changes_by_customer...) are written in that order.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor, wait

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealstats.operators import delivery, loyalty
from mealstats.plans.storage import new_work_dir, remove_tree
from mealstats.sources.tables import delivery_tables, loyalty_tables


Derivation = tuple[str, Callable[[DataFrame], DataFrame]]


def _write_all(
    spark: SparkSession,
    results: dict[str, Callable[[], DataFrame]],
    output_dir: str,
    derived: dict[str, Derivation] | None = None,
    order: list[str] | None = None,
    concurrent_jobs: int = 4,
    stored_by: dict[str, str] | None = None,
) -> DataFrame:
    """Write every result set under `output_dir`, `concurrent_jobs` Spark jobs at a time.

    Each result set is its own job; submitting several from driver threads lets the scheduler
    fill executors that one job's small final stages would leave idle. A `derived` result set
    names another result set and a function of it: it is built from that set's written files,
    as soon as they are complete, instead of from the source tables again. Any failure fails
    the run once the other jobs have finished. Working sets, whose names start with "_", feed
    derived sets and are removed when the run ends. Those in `stored_by` are kept in buckets of the column
    named there, so that sets derived from them join and count by it without a shuffle. The manifest lists result sets in `order`
    (default: as given, without working sets whose names start with "_"); its row counts come
    from the written files' footers.
    """
    derived = derived or {}
    tables = {name: f"{name.strip('_')}_{uuid.uuid4().hex}" for name in stored_by or {}}

    def path_of(name: str) -> str:
        return f"{output_dir}/{name}"

    def write(name: str, build: Callable[[], DataFrame]) -> None:
        if name not in tables:
            build().write.mode("overwrite").parquet(path_of(name))
            return
        key, buckets = stored_by[name], int(spark.conf.get("spark.sql.shuffle.partitions"))
        writer = build().repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
        writer.option("path", path_of(name)).saveAsTable(tables[name])

    def read(name: str) -> DataFrame:
        return spark.table(tables[name]) if name in tables else spark.read.parquet(path_of(name))

    def write_after(name: str, source: Future, derive: Callable[[DataFrame], DataFrame]) -> None:
        source.result()
        write(name, lambda: derive(read(derived[name][0])))

    pool = ThreadPoolExecutor(max_workers=max(1, concurrent_jobs))
    waiting = ThreadPoolExecutor(max_workers=max(1, len(derived)))
    try:
        futures = {name: pool.submit(write, name, build) for name, build in results.items()}
        for name, (source, derive) in derived.items():
            futures[name] = waiting.submit(write_after, name, futures[source], derive)
        wait(list(futures.values()))
        for future in futures.values():
            future.result()
    finally:
        pool.shutdown()
        waiting.shutdown()
        for table in tables.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
        for name in [*results, *derived]:
            if name.startswith("_"):
                remove_tree(spark, path_of(name))
    manifest = None
    for name in order or [n for n in [*results, *derived] if not n.startswith("_")]:
        counted = spark.read.parquet(path_of(name)).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("result_set"), F.lit(path_of(name)).alias("path"), "rows"
        )
        manifest = counted if manifest is None else manifest.unionByName(counted)
    return manifest


# Working sets shared by several result sets; a run removes them when it ends.
DAILY_UNITS = "_daily_units"
FIGURES = "_customer_figures"
LINE_FIGURES = "_line_figures"
DELIVERED_COUNTS = "_delivered_line_counts"

# The loyalty result sets in the order of the original script.
LOYALTY_RESULT_SETS = (
    "customer_spend",
    "visit_days",
    "first_purchase",
    "top_product",
    "favorite_product",
    "first_after_joining",
    "last_before_joining",
    "last_before_joining_priced",
    "pre_membership_totals",
    "loyalty_points",
    "member_purchases",
    "promo_points_total",
    "promo_points_detail",
    "membership_status",
    "member_purchase_rank",
)


# The delivery result sets in the order of the original script.
DELIVERY_RESULT_SETS = (
    "items_ordered",
    "unique_orders",
    "deliveries_by_runner",
    "delivered_by_type",
    "ordered_by_customer_and_type",
    "delivered_order_sizes",
    "changes_by_customer",
    "delivered_with_both_changes",
    "volume_by_hour",
    "volume_by_weekday",
)


def loyalty_results(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every customer and loyalty result set, in the order of the original script."""
    t = loyalty_tables(spark, tables_dir)
    p, mn, mb = t.purchases, t.menu, t.members
    return {
        "customer_spend": lambda: loyalty.customer_spend(p, mn),
        "visit_days": lambda: loyalty.visit_days(p),
        "first_purchase": lambda: loyalty.first_purchase(p, mn),
        "top_product": lambda: loyalty.top_product(p, mn),
        "favorite_product": lambda: loyalty.favorite_product(p, mn),
        "first_after_joining": lambda: loyalty.first_after_joining(p, mb, mn),
        "last_before_joining": lambda: loyalty.last_before_joining(p, mb, mn),
        "last_before_joining_priced": lambda: loyalty.last_before_joining_priced(p, mb, mn),
        "pre_membership_totals": lambda: loyalty.pre_membership_totals(p, mb, mn),
        "loyalty_points": lambda: loyalty.loyalty_points(p, mn),
        "member_purchases": lambda: loyalty.member_purchases(p, mn, mb),
        "promo_points_total": lambda: loyalty.promo_points_total(p, mb, mn),
        "promo_points_detail": lambda: loyalty.promo_points_detail(p, mb, mn),
        "membership_status": lambda: loyalty.membership_status(p, mn, mb),
        "member_purchase_rank": lambda: loyalty.member_purchase_rank(p, mn, mb),
    }


def delivery_results(spark: SparkSession, tables_dir: str) -> dict[str, Callable[[], DataFrame]]:
    """Builders of every order and delivery result set, in the order of the original script."""
    t = delivery_tables(spark, tables_dir)
    co, ro, pn = t.customer_orders, t.runner_orders, t.pizza_names
    return {
        "items_ordered": lambda: delivery.items_ordered(co),
        "unique_orders": lambda: delivery.unique_orders(co),
        "deliveries_by_runner": lambda: delivery.deliveries_by_runner(ro),
        "delivered_by_type": lambda: delivery.delivered_by_type(co, ro, pn),
        "ordered_by_customer_and_type": lambda: delivery.ordered_by_customer_and_type(co, pn),
        "delivered_order_sizes": lambda: delivery.delivered_order_sizes(co, ro),
        "changes_by_customer": lambda: delivery.changes_by_customer(co, ro),
        "delivered_with_both_changes": lambda: delivery.delivered_with_both_changes(co, ro),
        "volume_by_hour": lambda: delivery.volume_by_hour(co),
        "volume_by_weekday": lambda: delivery.volume_by_weekday(co),
    }


def loyalty_report_batch(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every loyalty result set under `output_dir` (default: a fresh work folder).

    The run shares work between result sets that the script computes separately. Purchases are
    counted once per customer, day and dish and stored by customer, in a working table that the run removes
    at the end. All result sets start from there, and only the sort by dish name shuffles purchases again.
    Spend, visit days and points are projections of one per-customer aggregation; the promotional total is
    summed from the written promotional detail, and the membership flags are the written ranked flags
    without the rank. Each result equals its report run alone.
    """
    out = output_dir or new_work_dir(spark, "reports/loyalty")
    t = loyalty_tables(spark, tables_dir)
    p, mn, mb = t.purchases, t.menu, t.members
    results = {DAILY_UNITS: lambda: loyalty.daily_units(p)}
    derived = {
        FIGURES: (DAILY_UNITS, lambda units: loyalty.customer_figures(units, mn)),
        "first_purchase": (DAILY_UNITS, lambda units: loyalty.first_purchase(units, mn)),
        "top_product": (DAILY_UNITS, lambda units: loyalty.top_product(units, mn)),
        "favorite_product": (DAILY_UNITS, lambda units: loyalty.favorite_product(units, mn)),
        "first_after_joining": (DAILY_UNITS, lambda units: loyalty.first_after_joining(units, mb, mn)),
        "last_before_joining": (DAILY_UNITS, lambda units: loyalty.last_before_joining(units, mb, mn)),
        "last_before_joining_priced": (DAILY_UNITS, lambda units: loyalty.last_before_joining_priced(units, mb, mn)),
        "pre_membership_totals": (DAILY_UNITS, lambda units: loyalty.pre_membership_totals(units, mb, mn)),
        "member_purchases": (DAILY_UNITS, lambda units: loyalty.member_purchases(units, mn, mb)),
        "promo_points_detail": (DAILY_UNITS, lambda units: loyalty.promo_points_detail(units, mb, mn)),
        "member_purchase_rank": (DAILY_UNITS, lambda units: loyalty.member_purchase_rank(units, mn, mb)),
        "customer_spend": (FIGURES, loyalty.spend_of),
        "visit_days": (FIGURES, loyalty.visits_of),
        "loyalty_points": (FIGURES, loyalty.points_of),
        "promo_points_total": ("promo_points_detail", loyalty.promo_total_of),
        "membership_status": ("member_purchase_rank", loyalty.status_of),
    }
    return _write_all(
        spark, results, out, derived=derived, order=list(LOYALTY_RESULT_SETS), stored_by={DAILY_UNITS: "customer_id"}
    )


def delivery_report_batch(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every delivery result set under `output_dir` (default: a fresh work folder).

    Shares work like `loyalty_report_batch`: items ordered and the hour and weekday volumes
    come from one aggregation of the order lines; delivered pizzas per name, delivered order
    sizes and changes per customer come from one count of delivered lines per (order,
    customer, pizza, change), joined to the runner rows once.
    """
    out = output_dir or new_work_dir(spark, "reports/delivery")
    t = delivery_tables(spark, tables_dir)
    co, ro, pn = t.customer_orders, t.runner_orders, t.pizza_names
    results = {
        LINE_FIGURES: lambda: delivery.line_figures(co),
        DELIVERED_COUNTS: lambda: delivery.delivered_line_counts(co, ro),
        "unique_orders": lambda: delivery.unique_orders(co),
        "deliveries_by_runner": lambda: delivery.deliveries_by_runner(ro),
        "ordered_by_customer_and_type": lambda: delivery.ordered_by_customer_and_type(co, pn),
        "delivered_with_both_changes": lambda: delivery.delivered_with_both_changes(co, ro),
    }
    derived = {
        "items_ordered": (LINE_FIGURES, delivery.items_of),
        "volume_by_hour": (LINE_FIGURES, delivery.hours_of),
        "volume_by_weekday": (LINE_FIGURES, delivery.weekdays_of),
        "delivered_by_type": (DELIVERED_COUNTS, lambda c: delivery.types_of(c, pn)),
        "delivered_order_sizes": (DELIVERED_COUNTS, delivery.sizes_of),
        "changes_by_customer": (DELIVERED_COUNTS, delivery.changes_of),
    }
    return _write_all(spark, results, out, derived=derived, order=list(DELIVERY_RESULT_SETS))
