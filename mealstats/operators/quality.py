"""Data checks that count suspect rows without removing any, and the unpriced-purchase quarantine.

Reports run on dirty data by design; these checks say how dirty. Each report is built from one
aggregation that first groups identical rows (which both counts repeats and shrinks the data
before any join), then a broadcast lookup and a final single-row aggregate that is unpivoted
into one row per check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealstats.plans.joins import lookup_join
from mealstats.sources.schemas import DIMENSION_KEYS

CID, DATE, PID = "customer_id", "order_date", "product_id"


class DimensionKeyError(ValueError):
    """A lookup table has null or repeated keys, so joins to it would drop or multiply rows."""


def dimension_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per lookup table: rows, rows with a null key, distinct non-null keys seen more than once.

    `tables` maps table names (menu, pizza_names, members, runner_orders) to DataFrames.
    """
    parts = []
    for name, key in DIMENSION_KEYS.items():
        per_key = tables[name].groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        k = F.col(key)
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
                F.coalesce(F.sum(F.when(k.isNull(), F.col("n"))), F.lit(0)).alias("null_keys"),
                F.count_if(k.isNotNull() & (F.col("n") > 1)).alias("repeated_keys"),
            ).select(
                F.lit(name).alias("table_name"), F.lit(key).alias("key_column"),
                "total_rows", "null_keys", "repeated_keys",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DIMENSION_KEY_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_column, COUNT(*) AS total_rows,
       COUNT(*) FILTER (WHERE {k} IS NULL) AS null_keys,
       (SELECT COUNT(*) FROM (SELECT {k} FROM {t} WHERE {k} IS NOT NULL
                              GROUP BY {k} HAVING COUNT(*) > 1)) AS repeated_keys
FROM {t}"""
    for t, k in DIMENSION_KEYS.items()
)


def assert_dimension_keys(report_rows) -> None:
    """Raise DimensionKeyError when any collected report row shows null or repeated keys."""
    bad = [
        f"{r.table_name}.{r.key_column}: {r.null_keys} null, {r.repeated_keys} repeated"
        for r in report_rows
        if r.null_keys or r.repeated_keys
    ]
    if bad:
        raise DimensionKeyError("lookup keys are not unique and non-null: " + "; ".join(bad))


def _unpivot(one_row: DataFrame, checks: list[str], total: str, ids: dict[str, str]) -> DataFrame:
    """Turn a one-row frame of per-check counts into one row per check."""
    id_cols = [F.lit(v).alias(k) for k, v in ids.items()]
    stacked = one_row.select(
        *id_cols,
        F.col(total).alias("total_rows"),
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("bad_rows")) for c in checks]
            )
        ).alias("__c"),
    )
    return stacked.select(*ids.keys(), "__c.check_name", "__c.bad_rows", "total_rows")


def purchases_quality_report(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Six rows, one per check, each with bad_rows and total_rows = rows of purchases.

    Checks: null_customer_id, null_order_date, null_product_id, unknown_product (id not null and
    absent from menu), null_price (menu row with a null price), repeated_row (rows minus distinct
    rows, nulls equal to nulls). A row may hit several checks.
    """
    grouped = purchases.groupBy(CID, DATE, PID).agg(F.count(F.lit(1)).alias("n"))
    prices = menu.select(PID, "price", F.lit(True).alias("__known"))
    rows = lookup_join(grouped, prices, PID, "left")
    n = F.col("n")

    def hits(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    counts = rows.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("total"),
        hits(F.col(CID).isNull()).alias("null_customer_id"),
        hits(F.col(DATE).isNull()).alias("null_order_date"),
        hits(F.col(PID).isNull()).alias("null_product_id"),
        hits(F.col(PID).isNotNull() & F.col("__known").isNull()).alias("unknown_product"),
        hits(F.col("__known") & F.col("price").isNull()).alias("null_price"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("repeated_row"),
    )
    checks = ["null_customer_id", "null_order_date", "null_product_id", "unknown_product",
              "null_price", "repeated_row"]
    return _unpivot(counts, checks, "total", {})


PURCHASES_QUALITY_REPORT_SQL = """
WITH p AS (SELECT p.*, m.product_id AS known, m.price FROM purchases p
           LEFT JOIN menu m ON p.product_id = m.product_id),
t AS (SELECT COUNT(*) AS total_rows FROM purchases)
SELECT 'null_customer_id' AS check_name, (SELECT COUNT(*) FROM p WHERE customer_id IS NULL) AS bad_rows, total_rows FROM t
UNION ALL SELECT 'null_order_date', (SELECT COUNT(*) FROM p WHERE order_date IS NULL), total_rows FROM t
UNION ALL SELECT 'null_product_id', (SELECT COUNT(*) FROM p WHERE product_id IS NULL), total_rows FROM t
UNION ALL SELECT 'unknown_product', (SELECT COUNT(*) FROM p WHERE product_id IS NOT NULL AND known IS NULL), total_rows FROM t
UNION ALL SELECT 'null_price', (SELECT COUNT(*) FROM p WHERE known IS NOT NULL AND price IS NULL), total_rows FROM t
UNION ALL SELECT 'repeated_row', total_rows - (SELECT COUNT(*) FROM (SELECT DISTINCT customer_id, order_date, product_id FROM purchases)), total_rows FROM t
"""


def orders_quality_report(
    customer_orders: DataFrame, runner_orders: DataFrame, pizza_names: DataFrame
) -> DataFrame:
    """Eight rows keyed by (table_name, check_name) with bad_rows and that table's total_rows.

    customer_orders: null_pizza_id, unknown_pizza, null_order_time, no_runner_row,
    repeated_line, blank_change_text (a customisation present but only spaces),
    inconsistent_order (lines of orders whose lines disagree on order_time or customer_id,
    nulls aside). runner_orders: null_distance.

    Lines are grouped to distinct lines with a count, then to orders, where an order is
    inconsistent when the min and max of a column differ; no distinct-count is needed.
    """
    cols = ["order_id", "customer_id", "pizza_id", "exclusions", "extras", "order_time"]
    distinct_lines = customer_orders.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    known = pizza_names.select("pizza_id", F.lit(True).alias("__known"))
    lines = lookup_join(distinct_lines, known, "pizza_id", "left")
    n = F.col("n")

    def hits(cond):
        return F.coalesce(F.sum(F.when(cond, n)), F.lit(0))

    def blank(c):
        return F.col(c).isNotNull() & (F.trim(F.col(c)) == F.lit(""))

    per_order = lines.groupBy("order_id").agg(
        F.sum(n).alias("lines"),
        hits(F.col("pizza_id").isNull()).alias("null_pizza_id"),
        hits(F.col("pizza_id").isNotNull() & F.col("__known").isNull()).alias("unknown_pizza"),
        hits(F.col("order_time").isNull()).alias("null_order_time"),
        F.sum(n - 1).alias("repeated_line"),
        hits(blank("exclusions") | blank("extras")).alias("blank_change_text"),
        (
            (F.min("order_time") != F.max("order_time"))
            | (F.min("customer_id") != F.max("customer_id"))
        ).alias("__mixed"),
    )
    runs = runner_orders.select("order_id", F.lit(True).alias("__run"))
    orders = per_order.join(runs, "order_id", "left")
    zero = F.lit(0)
    co_counts = orders.agg(
        F.coalesce(F.sum("lines"), zero).alias("total"),
        *[
            F.coalesce(F.sum(c), zero).alias(c)
            for c in ["null_pizza_id", "unknown_pizza", "null_order_time", "repeated_line",
                      "blank_change_text"]
        ],
        F.coalesce(F.sum(F.when(F.col("__run").isNull(), F.col("lines"))), zero).alias(
            "no_runner_row"
        ),
        F.coalesce(F.sum(F.when(F.col("__mixed"), F.col("lines"))), zero).alias(
            "inconsistent_order"
        ),
    )
    co_checks = ["null_pizza_id", "unknown_pizza", "null_order_time", "no_runner_row",
                 "repeated_line", "blank_change_text", "inconsistent_order"]
    ro_counts = runner_orders.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("distance").isNull()).alias("null_distance"),
    )
    return _unpivot(co_counts, co_checks, "total", {"table_name": "customer_orders"}).unionByName(
        _unpivot(ro_counts, ["null_distance"], "total", {"table_name": "runner_orders"})
    )


ORDERS_QUALITY_REPORT_SQL = """
WITH c AS (SELECT c.*, p.pizza_id AS known FROM customer_orders c
           LEFT JOIN pizza_names p ON c.pizza_id = p.pizza_id),
t AS (SELECT COUNT(*) AS total_rows FROM customer_orders),
mixed AS (SELECT order_id FROM customer_orders GROUP BY order_id
          HAVING COUNT(DISTINCT order_time) > 1 OR COUNT(DISTINCT customer_id) > 1)
SELECT 'customer_orders' AS table_name, 'null_pizza_id' AS check_name,
       (SELECT COUNT(*) FROM c WHERE pizza_id IS NULL) AS bad_rows, total_rows FROM t
UNION ALL SELECT 'customer_orders', 'unknown_pizza',
       (SELECT COUNT(*) FROM c WHERE pizza_id IS NOT NULL AND known IS NULL), total_rows FROM t
UNION ALL SELECT 'customer_orders', 'null_order_time',
       (SELECT COUNT(*) FROM c WHERE order_time IS NULL), total_rows FROM t
UNION ALL SELECT 'customer_orders', 'no_runner_row',
       (SELECT COUNT(*) FROM c WHERE order_id NOT IN (SELECT order_id FROM runner_orders)), total_rows FROM t
UNION ALL SELECT 'customer_orders', 'repeated_line',
       total_rows - (SELECT COUNT(*) FROM (SELECT DISTINCT order_id, customer_id, pizza_id, exclusions,
                                                          extras, order_time FROM customer_orders)),
       total_rows FROM t
UNION ALL SELECT 'customer_orders', 'blank_change_text',
       (SELECT COUNT(*) FROM c WHERE (exclusions IS NOT NULL AND trim(exclusions, ' ') = '')
                                  OR (extras IS NOT NULL AND trim(extras, ' ') = '')), total_rows FROM t
UNION ALL SELECT 'customer_orders', 'inconsistent_order',
       (SELECT COUNT(*) FROM customer_orders WHERE order_id IN (SELECT order_id FROM mixed)), total_rows FROM t
UNION ALL SELECT 'runner_orders', 'null_distance',
       (SELECT COUNT(*) FROM runner_orders WHERE distance IS NULL),
       (SELECT COUNT(*) FROM runner_orders)
"""


def unpriced_purchases(purchases: DataFrame, menu: DataFrame) -> DataFrame:
    """Purchase rows that cannot be priced, unchanged and repeats kept, with the reason.

    Reasons: null_product_id, unknown_product (absent from menu), null_price (menu price null).
    """
    prices = menu.select(PID, "price", F.lit(True).alias("__known"))
    rows = lookup_join(purchases.select(CID, DATE, PID), prices, PID, "left")
    reason = (
        F.when(F.col(PID).isNull(), F.lit("null_product_id"))
        .when(F.col("__known").isNull(), F.lit("unknown_product"))
        .when(F.col("price").isNull(), F.lit("null_price"))
    )
    return rows.select(CID, DATE, PID, reason.alias("reason")).where(F.col("reason").isNotNull())


UNPRICED_PURCHASES_SQL = """
SELECT p.customer_id, p.order_date, p.product_id,
       CASE WHEN p.product_id IS NULL THEN 'null_product_id'
            WHEN m.product_id IS NULL THEN 'unknown_product'
            ELSE 'null_price' END AS reason
FROM purchases p LEFT JOIN menu m ON p.product_id = m.product_id
WHERE p.product_id IS NULL OR m.product_id IS NULL OR m.price IS NULL
"""
