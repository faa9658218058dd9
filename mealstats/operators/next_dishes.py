"""What guests buy next: sequences of dishes over several visits, and suggestions of new dishes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealstats.plans.joins import lookup_join
from mealstats.plans.patterns import Keep, block_count, frequent_patterns, owner_numbers

CID, DATE, PID = "customer_id", "order_date", "product_id"
CUSTOMERS_PER_BLOCK = 50_000
DAY_BITS = 22  # Enough for every day that a DATE can hold.


def _sequences_of_block(block: pa.Table, keep: Keep) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sequences in a block of customers, grown dish by dish, each with the number of customers who follow it.

    Customer and day make one number. For each customer only the earliest day on which a sequence can end
    is kept: every dish bought after that day extends it.
    """
    customer, dish, day = owner_numbers(block, [CID]), block[PID].to_numpy(), block[DATE].to_numpy().astype(np.int64)
    customers = int(customer.max()) + 1
    yield (), customers
    keep((), customers)
    at = (customer << DAY_BITS) | (day - day.min() + 1)
    days = {int(p): np.unique(at[dish == p]) for p in np.unique(dish)}

    level = {(): np.arange(customers) << DAY_BITS}
    while level:
        longer = {}
        for dishes, ends in level.items():
            for p in days:
                # A sequence is rare if it is rare without its first dish.
                if dishes and (*dishes[1:], p) not in level:
                    continue
                next_day = np.searchsorted(days[p], ends, "right")
                known = next_day < len(days[p])
                found = days[p][next_day[known]]
                found = found[(found ^ ends[known]) >> DAY_BITS == 0]
                if keep((*dishes, p), len(found)):
                    longer[*dishes, p] = found
        yield from ((dishes, len(ends)) for dishes, ends in longer.items())
        level = longer


def dish_sequences(purchases: DataFrame, menu: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Sequences of two or more dishes that at least `min_share` of all customers bought on later and later days.

    Sequences grow dish by dish, as no longer sequence can have more customers than its beginning. What a
    customer bought again on the same day is dropped first, so that a large account stays small.
    """
    known = purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull()).select(CID, F.unix_date(DATE).alias(DATE), PID)
    bought = lookup_join(known, menu.select(PID).distinct(), PID)
    blocks = block_count(bought, [CID], CUSTOMERS_PER_BLOCK)
    once = bought.repartition(CID, DATE, PID).distinct()
    found, customers = frequent_patterns(once, [CID], _sequences_of_block, min_share, blocks)
    return found.where(F.size("pattern") > 1).select(
        F.col("pattern").alias("dishes"), F.col("times").alias("customers"),
        (F.col("times") / F.lit(float(max(customers, 1)))).alias("share"),
    )


def dish_suggestions(purchases: DataFrame, menu: DataFrame, per_customer: int = 5) -> DataFrame:
    """The `per_customer` best-selling dishes that each customer has never bought, the likeliest first.

    The menu, ranked by units sold, is one short list; each customer's dishes are taken out of it.
    """
    sold = lookup_join(purchases.where(F.col(CID).isNotNull()).select(CID, PID), menu.select(PID).distinct(), PID)
    units = sold.groupBy(PID).agg(F.count(F.lit(1)).alias("units"))
    ranked = menu.select(PID).distinct().join(units, PID, "left").agg(F.transform(
        F.array_sort(F.collect_list(F.struct((-F.coalesce("units", F.lit(0))).alias("fewer"), PID))), lambda d: d[PID]
    ))
    untried = F.array_except(ranked.scalar(), F.collect_set(PID))
    return (
        sold.groupBy(CID).agg(F.slice(untried, 1, per_customer).alias("dishes"))
        .select(CID, F.posexplode("dishes").alias("at", PID))
        .select(CID, (F.col("at") + 1).alias("rank"), PID)
    )


DISH_SUGGESTIONS_SQL = """
WITH sold AS (SELECT customer_id, product_id FROM purchases WHERE customer_id IS NOT NULL
              AND product_id IN (SELECT product_id FROM menu)),
ranked AS (SELECT product_id, COUNT(s.product_id) AS units
           FROM (SELECT DISTINCT product_id FROM menu) LEFT JOIN sold s USING (product_id) GROUP BY product_id),
untried AS (
    SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY units DESC, product_id) AS rank, product_id
    FROM (SELECT DISTINCT customer_id FROM sold) CROSS JOIN ranked
    ANTI JOIN sold USING (customer_id, product_id)
)
SELECT customer_id, CAST(rank AS INTEGER) AS rank, product_id FROM untried WHERE rank <= 5
"""
