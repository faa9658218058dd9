"""Sets of dishes that guests buy on one visit, for set menus of several courses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealstats.plans.joins import lookup_join
from mealstats.plans.patterns import Keep, block_count, frequent_patterns, owner_numbers

CID, DATE, PID = "customer_id", "order_date", "product_id"
VISITS_PER_BLOCK = 500_000


def _sets_of_block(block: pa.Table, keep: Keep) -> Iterator[tuple[tuple[int, ...], int]]:
    """Sets of dishes in a block of visits, grown dish by dish, each with the number of visits that hold it.

    A set has one bit for every visit, so adding a dish to it is one AND of two rows of bits.
    """
    visit, dish = owner_numbers(block, [CID, DATE]), block[PID].to_numpy()
    visits = int(visit.max()) + 1
    yield (), visits
    keep((), visits)

    def bits_of(p: int) -> np.ndarray:
        held = np.zeros(-(-visits // 64) * 64, bool)
        held[visit[dish == p]] = True
        return np.packbits(held).view(np.uint64)

    def grow(dishes: tuple[int, ...], options: list) -> Iterator[tuple[tuple[int, ...], int]]:
        for at, (p, bits, times) in enumerate(options):
            longer = (*dishes, p)
            yield longer, times
            both = ((q, bits & other) for q, other, _ in options[at + 1:])
            counted = ((q, held, int(np.bitwise_count(held).sum())) for q, held in both)
            yield from grow(longer, [o for o in counted if keep((*longer, o[0]), o[2])])

    single = ((int(p), bits_of(p)) for p in np.unique(dish))
    counted = ((p, bits, int(np.bitwise_count(bits).sum())) for p, bits in single)
    yield from grow((), [o for o in counted if keep((o[0],), o[2])])


def dish_sets(purchases: DataFrame, menu: DataFrame, min_share: float = 0.002, min_dishes: int = 3) -> DataFrame:
    """Sets of at least `min_dishes` dishes, ids in order, that at least `min_share` of all visits hold.

    A visit is a customer's day with a dish of the menu; a dish bought twice on it counts once. Sets grow dish by
    dish, as no set is in more visits than its parts; a visit itself is never spelled out into its sets, of which
    one with many dishes has too many to store. Purchases without a customer or a day are left out.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    known = purchases.where(F.col(CID).isNotNull() & F.col(DATE).isNotNull()).select(CID, F.unix_date(DATE).alias(DATE), PID)
    bought = lookup_join(known, menu.select(PID).distinct(), PID)
    blocks = block_count(bought, [CID, DATE], VISITS_PER_BLOCK)
    found, visits = frequent_patterns(bought, [CID, DATE], _sets_of_block, min_share, blocks)
    return found.where(F.size("pattern") >= min_dishes).select(
        F.col("pattern").alias("dishes"), F.col("times").alias("visits"),
        (F.col("times") / F.lit(float(max(visits, 1)))).alias("share"),
    )
