"""Sets of dishes bought on one visit, against counting every possible set, and what searches for patterns store."""

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

import pytest

from mealstats.operators import dish_sets as sets
from mealstats.operators import next_dishes
from mealstats.operators.dish_sets import dish_sets
from mealstats.plans.storage import checkpoint_root

PURCHASES = "customer_id bigint, order_date date, product_id bigint"
DAY = dt.date(2021, 1, 1)


def _menu(spark):
    # One dish is listed twice.
    return spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6, 6)], "product_id bigint")


@pytest.mark.parametrize(("share", "dishes"), [(0.02, 3), (0.2, 3), (0.3, 1), (1.0, 2)])
def test_sets_equal_brute_force(spark, share, dishes):
    rng = random.Random(5)
    rows = [
        (c, DAY + dt.timedelta(d), p)
        for c in range(15) for d in range(4) for p in range(1, 7) if rng.random() < 1.2 / (1 + p / 3)
    ]
    # Repeated rows, rows without a customer, a day or a dish, and a dish that is not on the menu.
    rows += rows[:9] + [(None, DAY, 1), (3, None, 1), (3, DAY, None), (99, DAY, None), (98, DAY, 77), (3, DAY, 77)]
    visits = defaultdict(set)
    for c, d, p in rows:
        if c is not None and d and p in range(1, 7):
            visits[c, d].add(p)
    want = {}
    for n in range(dishes, 7):
        for s in combinations(range(1, 7), n):
            times = sum(set(s) <= v for v in visits.values())
            if times >= max(1, share * len(visits)):
                want[s] = (times, times / len(visits))
    found = dish_sets(spark.createDataFrame(rows, PURCHASES), _menu(spark), share, dishes).collect()
    assert {tuple(r.dishes): (r.visits, r.share) for r in found} == want
    assert len(found) == len(want) and (want or share == 1.0)


def test_no_visits(spark):
    found = dish_sets(spark.createDataFrame([], PURCHASES), _menu(spark))
    assert found.columns == ["dishes", "visits", "share"] and found.count() == 0


def test_share_must_be_a_share(spark):
    with pytest.raises(ValueError, match="min_share"):
        dish_sets(spark.createDataFrame([], PURCHASES), _menu(spark), 0)


def _stored(spark) -> int:
    root = Path(checkpoint_root(spark).removeprefix("file:"))
    return sum(f.stat().st_size for f in root.rglob("*") if f.is_file())


def _stored_by(spark, search, rows, share) -> int:
    """Bytes that a search writes to the checkpoint folder; it must find something."""
    menu = spark.createDataFrame([(i,) for i in range(100)], "product_id bigint")
    purchases, before = spark.createDataFrame(rows, PURCHASES), _stored(spark)
    assert search(purchases, menu, share).count()
    return _stored(spark) - before


def test_visits_with_many_dishes_are_not_stored_set_by_set(spark):
    rng = random.Random(1)
    rows = [(c, DAY, p) for c in range(60) for p in rng.sample(range(100), 50)]
    assert _stored_by(spark, lambda *a: dish_sets(*a, min_dishes=2), rows, 0.2) < 2_000_000


def test_customers_with_many_dishes_are_not_stored_sequence_by_sequence(spark):
    rng = random.Random(1)
    rows = [(c, DAY + dt.timedelta(d), p) for c in range(60) for d, p in enumerate(rng.sample(range(40), 40))]
    assert _stored_by(spark, next_dishes.dish_sequences, rows, 0.4) < 500_000


def test_sets_and_sequences_do_not_depend_on_the_number_of_blocks(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(c, DAY + dt.timedelta(rng.randrange(9)), rng.choice((1, 1, 2, 3, 4))) for c in range(80) for _ in range(9)]
    purchases = spark.createDataFrame(rows, PURCHASES)

    def found():
        both = dish_sets(purchases, _menu(spark), 0.05, 2), next_dishes.dish_sequences(purchases, _menu(spark), 0.4)
        return [sorted(map(tuple, df.collect())) for df in both]

    whole = found()
    monkeypatch.setattr(sets, "VISITS_PER_BLOCK", 100)
    monkeypatch.setattr(next_dishes, "CUSTOMERS_PER_BLOCK", 25)
    assert found() == whole and all(whole)
