"""Sequences of dishes, activity, erasure and forecasts on small made-up tables and the given ones."""

import datetime as dt
import random
from collections import defaultdict

import duckdb
import pytest

from mealstats.jobs import customers as jobs
from mealstats.jobs.delivery import hourly_demand_forecast
from mealstats.operators.customers import active_customers, app_visits, inactive_customers
from mealstats.operators.demand import hourly_demand_forecast as forecast
from mealstats.operators.delivery_times import peak_runners
from mealstats.operators.next_dishes import dish_sequences, dish_suggestions
from tests.oracle import bag

PURCHASES = "customer_id bigint, order_date date, product_id bigint"
MENU = "product_id bigint, product_name string, price bigint"


def _day(n):
    return dt.date(2021, 1, 1) + dt.timedelta(n)


def _follows(days, dishes):
    """Whether the dishes were bought in this order, each on a later day."""
    last = dt.date.min
    for dish in dishes:
        later = [d for d, p in days if p == dish and d > last]
        if not later:
            return False
        last = min(later)
    return True


@pytest.mark.parametrize("share", [0.1, 0.35, 1.0])
def test_sequences_equal_brute_force(spark, share):
    rng = random.Random(3)
    rows = [(c, _day(rng.randrange(9)), rng.choice([1, 1, 2, 3, 4])) for c in range(20) for _ in range(rng.randrange(1, 9))]
    rows += [rows[0], (None, _day(1), 1), (5, None, 1), (5, _day(2), 99), (77, _day(1), 99)]
    menu = spark.createDataFrame([(i, "dish", 1) for i in (1, 2, 3, 4, 4, 5)], MENU)
    bought = defaultdict(list)
    for c, d, p in rows:
        if c is not None and d and p != 99:
            bought[c].append((d, p))
    want, level = {}, [(p,) for p in range(1, 5)]
    while level:
        level = [(*s, p) for s in level for p in range(1, 5)]
        counts = {s: sum(_follows(days, s) for days in bought.values()) for s in level}
        level = [s for s in level if counts[s] >= share * len(bought)]
        want |= {s: (counts[s], counts[s] / len(bought)) for s in level}
    found = dish_sequences(spark.createDataFrame(rows, PURCHASES), menu, share).collect()
    assert {tuple(r.dishes): (r.customers, r.share) for r in found} == want
    assert len(found) == len(want) and (want or share == 1.0)


def test_spans_of_any_length(spark):
    rows = [(1, _day(0), 1), (1, _day(0), 1), (1, _day(2), 1), (2, _day(1), None), (None, _day(9), 1), (3, None, 1)]
    got = active_customers(spark.createDataFrame(rows, PURCHASES), [1, 3]).collect()
    assert sorted(tuple(r) for r in got) == sorted(
        (_day(d), s, n) for d, s, n in [(0, 1, 1), (1, 1, 1), (2, 1, 1), (9, 1, 0), (0, 3, 1), (1, 3, 2), (2, 3, 2), (9, 3, 0)]
    )


def test_visits_across_midnight(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)
    # Made-up events: a visit over two midnights, one cut by a pause of exactly four hours, one event sent twice.
    rows = [(1, at(22), 7, "view"), (2, at(25), 7, "click"), (3, at(28), 7, "error"), (4, at(28), 7, "purchase"),
            (4, at(28), 7, "purchase"), (5, at(32), 7, "purchase"), (6, at(9), 8, "click"), (7, at(9), 8, "view"),
            (8, at(10), 8, "click"), (9, at(10), 8, "purchase"), (10, None, 8, "view"), (11, at(1), None, "view")]
    events = spark.createDataFrame(rows, "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string")
    got = sorted(tuple(r) for r in app_visits(events).collect())
    assert got == [(7, at(22), at(28), 4, 3), (7, at(32), at(32), 1, 0), (8, at(9), at(10), 4, 2)]


def test_runners_on_the_road(spark):
    at = lambda h, m=0: dt.datetime(2024, 1, 1) + dt.timedelta(hours=h, minutes=m)
    # Made-up trips: overlapping ones of one runner, one over midnight, and one that ends as another starts.
    rows = [(1, at(10), 60.0), (1, at(10, 30), 60.0), (2, at(11), 15.5), (3, at(11, 30), 5.0), (4, at(23, 50), 20.0),
            (5, at(24, 10), 5.0), (None, at(10), 60.0), (6, None, 5.0), (6, at(11), None)]
    log = spark.createDataFrame(rows, "runner_id bigint, pickup_time timestamp_ntz, duration_min double")
    got = sorted(tuple(r) for r in peak_runners(log).collect())
    assert got == [(dt.date(2024, 1, 1), 2, at(11)), (dt.date(2024, 1, 2), 1, at(24))]


def test_suggestions_end_with_the_menu(spark):
    menu = spark.createDataFrame([(i, "dish", 1) for i in (1, 2, 3)], MENU)
    rows = [(1, None, 1), (1, None, 2), (2, _day(1), 3), (2, _day(1), 1), (3, _day(1), 1), (3, _day(1), 2), (3, _day(1), 3), (4, _day(2), 9)]
    got = dish_suggestions(spark.createDataFrame(rows, PURCHASES), menu).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1, 3), (2, 1, 2)]


def test_erasing_twice_changes_nothing(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    once = jobs.erase_inactive_customers(spark, source, output_dir=str(tmp_path / "once"))
    (run,) = (tmp_path / "once").iterdir()
    table = lambda folder, name: spark.read.parquet(f"{folder}/{name}.parquet")
    gone = inactive_customers(table(source, "purchases"), table(source, "members"))
    assert gone.count() > 0
    for name in ("purchases", "members"):
        assert table(run, name).join(gone, "customer_id").count() == 0
    assert table(run, "members").count() < table(source, "members").count()
    again = jobs.erase_inactive_customers(spark, str(run))
    assert bag(again.collect()) == bag(once.collect())


def test_forecast_beats_the_week_before(spark, data_root):
    got = hourly_demand_forecast(spark, f"{data_root}/sf0.1").collect()
    counts = dict(duckdb.sql(
        f"SELECT date_trunc('hour', order_time), COUNT(*) FROM read_parquet('{data_root}/sf0.1/customer_orders.parquet') GROUP BY 1"
    ).fetchall())
    assert len(got) == len({r.hour_start for r in got}) == 5 * 168
    past = [r for r in got if r.actual_pizzas is not None]
    assert len(past) == 4 * 168 and all(r.actual_pizzas == counts.get(r.hour_start, 0) for r in past)
    error = sum((r.expected_pizzas - r.actual_pizzas) ** 2 for r in past)
    before = sum((counts.get(r.hour_start - dt.timedelta(7), 0) - r.actual_pizzas) ** 2 for r in past)
    assert error <= before
    assert min(r.expected_pizzas for r in got) >= 0


def test_forecast_of_few_orders(spark):
    lines = spark.createDataFrame([(dt.datetime(2024, 5, 5, 12, 30),), (None,)], "order_time timestamp_ntz")
    got = {r.hour_start: (r.expected_pizzas, r.actual_pizzas) for r in forecast(lines).collect()}
    assert got[dt.datetime(2024, 5, 5, 12)] == (0.0, 1) and got[dt.datetime(2024, 5, 12, 12)] == (1.0, None)
    assert len(got) == 5 * 168 and forecast(lines.limit(0)).count() == 0
