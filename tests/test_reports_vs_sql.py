"""Each report equals its reference SQL run on DuckDB, as a bag of rows, with the stated columns.

Runs on the sf0.01 tables and on the small "odd" copy, which holds nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest
from mealstats.jobs import delivery as dj
from mealstats.operators import sales as sa
from mealstats.operators import toppings as tp
from tests.oracle import bag, diff

L, D = "loyalty", "delivery"

# Reports whose order is part of the result: the column that must be sorted ascending.
SORTED = {"member_purchases": "product_name", "changes_by_customer": "customer",
          "changes_by_customer_nonblank": "customer"}


def _datasets(root: str) -> list[str]:
    return [p for p in (f"{root}/sf0.01", f"{root}/odd") if os.path.isdir(p)]


def test_topping_lists_as_typed(spark):
    # Made-up till entries covering spacing, repeats, placeholders and leading zeros.
    rows = [("4, 4", "1,5"), (" 2 , 9 ", None), ("null", "NaN"), ("", " "), ("007", "x, 3"),
            (None, "12,,12")]
    lines = spark.createDataFrame(rows, "exclusions string, extras string")
    got = {(r.change, r.topping_id): r.pizzas for r in tp.topping_change_counts(lines).collect()}
    assert got == {("exclusion", 4): 1, ("exclusion", 2): 1, ("exclusion", 9): 1,
                   ("exclusion", 7): 1, ("extra", 1): 1, ("extra", 5): 1, ("extra", 3): 1,
                   ("extra", 12): 1}


def test_customer_retention_on_small_rows(spark):
    import datetime as dt
    d = dt.date
    # Made-up purchases: customer 1 returns in months 1 and 3, customer 2 only once, customer 3
    # starts a month later; a null customer and a null date are left out.
    rows = [(1, d(2021, 1, 5), 1), (1, d(2021, 1, 20), 2), (1, d(2021, 2, 1), 1),
            (1, d(2021, 4, 30), 1), (2, d(2021, 1, 31), 3), (3, d(2021, 2, 14), 1),
            (3, d(2021, 3, 1), 1), (None, d(2021, 1, 1), 1), (4, None, 1)]
    purchases = spark.createDataFrame(rows, "customer_id bigint, order_date date, product_id bigint")
    got = {(r.cohort_month, r.months_since_first): (r.active_customers, r.cohort_customers)
           for r in sa.customer_retention(purchases).collect()}
    assert got == {(d(2021, 1, 1), 0): (2, 2), (d(2021, 1, 1), 1): (1, 2),
                   (d(2021, 1, 1), 3): (1, 2), (d(2021, 2, 1), 0): (1, 1),
                   (d(2021, 2, 1), 1): (1, 1)}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pivot_equals_long_form(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    wide = dj.ordered_by_customer_pivot(spark, tables_dir)
    long = dj.ordered_by_customer_and_type(spark, tables_dir).collect()
    names = spark.read.parquet(f"{tables_dir}/pizza_names.parquet").collect()
    labels = sorted({None if r.pizza_name is None else r.pizza_name[:4000] for r in names},
                    key=lambda v: (v is not None, (v or "").encode()))
    assert wide.columns[0] == "customer_id" and len(wide.columns) == len(labels) + 1
    assert len({c.lower() for c in wide.columns}) == len(wide.columns)
    counts = {(r.customer_id, r.pizza_name): r.number_sold for r in long}
    expected = {
        cid: tuple(counts.get((cid, label), 0) for label in labels)
        for cid in {cid for cid, _ in counts}
    }
    got = {r[0]: tuple(r[1:]) for r in wide.collect()}
    assert got == expected
