"""Lookup-key checks, and estimating reports held to their error bounds against exact answers."""

from __future__ import annotations

import pytest

from mealstats.jobs import approx as aj
from mealstats.jobs import delivery as dj
from mealstats.jobs import loyalty as lj
from mealstats.jobs import quality as qj
from mealstats.operators import quality as q
from tests.oracle import bag, sql_rows


def test_dimension_keys_pass_on_clean_tables(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    rows = qj.check_dimension_keys(spark, tables_dir).collect()
    _, want = sql_rows(tables_dir, q.DIMENSION_KEY_REPORT_SQL)
    assert bag(rows) == bag(want)
    assert len(rows) == 4 and all(r.null_keys == 0 and r.repeated_keys == 0 for r in rows)


def test_dimension_keys_fail_on_repeated_keys(spark, data_root, tmp_path):
    for name in ("menu", "pizza_names", "members", "runner_orders"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "members":
            table = table.union(table.orderBy("customer_id").limit(1))
        table.write.parquet(f"{tmp_path}/{name}.parquet")
    with pytest.raises(q.DimensionKeyError, match="members"):
        qj.check_dimension_keys(spark, str(tmp_path))


def _within(estimate: int, exact: int, rel: float) -> bool:
    if exact == 0:
        return estimate == 0
    return abs(estimate - exact) <= max(rel * exact, 1)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_visit_days(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    exact = {r.customer_id: r.visit_count for r in lj.visit_days(spark, tables_dir).collect()}
    est = {r.customer_id: r.visit_count for r in aj.approx_visit_days(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_daily_customers(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    _, rows = sql_rows(tables_dir, "SELECT order_date, COUNT(DISTINCT customer_id) FROM purchases "
                                   "GROUP BY order_date")
    exact = dict(rows)
    est = {r.order_date: r.customers
           for r in aj.approx_daily_customers(spark, tables_dir).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_unique_orders(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    exact = dj.unique_orders(spark, tables_dir).first()[0]
    est = aj.approx_unique_orders(spark, tables_dir).first()[0]
    assert abs(est - exact) <= 0.02 * exact


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_top_products(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    _, counts = sql_rows(
        tables_dir,
        "SELECT m.product_id, COUNT(*) FROM purchases p JOIN menu m "
        "ON p.product_id = m.product_id GROUP BY m.product_id ORDER BY 2 DESC",
    )
    exact = dict(counts)
    n = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    kth = ranked[9] if len(ranked) >= 10 else 0
    k1 = ranked[10] if len(ranked) >= 11 else 0
    got = aj.approx_top_products(spark, tables_dir).collect()
    assert len(got) == min(10, len(exact))
    ids = {r.product_id for r in got}
    for r in got:
        assert abs(r.times_purchased - exact[r.product_id]) <= 0.001 * n
        assert exact[r.product_id] >= kth - 0.002 * n
    for pid, c in exact.items():
        if c > k1 + 0.002 * n:
            assert pid in ids


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_approx_order_size_quantiles(spark, data_root, which):
    tables_dir = f"{data_root}/{which}"
    sizes = sorted(r.pizza_per_order
                   for r in dj.delivered_order_sizes(spark, tables_dir).collect())
    n = len(sizes)
    got = aj.approx_order_size_quantiles(spark, tables_dir)
    assert [f.dataType.simpleString() for f in got.schema.fields] == ["double", "bigint"]
    rows = got.collect()
    assert sorted(r.quantile for r in rows) == [0.5, 0.9, 0.99]
    for r in rows:
        v = r.pizza_per_order
        at_most = sum(1 for s in sizes if s <= v)
        below = sum(1 for s in sizes if s < v)
        assert v in sizes
        assert at_most >= (r.quantile - 0.01) * n
        assert below <= (r.quantile + 0.01) * n
