"""Joins deal out a bounded number of rows for one customer, or for one text, however often it comes."""

from __future__ import annotations

import re

import pytest
from mealstats.operators import sales
from mealstats.operators.toppings import kitchen_tickets
from mealstats.sources.tables import delivery_tables, loyalty_tables
from tests.oracle import bag, sql_rows


def _nodes(node):
    """All nodes of a plan that has run, adaptive stages included."""
    yield node
    name = node.nodeName()
    if name.startswith("AdaptiveSparkPlan"):
        yield from _nodes(node.executedPlan())
    elif "QueryStage" in name:
        yield from _nodes(node.plan())
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _rows_dealt_by(df, column: str = "customer_id") -> int:
    """Rows that shuffles on `column` alone have written."""
    query = df._jdf.queryExecution()
    query.toRdd().count()
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _nodes(query.executedPlan())
        if node.nodeName() == "Exchange"
        and re.search(rf"hashpartitioning\({column}#\d+L?, \d+\)", node.simpleString(100))
    )


@pytest.fixture
def no_broadcast(spark):
    """Lookup tables count as too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("text", ["exclusions", "extras"])
def test_tickets_do_not_gather_lines_with_the_same_changes(spark, data_root, no_broadcast, text):
    t = delivery_tables(spark, f"{data_root}/sf0.001")
    assert _rows_dealt_by(kitchen_tickets(t.customer_orders, t.pizza_names, t.toppings), text) == 0


def test_subtotals_do_not_repeat_each_customers_purchases_for_every_level(spark, data_root, monkeypatch):
    monkeypatch.setattr(sales, "PURCHASES_PER_BLOCK", 500, raising=False)
    t = loyalty_tables(spark, f"{data_root}/sf0.001")
    found = sales.sales_subtotals(t.purchases, t.members, t.menu)
    assert "Expand" not in found._jdf.queryExecution().toString()
    _, want = sql_rows(f"{data_root}/sf0.001", sales.SALES_SUBTOTALS_SQL)
    assert bag(found.collect()) == bag(want)
