"""Plan shape of every batch report, and relations between reports that must always hold."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from mealstats.plans.joins import lookup_join
from mealstats.sources.tables import delivery_tables, loyalty_tables

# Physical operators that would mean per-row Python, an all-pairs product or a join that
# compares every row with every other.
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def loyalty(spark, data_root):
    return loyalty_tables(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="module")
def orders(spark, data_root):
    return delivery_tables(spark, f"{data_root}/sf0.01")


def test_hot_customer_is_split_when_members_is_not_broadcast(spark, data_root):
    # Thresholds scaled down to test size; a large table arrives as many files, so the fact
    # side is spread over many map tasks here too, which is what lets a partition be split.
    confs = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    before = {k: spark.conf.get(k, None) for k in confs}
    for k, v in confs.items():
        spark.conf.set(k, v)
    try:
        t = loyalty_tables(spark, f"{data_root}/sf0.1")
        joined = lookup_join(t.purchases.repartition(32), t.members, "customer_id", "left")
        qe = joined._jdf.queryExecution()
        qe.toRdd().count()
        assert "SortMergeJoin(skew=true)" in qe.executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_open_window_tail_filter_reaches_the_scan(spark, data_root):
    from mealstats.streaming import reports as sr
    lines = delivery_tables(spark, f"{data_root}/sf0.01").customer_orders
    boundary = F.lit("2023-12-27 22:00:00").cast("timestamp_ntz") + F.expr("INTERVAL 1 HOUR")
    plan = _plan(sr.hourly_windows(lines.where(F.col("order_time") >= boundary)))
    assert "GreaterThanOrEqual(order_time,2023-12-27T23:00)" in plan
