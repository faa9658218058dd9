"""The whole-script runs write every result set, each equal to its report run alone."""

from __future__ import annotations

import os

import pytest

from mealstats.jobs import reports
from tests.oracle import bag


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_delivery_batch_writes_every_result(spark, data_root, tmp_path, which):
    tables_dir = f"{data_root}/{which}"
    out = str(tmp_path / "delivery")
    manifest = {r.result_set: r for r in reports.delivery_report_batch(spark, tables_dir, out).collect()}
    builders = reports.delivery_results(spark, tables_dir)
    assert list(manifest) == list(reports.DELIVERY_RESULT_SETS) == list(builders)
    assert sorted(os.listdir(out)) == sorted(builders)
    for name, build in builders.items():
        written = spark.read.parquet(f"{out}/{name}").collect()
        assert manifest[name].rows == len(written)
        assert bag(written) == bag(build().collect()), name


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_loyalty_batch_writes_every_result(spark, data_root, tmp_path, which):
    tables_dir = f"{data_root}/{which}"
    out = str(tmp_path / "loyalty")
    manifest = {r.result_set: r.rows
                for r in reports.loyalty_report_batch(spark, tables_dir, out).collect()}
    builders = reports.loyalty_results(spark, tables_dir)
    assert list(manifest) == list(reports.LOYALTY_RESULT_SETS) == list(builders)
    assert sorted(os.listdir(out)) == sorted(builders)
    for name, build in builders.items():
        written = spark.read.parquet(f"{out}/{name}").collect()
        assert manifest[name] == len(written)
        assert bag(written) == bag(build().collect()), name
