"""Backtests: counts, independence of later quarters, and a forecast that must be beaten."""

import pytest
from pyspark.sql import functions as F

from vigil.operators import reports as R
from vigil.plans.backtest import backtest
from vigil.plans.reports import load_extracts
from vigil.sources.extracts import quarter_col

FEW_TREES = {"n_estimators": 10, "max_depth": 4}


@pytest.fixture()
def until(spark, small_dir):
    extracts = load_extracts(spark, small_dir)
    return lambda quarter: {k: df.filter(quarter_col("src_file") <= quarter) for k, df in extracts.items()}


def test_quarters_are_predicted_from_earlier_ones(spark, until, tmp_dir):
    rows = {r["quarter"]: r for r in backtest(spark, until("24Q4"), f"{tmp_dir}/all", params=FEW_TREES).collect()}
    assert list(rows) == ["24Q2", "24Q3", "24Q4"]
    assert rows["24Q4"]["train_reports"] == R.build_reports(**until("24Q3")).count()
    assert rows["24Q4"]["train_reports"] + rows["24Q4"]["new_reports"] == R.build_reports(**until("24Q4")).count()
    assert sum(r["f1_macro"] for r in rows.values()) > sum(r["baseline_f1"] for r in rows.values())
    # Neither a second run nor the lack of later lines changes a row.
    assert backtest(spark, until("24Q2"), f"{tmp_dir}/again", params=FEW_TREES).collect() == [rows["24Q2"]]


def test_first_reports_may_come_late(spark, until, tmp_dir):
    # No report has an outcome before the last quarter, so there is nothing to learn from.
    lines = until("24Q2")
    late = {**lines, "outc": lines["outc"].withColumn("src_file", F.lit("OUTC24Q2.txt"))}
    assert backtest(spark, late, f"{tmp_dir}/late", params=FEW_TREES).collect() == []
