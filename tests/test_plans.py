"""Physical plans: filters and column pruning reach the Parquet scan, the band
self-join is an equi-join, and no row-at-a-time Python runs in the reports."""

from __future__ import annotations

import pytest

from ledgermatch import queries as q

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return data_dir("sf0.01")


def test_status_filter_reaches_scan(spark, root):
    plan = _plan(q.missing_payments(spark, root))
    assert "EqualTo(status,SUCCESS)" in plan


def test_columns_pruned(spark, root):
    plan = _plan(q.failure_rate_by_app(spark, root))
    assert "ReadSchema: struct<status:string,upi_app:string>" in plan


def test_duplicate_pairs_is_an_equi_join(spark, root):
    plan = _plan(q.duplicate_pairs(spark, root))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.mark.parametrize("name", ["reconcile", "reconciliation_summary", "failure_rate_by_hour", "daily_trend",
                                  "monthly_kpis", "settlement_upsert", "delay_percentiles_by_app",
                                  "cohort_retention", "dataset_overview", "suspected_duplicates", "suspected_duplicate_count",
                                  "idempotency_filter", "rfm_scores", "user_anomaly_profile"])
def test_no_python_in_hot_path(spark, root, name):
    plan = _plan(getattr(q, name)(spark, root))
    assert not any(node in plan for node in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas"])


@pytest.mark.parametrize("name", ["exposure_summary", "monthly_kpis", "merchant_exposure", "user_anomaly_profile"])
def test_settlements_are_joined_once(spark, root, name):
    scans = [line for line in _plan(getattr(q, name)(spark, root)).splitlines() if "FileScan" in line and "processed_amount" in line]
    assert len(scans) == 1
