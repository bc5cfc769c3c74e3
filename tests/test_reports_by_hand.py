"""Reports over a small made-up ledger, with every expected value worked out by hand."""

from __future__ import annotations

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators import delay, failures, quality, reconcile, trends, users
from ledgermatch.plans import jobs

from helpers import pay_frame, txn_frame

T0 = dt.datetime(2024, 5, 6, 10)


@pytest.fixture(scope="module")
def log(spark):
    return txn_frame(spark, [
        dict(transaction_id="T1", user_id="U1", amount="100.00", status="SUCCESS", created_at=T0),
        dict(transaction_id="T2", user_id="U1", amount="50.00", status="FAILED", created_at=T0, bank="BankB", city="Agra"),
        dict(transaction_id="T2", user_id="U1", amount="50.00", status="SUCCESS", created_at=T0, bank="BankB", city="Agra"),
        dict(transaction_id="T3", user_id="U2", amount="0.00", status="PENDING", created_at=T0, category="Fuel"),
        dict(transaction_id="T4", user_id=None, amount="9000.00", status="SUCCESS", created_at=T0, city=None),
        dict(transaction_id=None, user_id="U3", amount="10.00", status="failed ", created_at=None, currency="RUPEE"),
        dict(transaction_id="T" * 51, user_id="U3", amount="20.00", status="FAILED", created_at=T0, category="Fuel")])


@pytest.fixture(scope="module")
def settlements(spark):
    return pay_frame(spark, [
        dict(payment_id="P1", transaction_id="T1", processed_amount="90.00", payment_status="FAILED", processed_at=T0 + dt.timedelta(seconds=45)),
        dict(payment_id="P1", transaction_id="T2", processed_amount="50.00", payment_status="SUCCESS", processed_at=T0 + dt.timedelta(seconds=10)),
        dict(payment_id="P3", transaction_id="T9", processed_amount="5.00", payment_status="settled", processed_at=None),
        dict(payment_id="P4", transaction_id=None, processed_amount="5.00", payment_status=None, processed_at=None),
        dict(payment_id="P" * 51, transaction_id="T9", processed_amount=None, payment_status="SUCCESS", processed_at=T0)])


def pairs(df) -> dict:
    return {r[0]: tuple(r)[1:] if len(r) > 2 else r[1] for r in df.collect()}


def test_all_ten_constraints(log, settlements):
    assert pairs(quality.constraint_violations(log, settlements)) == {
        "txn_pk_null": 1, "txn_pk_repeat": 2, "txn_not_null": 2, "txn_status_domain": 1, "txn_length": 2,
        "pay_pk_null": 0, "pay_pk_repeat": 2, "pay_status_domain": 1, "pay_length": 1, "pay_fk": 2}
    assert set(pairs(quality.constraint_violations(log.limit(0), settlements.limit(0))).values()) == {0}


def test_audits(log, settlements):
    assert sorted(r.payment_id for r in quality.orphan_payments(log, settlements).collect()) == ["P3", "P" * 51]
    assert pairs(quality.table_row_counts(log, settlements)) == {"transactions": 7, "payments": 5}
    assert quality.raw_record_count(log).first()[0] == 7
    assert {r[0]: r[1] for r in quality.status_distribution(log).collect()} == {"SUCCESS": 3, "FAILED": 2, "PENDING": 1, "failed ": 1}
    assert [tuple(r) for r in quality.duplicate_ids(log).collect()] == [("T2", 2)]
    assert sorted(r.transaction_id for r in quality.clean_transactions(log).collect()) == ["T1", "T2", "T2", "T4", "T" * 51]
    assert {r[0]: r[1] for r in quality.clean_status_distribution(log).collect()} == {"SUCCESS": 3, "FAILED": 2}


def test_reconciliation_reports(log, settlements):
    assert [(r.transaction_id, r.variance) for r in reconcile.amount_mismatches(log, settlements).collect()] == [("T1", 10)]
    assert [r.transaction_id for r in reconcile.missing_payments(log, settlements).collect()] == ["T4"]
    assert [r.transaction_id for r in reconcile.status_conflicts(log, settlements).collect()] == ["T1"]
    # Valid are the successful T2, the pending row's rule aside, and the row with an odd status.
    assert tuple(reconcile.reconciliation_rate(log, settlements).first()) == (28.57, 71.43)


def test_failure_reports(log):
    assert sorted(r.transaction_id for r in failures.failed_transactions(log).collect()) == ["T2", "T" * 51]
    assert {r[0]: r.failure_rate_pct for r in failures.failure_rate_by_bank(log).collect()} == {"BankA": 20.0, "BankB": 50.0}
    assert {r[0]: r.failure_rate_pct for r in failures.failure_rate_by_category(log).collect()} == {"Food": 20.0, "Fuel": 50.0}


def test_mean_delays_are_rounded_once(spark):
    """30,000 delays of 0.005 s and one of 0.004999 s have a mean just below half a hundredth."""
    n = F.col("id").cast("string")
    tx = txn_frame(spark, [dict(created_at=T0)]).drop("transaction_id").crossJoin(spark.range(30_001).select(n.alias("transaction_id")))
    micros = F.when(F.col("id") == 0, 4999).otherwise(5000)
    pay = spark.range(30_001).select(F.concat(F.lit("P"), n).alias("payment_id"), n.alias("transaction_id"), F.lit(1).cast("decimal(12,2)").alias("processed_amount"),
                                     F.lit("SUCCESS").alias("payment_status"), F.timestamp_add("MICROSECOND", micros, F.lit(str(T0)).cast("timestamp_ntz")).alias("processed_at"))
    assert delay.processing_time_overall(tx, pay).first().avg_processing_sec == 0.0
    assert delay.processing_time_by_app(tx, pay).first().avg_processing_sec == 0.0
    assert delay.processing_time_by_bank(tx, pay.where("transaction_id <> '0'")).first().avg_processing_sec == 0.01


def test_rolling_rate_near_a_tie(spark):
    def day(n, failed, total):
        return spark.range(total).select(F.when(F.col("id") < failed, "FAILED").otherwise("SUCCESS").alias("status"), F.lit(str(T0 + dt.timedelta(days=n))).cast("timestamp_ntz").alias("created_at"))

    def rolling(*days):
        return [r.rolling_7d_fail_rate for r in trends.rolling_failure_rate(reduce(DataFrame.union, [day(n, *d) for n, d in enumerate(days)])).collect()]

    # 0.125 % is a tie and goes up; the means after it are 0.0625 % and 11.1527... %.
    assert rolling((1, 800), (0, 3), (1, 3)) == [0.13, 0.06, 11.15]
    # The mean of these two days is 3 * 10^-10 below 0.125 %.
    assert rolling((1, 400_001), (999, 400_000))[1] == 0.12


def test_segments_follow_from_scores(spark):
    tx = txn_frame(spark, [dict(transaction_id=f"T{u}-{n}", user_id=f"U{u}", amount="10.00", status="SUCCESS", created_at=T0 + dt.timedelta(days=u))
                           for u in range(5) for n in range(u + 1)])
    scores = {r.user_id: (r.recency_score, r.frequency_score, r.monetary_score, r.user_segment) for r in users.rfm_scores(tx, T0 + dt.timedelta(days=9)).collect()}
    assert scores == {"U0": (5, 1, 1, "At Risk"), "U1": (4, 2, 2, "At Risk"), "U2": (3, 3, 3, "Loyal User"), "U3": (2, 4, 4, "Champion"), "U4": (1, 5, 5, "Champion")}
    segments = {r.user_segment: (r.user_count, r.avg_transactions, float(r.avg_spend_inr)) for r in users.rfm_segments(tx, T0 + dt.timedelta(days=9)).collect()}
    assert segments == {"Champion": (2, 4.5, 45.0), "Loyal User": (1, 3.0, 30.0), "At Risk": (2, 1.5, 15.0)}


def test_bucketed_tables_are_joined_without_a_shuffle(spark, log, settlements, tmp_path):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = jobs.reconcile_saved_tables(spark, log, settlements, str(tmp_path), buckets=4)
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert sorted(map(str, rows.collect())) == sorted(map(str, reconcile.reconcile(log, settlements).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_side_reports_come_from_the_stored_join(spark, log, settlements, tmp_path):
    jobs.reconciliation_run(spark, log, settlements, str(tmp_path))
    reports = {"summary": reconcile.reconciliation_summary(log, settlements), "missing_payments": reconcile.missing_payments(log, settlements),
               "amount_mismatches": reconcile.amount_mismatches(log, settlements), "processing_delays": delay.processing_delays(log, settlements)}
    for name, expected in reports.items():
        written = spark.read.parquet(str(tmp_path / name))
        assert written.columns == expected.columns and sorted(map(str, written.collect())) == sorted(map(str, expected.collect()))
    for report in jobs.pair_reports(spark.read.parquet(str(tmp_path / "reconciled"))).values():
        assert "Join" not in report._jdf.queryExecution().executedPlan().toString()
