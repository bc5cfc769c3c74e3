"""Rates, bands and delays on hand-written edge cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgermatch.functions import delay_category, pct, time_segment
from ledgermatch.operators import delay, failures

from helpers import pay_frame, txn_frame

T0 = dt.datetime(2024, 1, 7, 6, 0, 0)


def test_rate_is_exact_half_up(spark):
    df = spark.createDataFrame([(201, 20000), (1, 8), (0, 0)], "n bigint, d bigint")
    got = [r[0] for r in df.select(pct(F.col("n"), F.col("d"), 2)).collect()]
    assert got == [1.01, 12.5, None]


def test_overall_rate_of_empty_log_is_null(spark):
    empty = txn_frame(spark, [dict(transaction_id="T")]).where("false")
    assert failures.failure_rate_overall(empty).first()["failure_rate_pct"] is None


def test_hour_segments_and_weekday(spark):
    hours = [6, 7, 10, 11, 14, 22, 23]
    df = spark.createDataFrame([(h,) for h in hours] + [(None,)], "h int")
    got = [r[0] for r in df.select(time_segment(F.col("h"))).collect()]
    assert got == ["Off-Peak", "Morning Peak", "Morning Peak", "Off-Peak", "Afternoon Peak", "Evening Peak",
                   "Off-Peak", "Off-Peak"]
    tx = txn_frame(spark, [dict(transaction_id="T1", created_at=T0)])
    (row,) = failures.failure_rate_by_weekday(tx).collect()
    assert (row["day_name"], row["dow_number"]) == ("Sunday   ", 0)


def test_amount_bands(spark):
    tx = txn_frame(spark, [dict(transaction_id="a", amount="999.99"), dict(transaction_id="b", amount="1000.00"),
                           dict(transaction_id="c", amount="50000.00"), dict(transaction_id="d", amount=None)])
    rows = failures.failure_rate_by_amount_band(tx).collect()
    assert [(r["amount_bucket"], r["total_txns"]) for r in rows] == [
        ("< ₹1,000", 1), ("₹1,000 – ₹5,000", 1), ("> ₹50,000", 2)]
    assert all(r["failed_volume_inr"] is None for r in rows)


def test_delay_bands(spark):
    df = spark.createDataFrame([(s,) for s in [-5.0, 30.0, 30.001, 60.0, 60.001]] + [(None,)], "s double")
    got = [r[0] for r in df.select(delay_category(F.col("s"))).collect()]
    assert got == ["Normal", "Normal", "Moderate Delay", "Moderate Delay", "High Delay", "Normal"]


def test_percentiles_are_nearest_rank(spark):
    tx = txn_frame(spark, [dict(transaction_id=f"T{i}", created_at=T0) for i in range(10)])
    pay = pay_frame(spark, [dict(payment_id=f"P{i}", transaction_id=f"T{i}",
                                 processed_at=T0 + dt.timedelta(seconds=i + 1)) for i in range(10)])
    (row,) = delay.delay_percentiles_by_app(tx, pay).collect()
    assert (row["settled_pairs"], row["p50_sec"], row["p90_sec"], row["p99_sec"]) == (10, 5.0, 9.0, 10.0)


def test_rollup_levels_sum_to_log(spark):
    tx = txn_frame(spark, [dict(transaction_id=f"T{i}", upi_app=a, bank=b, status=s)
                           for i, (a, b, s) in enumerate([("A", "X", "FAILED"), ("A", None, "SUCCESS"),
                                                          (None, "X", "FAILED"), ("B", "Y", None)])])
    rows = failures.failure_rate_rollup(tx).collect()
    for level in ["app_bank", "app", "bank", "all"]:
        assert sum(r["total"] for r in rows if r["level"] == level) == 4
    (overall,) = [r for r in rows if r["level"] == "all"]
    assert overall["failure_rate_pct"] == 50.0
