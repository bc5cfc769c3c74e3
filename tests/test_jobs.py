"""Batch jobs: re-runs replace outputs, partial date ranges resume without gaps
or doubles, and written tables read back whole."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from ledgermatch.operators import reconcile
from ledgermatch.plans import jobs
from ledgermatch.sources.tables import read_settlements, read_transactions

from conftest import data_dir, spark_rows


def _tables(spark):
    root = data_dir("sf0.001")
    return read_transactions(spark, root), read_settlements(spark, root)


def test_reconciliation_run_is_rerunnable(spark):
    tx, pay = _tables(spark)
    out = tempfile.mkdtemp(prefix="recon-run-")
    first = spark_rows(jobs.reconciliation_run(spark, tx, pay, out))
    second = spark_rows(jobs.reconciliation_run(spark, tx, pay, out))
    assert first == second == spark_rows(reconcile.reconcile(tx, pay, ordered=False))
    assert spark.read.parquet(f"{out}/summary").count() <= 6


def test_daily_schedule_resumes_without_gaps_or_doubles(spark):
    tx, pay = _tables(spark)
    out = tempfile.mkdtemp(prefix="daily-")
    # A first run stops after January; the second covers the whole quarter.
    jobs.scheduled_daily_reconciliation(spark, tx, pay, out, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    resumed = jobs.scheduled_daily_reconciliation(spark, tx, pay, out, dt.date(2024, 1, 1), dt.date(2024, 3, 31),
                                                  batch_days=20)
    in_range = tx.where(F.to_date("created_at").between(F.lit("2024-01-01"), F.lit("2024-03-31")))
    expected = reconcile.reconciliation_summary_by_day(in_range, pay)
    assert spark_rows(resumed) == spark_rows(expected)


def test_alert_feed_never_repeats(spark):
    tx, pay = _tables(spark)
    out = tempfile.mkdtemp(prefix="alerts-")
    first = jobs.status_conflict_alert_feed(spark, tx, pay, out).count()
    second = jobs.status_conflict_alert_feed(spark, tx, pay, out).count()
    assert first == second == reconcile.status_conflict_alerts(tx, pay).count()


def test_save_table_round_trip(spark):
    tx, _ = _tables(spark)
    out = tempfile.mkdtemp(prefix="save-")
    jobs.save_log_table(spark, tx, out)
    again = jobs.save_log_table(spark, tx, out)
    assert spark_rows(again) == spark_rows(tx.withColumn("txn_date", F.to_date("created_at")))


def test_anomaly_flags_replace_single_dates(spark):
    tx, pay = _tables(spark)
    out = tempfile.mkdtemp(prefix="flags-")
    whole = spark_rows(jobs.daily_anomaly_flags_job(spark, tx, pay, out))
    redone = spark_rows(jobs.daily_anomaly_flags_job(spark, tx, pay, out, dates=[dt.date(2024, 1, 2)]))
    assert whole == redone


def test_schedule_survives_a_stopped_first_marker_and_redoes_dates(spark):
    tx, pay = _tables(spark)
    out, first, last = tempfile.mkdtemp(prefix="redo-"), dt.date(2024, 1, 1), dt.date(2024, 1, 5)
    os.makedirs(f"{out}/daily_done/_temporary")
    half = tx.where(F.xxhash64("transaction_id") % 2 == 0)
    jobs.scheduled_daily_reconciliation(spark, half, pay, out, first, last)
    redone = jobs.scheduled_daily_reconciliation(spark, tx, pay, out, first, last, redo=[first])
    expected = {day: spark_rows(reconcile.reconciliation_summary_by_day(rows.where(F.to_date("created_at") == F.lit(day)), pay))
                for day, rows in ((first, tx), (last, half))}
    for day, rows in expected.items():
        assert spark_rows(redone.where(F.col("txn_date") == F.lit(day))) == rows
