"""Ready-to-run reports over a folder of ledger tables.

Every function here takes ``(spark, root)``: ``root`` is a folder holding the
ledger tables as ``<name>.parquet`` (``txn_log``, ``settlements``,
``settlement_changes``, ``feed_lines``).  Each reads what it needs and returns a
lazy DataFrame.  Jobs that write outputs write under ``session.output_root``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from ledgermatch import session
from ledgermatch.operators import (cases, delay, duplicates, failures, flags, model, quality, recovery, reports, sampling,
                                   trends, upsert, users)
from ledgermatch.operators import reconcile as recon
from ledgermatch.plans import jobs
from ledgermatch.sources import feed
from ledgermatch.sources.tables import read_changes, read_feed_lines, read_settlements, read_transactions
from ledgermatch.streaming import jobs as live
from ledgermatch.streaming.runtime import run_available

# Report clock for recency scores and payment aging: just after the business span.
AS_OF = dt.datetime(2025, 7, 1)
# First day scored by the failure-risk model; earlier labelled rows train it.
MODEL_SPLIT = dt.datetime(2025, 4, 1)


def _tx(spark: SparkSession, root: str) -> DataFrame:
    return read_transactions(spark, root)


def _pay(spark: SparkSession, root: str) -> DataFrame:
    return read_settlements(spark, root)


def _out(spark: SparkSession, root: str, job: str) -> str:
    """Output folder of ``job`` for the tables in ``root`` in this application: named
    after the folder, a digest of its full path and the application id, so two inputs
    or two applications never share outputs, while repeated calls in one application
    resume from what is already written."""
    norm = os.path.normpath(os.path.abspath(root))
    tag = f"{os.path.basename(norm) or 'ledger'}-{hashlib.sha1(norm.encode()).hexdigest()[:8]}"
    return os.path.join(session.output_root(spark), spark.sparkContext.applicationId, tag, job)


# ------------------------------------------------------------------ sources and loads

def load_transactions(spark, root):
    return feed.load_transactions(read_feed_lines(spark, root))


def load_payments(spark, root):
    return feed.load_payments(read_feed_lines(spark, root))


def load_ledger_tables(spark, root):
    return jobs.load_ledger_tables(spark, read_feed_lines(spark, root), _out(spark, root, "load_ledger_tables"))


def ingest_transaction_files(spark, root):
    return jobs.ingest_files(spark, read_feed_lines(spark, root), _out(spark, root, "ingest"), "transactions")


def ingest_settlement_files(spark, root):
    return jobs.ingest_files(spark, read_feed_lines(spark, root), _out(spark, root, "ingest"), "payments")


def feed_quality_by_file(spark, root):
    return feed.feed_quality_by_file(read_feed_lines(spark, root))


def save_table(spark, root):
    return jobs.save_log_table(spark, _tx(spark, root), _out(spark, root, "save_table"))


def table_row_counts(spark, root):
    return quality.table_row_counts(_tx(spark, root), _pay(spark, root))


def constraint_violations(spark, root):
    return quality.constraint_violations(_tx(spark, root), _pay(spark, root))


def orphan_payments(spark, root):
    return quality.orphan_payments(_tx(spark, root), _pay(spark, root))


# ------------------------------------------------------------------ quality

def raw_record_count(spark, root):
    return quality.raw_record_count(_tx(spark, root))


def null_profile(spark, root):
    return quality.null_profile(_tx(spark, root))


def status_distribution(spark, root):
    return quality.status_distribution(_tx(spark, root))


def amount_profile(spark, root):
    return quality.amount_profile(_tx(spark, root))


def duplicate_ids(spark, root):
    return quality.duplicate_ids(_tx(spark, root))


def clean_transactions(spark, root):
    return quality.clean_transactions(_tx(spark, root))


def clean_transactions_normalized(spark, root):
    return quality.clean_transactions_normalized(_tx(spark, root))


def clean_status_distribution(spark, root):
    return quality.clean_status_distribution(_tx(spark, root))


def quality_summary(spark, root):
    return quality.quality_summary(_tx(spark, root))


def dedupe_transaction_log(spark, root):
    return quality.dedupe_transaction_log(_tx(spark, root))


def clean_transaction_log(spark, root):
    return jobs.clean_transaction_log(spark, _tx(spark, root), _out(spark, root, "clean_transaction_log"))


# ------------------------------------------------------------------ duplicates

def duplicate_pairs(spark, root):
    return duplicates.duplicate_pairs(_tx(spark, root))


def suspected_duplicates(spark, root):
    return duplicates.suspected_duplicates(_tx(spark, root))


def suspected_duplicate_count(spark, root):
    return duplicates.suspected_duplicate_count(_tx(spark, root))


def double_charges(spark, root):
    return duplicates.double_charges(_tx(spark, root))


def duplicate_exposure_by_app(spark, root):
    return duplicates.duplicate_exposure_by_app(_tx(spark, root))


def idempotency_filter(spark, root):
    return duplicates.idempotency_filter(_tx(spark, root))


def retry_burst_groups(spark, root):
    return duplicates.retry_burst_groups(_tx(spark, root))


# ------------------------------------------------------------------ reconciliation

def reconcile(spark, root):
    return recon.reconcile(_tx(spark, root), _pay(spark, root))


def reconciliation_summary(spark, root):
    return recon.reconciliation_summary(_tx(spark, root), _pay(spark, root))


def reconcile_basic(spark, root):
    return recon.reconcile_basic(_tx(spark, root), _pay(spark, root))


def reconciliation_rate(spark, root):
    return recon.reconciliation_rate(_tx(spark, root), _pay(spark, root))


def reconciliation_summary_by_day(spark, root):
    return recon.reconciliation_summary_by_day(_tx(spark, root), _pay(spark, root))


def reconciliation_summary_by_app_bank(spark, root):
    return recon.reconciliation_summary_by_app_bank(_tx(spark, root), _pay(spark, root))


def missing_payments(spark, root):
    return recon.missing_payments(_tx(spark, root), _pay(spark, root))


def missing_payment_count(spark, root):
    return recon.missing_payment_count(_tx(spark, root), _pay(spark, root))


def amount_mismatches(spark, root):
    return recon.amount_mismatches(_tx(spark, root), _pay(spark, root))


def mismatch_summary(spark, root):
    return recon.mismatch_summary(_tx(spark, root), _pay(spark, root))


def status_conflicts(spark, root):
    return recon.status_conflicts(_tx(spark, root), _pay(spark, root))


def multi_settlement_transactions(spark, root):
    return recon.multi_settlement_transactions(_tx(spark, root), _pay(spark, root))


def settlement_upsert(spark, root):
    return jobs.settlement_upsert(spark, _pay(spark, root), read_changes(spark, root), _out(spark, root, "settlement_upsert"))


def settlement_history(spark, root):
    return jobs.settlement_history(spark, _pay(spark, root), read_changes(spark, root), _out(spark, root, "settlement_history"))


def restate_daily_reconciliation(spark, root):
    return jobs.restate_daily_reconciliation(spark, _tx(spark, root), _pay(spark, root), read_changes(spark, root),
                                             _out(spark, root, "restate_daily_reconciliation"))


def reconcile_delivered_files(spark, root):
    return jobs.reconcile_delivered_files(spark, read_feed_lines(spark, root), _out(spark, root, "reconcile_delivered_files"))


def load_inferred(spark, root):
    return jobs.load_inferred(spark, read_feed_lines(spark, root), _out(spark, root, "load_inferred"))


def failed_payment_recovery(spark, root):
    return recovery.failed_payment_recovery(_tx(spark, root))


def retries_by_delay(spark, root):
    return recovery.retries_by_delay(_tx(spark, root), _pay(spark, root))


def match_unlinked_settlements(spark, root):
    return recovery.match_unlinked_settlements(_tx(spark, root), _pay(spark, root))


def ledger_balance(spark, root):
    return recovery.ledger_balance(_tx(spark, root), _pay(spark, root))


def dispute_cases(spark, root):
    return jobs.dispute_cases(spark, _tx(spark, root), _pay(spark, root), _out(spark, root, "dispute_cases"))


def issue_lifetimes(spark, root):
    return cases.issue_lifetimes(_tx(spark, root), upsert.settlement_history(_pay(spark, root), read_changes(spark, root)))


def peak_open_payments(spark, root):
    return cases.peak_open_payments(_tx(spark, root), _pay(spark, root))


def reconcile_after_changes(spark, root):
    current = upsert.apply_changes(_pay(spark, root), read_changes(spark, root))
    return recon.reconcile(_tx(spark, root), current)


def reconcile_saved_tables(spark, root):
    return jobs.reconcile_saved_tables(spark, _tx(spark, root), _pay(spark, root), _out(spark, root, "reconcile_saved_tables"))


def reconciliation_run(spark, root):
    return jobs.reconciliation_run(spark, _tx(spark, root), _pay(spark, root),
                                   _out(spark, root, "reconciliation_run"))


def scheduled_daily_reconciliation(spark, root, first=dt.date(2024, 1, 1), last=dt.date(2025, 6, 30)):
    return jobs.scheduled_daily_reconciliation(spark, _tx(spark, root), _pay(spark, root),
                                               _out(spark, root, "scheduled_daily_reconciliation"), first, last)


def daily_anomaly_flags(spark, root):
    return jobs.daily_anomaly_flags_job(spark, _tx(spark, root), _pay(spark, root),
                                        _out(spark, root, "daily_anomaly_flags"))


def status_conflict_alert_feed(spark, root):
    return jobs.status_conflict_alert_feed(spark, _tx(spark, root), _pay(spark, root),
                                           _out(spark, root, "status_conflict_alert_feed"))


def exposure_summary(spark, root):
    return reports.exposure_summary(_tx(spark, root), _pay(spark, root))


def review_sample_by_label(spark, root):
    return sampling.review_sample_by_label(_tx(spark, root), _pay(spark, root))


# ------------------------------------------------------------------ delays

def processing_delays(spark, root):
    return delay.processing_delays(_tx(spark, root), _pay(spark, root))


def processing_time_by_app(spark, root):
    return delay.processing_time_by_app(_tx(spark, root), _pay(spark, root))


def processing_time_by_bank(spark, root):
    return delay.processing_time_by_bank(_tx(spark, root), _pay(spark, root))


def processing_time_overall(spark, root):
    return delay.processing_time_overall(_tx(spark, root), _pay(spark, root))


def delay_category_distribution(spark, root):
    return delay.delay_category_distribution(_tx(spark, root), _pay(spark, root))


def delay_percentiles_by_app(spark, root):
    return delay.delay_percentiles_by_app(_tx(spark, root), _pay(spark, root))


def approx_delay_percentiles_by_app(spark, root):
    return delay.approx_delay_percentiles_by_app(_tx(spark, root), _pay(spark, root))


def settlement_clock_anomalies(spark, root):
    return delay.settlement_clock_anomalies(_tx(spark, root), _pay(spark, root))


# ------------------------------------------------------------------ failures

def failed_transactions(spark, root):
    return failures.failed_transactions(_tx(spark, root))


def high_value_failures(spark, root):
    return failures.high_value_failures(_tx(spark, root))


def failure_rate_overall(spark, root):
    return failures.failure_rate_overall(_tx(spark, root))


def failure_rate_by_app(spark, root):
    return failures.failure_rate_by_app(_tx(spark, root))


def failure_rate_by_bank(spark, root):
    return failures.failure_rate_by_bank(_tx(spark, root))


def failure_rate_by_app_bank(spark, root):
    return failures.failure_rate_by_app_bank(_tx(spark, root))


def failure_rate_by_hour(spark, root):
    return failures.failure_rate_by_hour(_tx(spark, root))


def failure_rate_by_weekday(spark, root):
    return failures.failure_rate_by_weekday(_tx(spark, root))


def failure_rate_by_hour_weekday(spark, root):
    return failures.failure_rate_by_hour_weekday(_tx(spark, root))


def failure_rate_by_amount_band(spark, root):
    return failures.failure_rate_by_amount_band(_tx(spark, root))


def failure_rate_by_city(spark, root):
    return failures.failure_rate_by_city(_tx(spark, root))


def failure_rate_by_category(spark, root):
    return failures.failure_rate_by_category(_tx(spark, root))


def failure_rate_rollup(spark, root):
    return failures.failure_rate_rollup(_tx(spark, root))


def top_failing_merchants(spark, root):
    return failures.top_failing_merchants(_tx(spark, root))


def failure_causes(spark, root):
    return failures.failure_causes(_tx(spark, root))


def failure_analysis_run(spark, root):
    return jobs.failure_analysis_run(spark, _tx(spark, root), _out(spark, root, "failure_analysis_run"), AS_OF)


def failure_risk_model(spark, root):
    return model.failure_risk_model(_tx(spark, root), MODEL_SPLIT)


# ------------------------------------------------------------------ trends and users

def daily_trend(spark, root):
    return trends.daily_trend(_tx(spark, root))


def rolling_failure_rate(spark, root):
    return trends.rolling_failure_rate(_tx(spark, root))


def monthly_kpis(spark, root):
    return trends.monthly_kpis(_tx(spark, root), _pay(spark, root))


def approx_daily_active_users(spark, root):
    return trends.approx_daily_active_users(_tx(spark, root))


def rfm_scores(spark, root):
    return users.rfm_scores(_tx(spark, root), AS_OF)


def rfm_segments(spark, root):
    return users.rfm_segments(_tx(spark, root), AS_OF)


def approx_rfm_quintile_cutoffs(spark, root):
    return users.approx_rfm_quintile_cutoffs(_tx(spark, root), AS_OF)


def cohort_retention(spark, root):
    return users.cohort_retention(_tx(spark, root), wrap_year=True)


def cohort_retention_true_offset(spark, root):
    return users.cohort_retention(_tx(spark, root), wrap_year=False)


def approx_cohort_retention(spark, root):
    return users.cohort_retention(_tx(spark, root), wrap_year=False, approximate=True)


def user_anomaly_profile(spark, root):
    return users.user_anomaly_profile(_tx(spark, root), _pay(spark, root))


def merchant_exposure(spark, root):
    return users.merchant_exposure(_tx(spark, root), _pay(spark, root))


def dataset_overview(spark, root):
    return reports.dataset_overview(_tx(spark, root))


def approx_top_receivers(spark, root):
    return reports.approx_top_receivers(_tx(spark, root))


def anomaly_flags(spark, root):
    return flags.daily_anomaly_flags(_tx(spark, root), _pay(spark, root))


# ------------------------------------------------------------------ streaming
# Each runs its streaming query over the tables in ``root`` until all available
# input is processed and returns the result table.  The query's checkpoint lives
# beside its outputs, so calling again resumes instead of reprocessing.

def _stream(spark, root, job, start):
    out = _out(spark, root, job)
    run_available(start(out, os.path.join(out, "_checkpoint")))
    return out


def stream_ingest_feed_files(spark, root):
    out = _stream(spark, root, "stream_ingest_feed_files",
                  lambda o, c: live.start_ingest_feed_files(spark, root, o, c))
    return live.ingested_transactions(spark, out)


def stream_reconcile_with_deadline(spark, root):
    out = _stream(spark, root, "stream_reconcile_with_deadline",
                  lambda o, c: live.start_reconcile_with_deadline(spark, root, o, c))
    return live.unsettled(spark, out, input_ended=True)


def stream_suspected_duplicates(spark, root):
    out = _stream(spark, root, "stream_suspected_duplicates",
                  lambda o, c: live.start_suspected_duplicates(spark, root, o, c))
    return live.duplicate_flags(spark, out)


def stream_hourly_failure_rate(spark, root):
    out = _stream(spark, root, "stream_hourly_failure_rate",
                  lambda o, c: live.start_hourly_failure_rate(spark, root, o, c))
    return live.hourly_failure_rate(spark, out)


def stream_settlement_upsert(spark, root):
    out = _stream(spark, root, "stream_settlement_upsert",
                  lambda o, c: live.start_settlement_upsert(spark, root, _pay(spark, root), o, c))
    return live.current_settlements(spark, out)


def stream_status_conflict_alerts(spark, root):
    out = _stream(spark, root, "stream_status_conflict_alerts",
                  lambda o, c: live.start_status_conflict_alerts(spark, root, o, c))
    return live.conflict_alerts(spark, out)


def stream_delay_sla_breaches(spark, root):
    out = _stream(spark, root, "stream_delay_sla_breaches",
                  lambda o, c: live.start_delay_sla_breaches(spark, root, o, c))
    return live.sla_breaches(spark, out)


def stream_master_reconciliation(spark, root):
    out = _stream(spark, root, "stream_master_reconciliation",
                  lambda o, c: live.start_master_reconciliation(spark, root, o, c))
    return live.hourly_outcomes(spark, out)


def status_crosstab(spark, root):
    return recon.status_crosstab(_tx(spark, root), _pay(spark, root))


def settlement_coverage_by_day(spark, root):
    return delay.settlement_coverage_by_day(_tx(spark, root), _pay(spark, root))


def orphan_payments_by_day(spark, root):
    return quality.orphan_payments_by_day(_tx(spark, root), _pay(spark, root))


def missing_payment_aging(spark, root):
    return recon.missing_payment_aging(_tx(spark, root), _pay(spark, root), AS_OF)
