"""The ledger's batch jobs.

* ``load_ledger_tables``: parse delivered files, replace both typed tables, report counts.
* ``ingest_files``: strict ingest of one kind of file, with quarantine, replacing per file.
* ``clean_transaction_log``: audit the raw log, save the audits, write the clean table.
* ``reconciliation_run``: labelled detail by date, summary and issue reports.
* ``reconcile_saved_tables``: both tables stored in buckets, then joined without a shuffle.
* ``failure_analysis_run``: every failure breakdown in one long table, plus trends.
* ``scheduled_daily_reconciliation``: per-date summaries with resume after a stop.
* ``daily_anomaly_flags_job``: per-row flags partitioned by date.
* ``status_conflict_alert_feed``: append-only alert table without repeats.
* ``save_log_table``: the log laid out by transaction date.
* ``settlement_upsert``: merge the change feed into the current settlement table.
* ``settlement_history``: all versions of every settlement with their validity.
* ``restate_daily_reconciliation``: redo the days whose outcomes late changes alter.
* ``reconcile_delivered_files``: from delivered exports to outcomes per file.
* ``load_inferred``: load files of unknown layout under the types found.
* ``dispute_cases``: the work list of charges to dispute.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.functions import conform, ntz_literal
from ledgermatch.operators import (cases, delay, duplicates, failures, flags, quality, reconcile, trends, upsert,
                                   users)
from ledgermatch.plans.storage import exists, read_back, read_files, replace_files, replace_partitions, replace_table, save_table, table_dir
from ledgermatch.schema import PAY_COLUMNS
from ledgermatch.session import materialize
from ledgermatch.sources import feed


def load_ledger_tables(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Parse delivered files by header, replace the typed ``transactions`` and
    ``payments`` tables under ``out``, and report loaded and rejected lines."""
    replace_table(feed.load_transactions(lines), table_dir(out, "transactions"))
    replace_table(feed.load_payments(lines), table_dir(out, "payments"))
    tx = spark.read.parquet(table_dir(out, "transactions"))
    pay = spark.read.parquet(table_dir(out, "payments"))
    counts = feed.load_counts(lines).select("tbl", "rejected_count")
    loaded = quality.table_row_counts(tx, pay)
    return conform(loaded.join(counts, "tbl"), "tbl string, row_count bigint, rejected_count bigint")


def ingest_files(spark: SparkSession, lines: DataFrame, out: str, kind: str) -> DataFrame:
    """Strict ingest of ``kind`` (``transactions`` or ``payments``) files.

    Valid rows go to ``<out>/<kind>``, other data lines to ``<out>/<kind>_quarantine``,
    both partitioned by file, so re-ingesting a file replaces exactly its rows.  Every line is parsed once."""
    valid, rejected = feed.ingest_transactions(lines, materialize) if kind == "transactions" else feed.ingest_payments(lines, materialize)
    path = table_dir(out, kind)
    files = lines.where(F.col("file_name").like(feed.TXN_FILES if kind == "transactions" else feed.PAY_FILES)).select("file_name").distinct()
    replace_files(valid, files, path)
    replace_files(rejected, files, table_dir(out, f"{kind}_quarantine"))
    written = read_files(spark, path).join(files, "file_name", "left_semi")
    return written.select(*valid.columns)


AUDITS = {
    "raw_record_count": quality.raw_record_count,
    "null_profile": quality.null_profile,
    "status_distribution": quality.status_distribution,
    "amount_profile": quality.amount_profile,
    "duplicate_ids": quality.duplicate_ids,
    "duplicate_pairs": duplicates.duplicate_pairs,
    "quality_summary": quality.quality_summary,
}


def clean_transaction_log(spark: SparkSession, tx: DataFrame, out: str) -> DataFrame:
    """Save the raw-log audits under ``<out>/audit``, replace the clean table
    ``<out>/clean_transactions`` and return it as written."""
    for name, audit in AUDITS.items():
        replace_table(audit(tx), table_dir(out, f"audit/{name}"))
    path = table_dir(out, "clean_transactions")
    clean = quality.clean_transactions(tx)
    replace_table(clean, path)
    return read_back(spark, path, clean.columns)


def reconciliation_run(spark: SparkSession, tx: DataFrame, pay: DataFrame, out: str) -> DataFrame:
    """Write the labelled detail partitioned by initiation date, the six-label
    summary and the missing, mismatch, duplicate and delay reports.

    Log and settlements are joined once.  The detail is stored with a mark for rows that found
    a settlement, and every report on pairs is read from it."""
    rows = reconcile.labelled(tx, pay).withColumn("matched", F.coalesce(reconcile.MATCHED, F.lit(False)))
    detail = reconcile.reconciled_rows(rows)
    path = table_dir(out, "reconciled")
    marked = conform(rows.withColumnsRenamed({"amount": "txn_amount", "status": "txn_status"}), reconcile.RECONCILE_SCHEMA + ", matched boolean")
    replace_table(marked.withColumn("txn_date", F.to_date("created_at")), path, partition_by=["txn_date"])
    for name, df in pair_reports(spark.read.parquet(path)).items():
        replace_table(df, table_dir(out, name))
    replace_table(duplicates.suspected_duplicates(tx), table_dir(out, "suspected_duplicates"))
    return read_back(spark, path, detail.columns)


def pair_reports(stored: DataFrame) -> dict[str, DataFrame]:
    """The reports that follow from the stored detail of :func:`reconciliation_run`, without another join."""
    rows = stored.withColumnsRenamed({"txn_amount": "amount", "txn_status": "status"})
    label, pairs = F.col("reconciliation_status"), rows.where("matched")
    short = F.when(label == reconcile.PENDING, reconcile.PENDING_SHORT).when(label == reconcile.CONFLICT, reconcile.CONFLICT_SHORT).otherwise(label)
    return {
        "summary": reconcile.summary_of(rows.withColumn("reconciliation_status", short)),
        "missing_payments": reconcile.missing_of(rows.where(label == reconcile.MISSING)),
        "amount_mismatches": reconcile.mismatches_of(pairs.where("amount <> processed_amount")),
        "processing_delays": delay.delays_of(pairs),
    }


def reconcile_saved_tables(spark: SparkSession, tx: DataFrame, pay: DataFrame, out: str, buckets: int = 64) -> DataFrame:
    """Store log and settlements in buckets of ``transaction_id`` under ``out`` and reconcile the stored tables.

    The shuffle is paid once, when the tables are written; this and every later join on the
    id reads matching buckets side by side.  ``buckets`` should make buckets of a few hundred megabytes."""
    name = "ledger_" + hashlib.md5(out.encode()).hexdigest()[:12]
    for kind, df in (("log", tx), ("settlements", pay)):
        save_table(df, table_dir(out, f"{kind}_by_id"), sort_by=["transaction_id"], bucket_by=["transaction_id"], buckets=buckets, table=f"{name}_{kind}")
    return reconcile.reconcile(spark.table(f"{name}_log"), spark.table(f"{name}_settlements"), ordered=False, co_located=True)


def failure_analysis_run(spark: SparkSession, tx: DataFrame, out: str, as_of: dt.datetime) -> DataFrame:
    """Write every failure breakdown (one folder per report) and the trend, segment
    and cohort reports beside it; return the long breakdown table."""
    path = table_dir(out, "failure_breakdowns")
    replace_table(failures.failure_breakdowns(tx), path, partition_by=["report"])
    side = {
        "daily_trend": trends.daily_trend(tx),
        "rolling_failure_rate": trends.rolling_failure_rate(tx),
        "rfm_segments": users.rfm_segments(tx, as_of),
        "cohort_retention": users.cohort_retention(tx),
    }
    for name, df in side.items():
        replace_table(df, table_dir(out, name))
    return read_back(spark, path, ["report", "dim_value", "total", "failed", "failure_rate_pct"])


def _dates(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _done_dates(spark: SparkSession, marker_path: str) -> set[dt.date]:
    if not exists(spark, marker_path):
        return set()
    return {r["txn_date"] for r in spark.read.parquet(marker_path).select("txn_date").distinct().collect()}


def scheduled_daily_reconciliation(spark: SparkSession, tx: DataFrame, pay: DataFrame, out: str,
                                   first: dt.date, last: dt.date, batch_days: int | None = None,
                                   redo: Collection[dt.date] = ()) -> DataFrame:
    """Reconcile each business date in ``[first, last]`` and write its short-label
    summary as one partition of ``<out>/daily_summary``.

    All open dates share one join, or ``batch_days`` at a time; after a batch's partitions are written, its
    dates are recorded in ``<out>/daily_done``.  A re-run skips recorded dates and
    redoes the rest, so a stop leaves neither gaps nor doubles (a half-written
    batch is simply replaced).  Dates in ``redo`` are done again even if recorded, for
    days whose rows have changed since.  Every settlement is eligible whatever its date."""
    summary_path = table_dir(out, "daily_summary")
    done_path = table_dir(out, "daily_done")
    done = _done_dates(spark, done_path) - set(redo)
    todo = [d for d in _dates(first, last) if d not in done]
    size = batch_days or max(1, len(todo))
    for i in range(0, len(todo), size):
        batch = todo[i:i + size]
        lo, hi = batch[0], batch[-1]
        # The time range reaches the scan as pushed filters (row groups outside it are
        # skipped); a log stored by date (``txn_date``) prunes whole partitions.
        start = ntz_literal(dt.datetime.combine(lo, dt.time()))
        end = ntz_literal(dt.datetime.combine(hi + dt.timedelta(days=1), dt.time()))
        day = F.col("txn_date") if "txn_date" in tx.columns else F.to_date("created_at")
        day_tx = tx.where((F.col("created_at") >= start) & (F.col("created_at") < end) & day.isin(*batch))
        summary = reconcile.reconciliation_summary_by_day(day_tx, pay)
        replace_partitions(summary, summary_path, ["txn_date"])
        marks = spark.createDataFrame([(d,) for d in batch], "txn_date date")
        marks.write.mode("append").parquet(done_path)
    if not exists(spark, summary_path):
        return conform(spark.createDataFrame([], "txn_date date, reconciliation_status string, "
                                                 "record_count bigint, total_amount_inr decimal(22,2)"),
                       "txn_date date, reconciliation_status string, record_count bigint, "
                       "total_amount_inr decimal(22,2)")
    written = spark.read.parquet(summary_path)
    result = written.where(F.col("txn_date").between(F.lit(first), F.lit(last)))
    return conform(result, "txn_date date, reconciliation_status string, record_count bigint, "
                           "total_amount_inr decimal(22,2)")


def daily_anomaly_flags_job(spark: SparkSession, tx: DataFrame, pay: DataFrame, out: str,
                            dates: Iterable[dt.date] | None = None) -> DataFrame:
    """Write per-row anomaly flags partitioned by initiation date; with ``dates``
    only those dates are recomputed and replaced, from their own rows and those of the
    minutes before, which decide whether a date's first rows are duplicates."""
    path = table_dir(out, "anomaly_flags")
    if dates is not None:
        dates = list(dates)
        before = dt.timedelta(seconds=duplicates.WINDOW_S)
        tx = tx.where((F.col("created_at") >= ntz_literal(dt.datetime.combine(min(dates), dt.time()) - before))
                      & (F.col("created_at") < ntz_literal(dt.datetime.combine(max(dates) + dt.timedelta(days=1), dt.time()))))
    rows = flags.daily_anomaly_flags(tx, pay).withColumn("txn_date", F.to_date("created_at"))
    if dates is not None:
        rows = rows.where(F.col("txn_date").isin(*dates))
        replace_partitions(rows, path, ["txn_date"])
    else:
        replace_table(rows, path, partition_by=["txn_date"])
    return read_back(spark, path, [c for c in rows.columns if c != "txn_date"])


def status_conflict_alert_feed(spark: SparkSession, tx: DataFrame, pay: DataFrame, out: str) -> DataFrame:
    """Append conflict alerts not yet in ``<out>/conflict_alerts``; a re-run adds
    nothing it has already emitted.  Returns the whole alert table."""
    path = table_dir(out, "conflict_alerts")
    alerts = reconcile.status_conflict_alerts(tx, pay)
    if exists(spark, path):
        seen = spark.read.parquet(path)
        cond = None
        for c in alerts.columns:
            e = alerts[c].eqNullSafe(seen[c])
            cond = e if cond is None else cond & e
        # Materialise the new alerts before appending to the table they were compared with.
        fresh = materialize(alerts.join(seen, cond, "left_anti"))
        fresh.write.mode("append").parquet(path)
    else:
        alerts.write.mode("overwrite").parquet(path)
    return read_back(spark, path, alerts.columns)


def save_log_table(spark: SparkSession, tx: DataFrame, out: str) -> DataFrame:
    """Write the log partitioned by transaction date and sorted by payer within
    files, replacing any previous table; return the table read back."""
    path = table_dir(out, "txn_by_date")
    rows = tx.withColumn("txn_date", F.to_date("created_at"))
    replace_table(rows, path, partition_by=["txn_date"], sort_by=["user_id"])
    return read_back(spark, path, rows.columns)


def settlement_upsert(spark: SparkSession, settlements: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Merge the change feed into ``<out>/current_settlements``.

    The current table is rebuilt from the base table and the full feed, which is
    exactly what a keyed MERGE of every event would give (the newest version wins
    and arrival order never matters); re-running on the same feed rewrites the same
    rows."""
    path = table_dir(out, "current_settlements")
    current = upsert.apply_changes(settlements, changes)
    replace_table(current, path)
    return read_back(spark, path, current.columns)


def settlement_history(spark: SparkSession, settlements: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Write every version of every settlement to ``<out>/settlement_history``.  It is rebuilt
    from the whole feed, so the same feed gives the same versions."""
    path = table_dir(out, "settlement_history")
    history = upsert.settlement_history(settlements, changes)
    replace_table(history, path)
    return read_back(spark, path, history.columns)


def restate_daily_reconciliation(spark: SparkSession, tx: DataFrame, pay: DataFrame, changes: DataFrame, out: str) -> DataFrame:
    """Apply late processor changes to the stored daily summary ``<out>/restated_summary`` and
    report the dates and labels whose figures they change.

    Only dates whose stored figures are out of date are replaced, so a re-run replaces none."""
    path = table_dir(out, "restated_summary")
    old = materialize(reconcile.reconciliation_summary_by_day(tx, pay))
    new = materialize(reconcile.reconciliation_summary_by_day(tx, upsert.apply_changes(pay, changes)))
    if not exists(spark, path):
        replace_table(old, path, partition_by=["txn_date"])
    stored = spark.read.schema(old.schema).parquet(path)
    stale = materialize(reconcile.summary_changes(stored, new).select(F.col("txn_date").alias("stale")).distinct())
    replace_partitions(new.join(stale, F.col("txn_date").eqNullSafe(F.col("stale")), "left_semi"), path, ["txn_date"])
    return reconcile.summary_changes(old, new)


def reconcile_delivered_files(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Ingest both kinds of delivered files, write the labelled rows to
    ``<out>/reconciled_deliveries`` and return the outcomes of each transaction file.
    A settlement may settle a transaction of any file."""
    tx, pay = (ingest_files(spark, lines, out, kind) for kind in ("transactions", "payments"))
    path = table_dir(out, "reconciled_deliveries")
    replace_table(reconcile.labelled(tx, pay.select(*PAY_COLUMNS), short=True).drop(reconcile.MATCHED), path)
    outcomes = spark.read.parquet(path).groupBy("file_name", "reconciliation_status").agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").alias("total_amount_inr"))
    return conform(outcomes, "file_name string, reconciliation_status string, record_count bigint, total_amount_inr decimal(22,2)")


def load_inferred(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Find the type of every column of every delivered file, load the fields under these
    types into ``<out>/inferred_fields``, and return the types."""
    types = materialize(feed.inferred_types(lines))
    replace_table(feed.typed_fields(lines, types), table_dir(out, "inferred_fields"))
    return types


def dispute_cases(spark: SparkSession, tx: DataFrame, pay: DataFrame, out: str) -> DataFrame:
    """Write the list of disputed charges to ``<out>/dispute_cases``, replacing the one before."""
    path = table_dir(out, "dispute_cases")
    found = cases.dispute_cases(tx, pay)
    replace_table(found, path)
    return read_back(spark, path, found.columns)
