"""Continuous jobs on Structured Streaming.

Each ``start_*`` function builds and starts a streaming query over the given
input folder and returns it; each result table lives under ``out``.  The
``run_*`` wrappers run a query until all available input is processed and
return the result table, which is then exactly what the batch report gives
over the same input.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermatch.functions import (conform, count_where, delay_micros, delay_seconds, full_hour, is_status, ntz_literal, pct,
                                   round_seconds, status_filter)
from ledgermatch.operators import duplicates, reconcile, upsert
from ledgermatch.plans.storage import exists, read_files, replace_files, replace_partitions
from ledgermatch.schema import CHANGE_SCHEMA, FEED_SCHEMA, PAY_SCHEMA, TXN_SCHEMA
from ledgermatch.session import materialize
from ledgermatch.sources import feed
from ledgermatch.streaming.runtime import (BATCH, BUCKET, BucketedRecompute, bucket_of,
                                           stream_table, tagged, write_batch)


def _start(df: DataFrame, name: str, checkpoint: str, handler, mode: str = "append",
           once: bool = True) -> StreamingQuery:
    writer = (df.writeStream.queryName(name).outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


SETTLEMENT_BUCKETS = 64


# ------------------------------------------------------------------ feed ingest

def start_ingest_feed_files(spark: SparkSession, folder: str, out: str, checkpoint: str,
                            max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Ingest delivered transaction files as they land.  Each file arrives whole in
    one micro-batch; its valid rows replace the file's partition of
    ``<out>/transactions`` and its other data lines that of ``<out>/quarantine``, so
    a replayed batch or a re-delivered file never doubles rows."""
    lines = stream_table(spark, folder, "feed_lines", FEED_SCHEMA, max_files)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        valid, rejected = feed.ingest_transactions(batch)
        files = batch.where(F.col("file_name").like(feed.TXN_FILES))
        replace_files(valid, files, os.path.join(out, "transactions"))
        replace_files(rejected, files, os.path.join(out, "quarantine"))

    return _start(lines, "ingest_feed_files", checkpoint, handle, once=once)


def ingested_transactions(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "transactions")
    cols = ("transaction_id string, user_id string, sender_upi string, receiver_upi string, amount decimal(12,2), "
            "currency string, status string, upi_app string, bank string, category string, "
            "created_at timestamp_ntz, device_type string, city string, file_name string, line_no int")
    if not exists(spark, path):
        return spark.createDataFrame([], cols)
    return conform(read_files(spark, path), cols)


# ------------------------------------------------------------------ bucketed recomputes

def _log_and_settlements(spark: SparkSession, folder: str, max_files: int | None) -> DataFrame:
    tx = tagged(stream_table(spark, folder, "txn_log", TXN_SCHEMA, max_files), "txn")
    pay = tagged(stream_table(spark, folder, "settlements", PAY_SCHEMA, max_files), "pay")
    return tx.unionByName(pay, allowMissingColumns=True)


DEADLINE_COLUMNS = ["transaction_id", "user_id", "amount", "created_at", "first_processed_at", "outcome"]


def deadline_recompute(out: str, deadline_s: int = 3600) -> BucketedRecompute:
    return BucketedRecompute(
        state_dir=os.path.join(out, "state"), result_dir=os.path.join(out, "unsettled"),
        sources={"txn": ["transaction_id"], "pay": ["transaction_id"]},
        columns={"txn": ["transaction_id", "user_id", "amount", "status", "created_at"],
                 "pay": ["transaction_id", "processed_at"]},
        result_key=["transaction_id"],
        compute=lambda t: reconcile.unsettled_by_deadline(t["txn"], t["pay"], deadline_s))


def start_reconcile_with_deadline(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                  deadline_s: int = 3600, max_files: int | None = None,
                                  once: bool = True) -> StreamingQuery:
    """Continuous reconciliation: successful payments with no settlement within
    ``deadline_s`` of initiation, reported ``Missing Payment`` or ``Late Settlement``.

    Log rows and settlements are kept in state bucketed by transaction id; each
    micro-batch recomputes only the transaction ids it touched, so a settlement arriving
    hours late still turns a row from missing to late, or clears it.  The latest initiation
    time of each micro-batch goes to ``<out>/clock``, by which :func:`unsettled` holds rows back."""
    job = deadline_recompute(out, deadline_s)

    def handle(batch: DataFrame, batch_id: int) -> None:
        job(batch, batch_id)
        write_batch(batch.agg(F.max("created_at").alias("latest")), os.path.join(out, "clock"), batch_id)

    return _start(_log_and_settlements(spark, folder, max_files), "reconcile_with_deadline", checkpoint, handle,
                  once=once)


def unsettled(spark: SparkSession, out: str, deadline_s: int = 3600, input_ended: bool = False) -> DataFrame:
    """Payments whose deadline has passed without a settlement.  A row is held back until
    the log has reached its deadline in event time; the end of the input releases all."""
    job = deadline_recompute(out, deadline_s)
    if not exists(spark, job.result_dir):
        return spark.createDataFrame([], "transaction_id string, user_id string, amount decimal(12,2), "
                                         "created_at timestamp_ntz, first_processed_at timestamp_ntz, outcome string")
    rows = job.result(spark, DEADLINE_COLUMNS)
    clock = os.path.join(out, "clock")
    if input_ended:
        return rows
    latest = spark.read.parquet(clock).agg(F.max("latest")).first()[0] if exists(spark, clock) else None
    if latest is None:
        return rows.limit(0)
    return rows.where(F.col("created_at") < ntz_literal(latest - dt.timedelta(seconds=deadline_s)))


DUPLICATE_COLUMNS = ["transaction_id", "user_id", "amount", "status", "created_at", "prev_txn_time",
                     "seconds_apart", "flag"]


def duplicate_recompute(out: str) -> BucketedRecompute:
    return BucketedRecompute(
        state_dir=os.path.join(out, "state"), result_dir=os.path.join(out, "flags"),
        sources={"txn": ["user_id", "amount"]},
        columns={"txn": duplicates.CHARGE_COLUMNS},
        result_key=["user_id", "amount"],
        compute=lambda t: duplicates.suspected_duplicates(t["txn"]))


def start_suspected_duplicates(spark: SparkSession, folder: str, out: str, checkpoint: str,
                               max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Live duplicate-charge flags.  A late row can flag itself and can become the
    previous row of a row already seen, so each micro-batch recomputes the flags of
    the (payer, amount) groups it touched from the full history of those groups."""
    rows = tagged(stream_table(spark, folder, "txn_log", TXN_SCHEMA, max_files), "txn")
    return _start(rows, "suspected_duplicates", checkpoint, duplicate_recompute(out), once=once)


def duplicate_flags(spark: SparkSession, out: str) -> DataFrame:
    job = duplicate_recompute(out)
    if not exists(spark, job.result_dir):
        return spark.createDataFrame([], "transaction_id string, user_id string, amount decimal(12,2), "
                                         "status string, created_at timestamp_ntz, prev_txn_time timestamp_ntz, "
                                         "seconds_apart bigint, flag string")
    return job.result(spark, DUPLICATE_COLUMNS)


OUTCOMES_SCHEMA = "txn_hour timestamp_ntz, reconciliation_status string, record_count bigint, total_amount_inr decimal(22,2)"
VERSION_COLUMNS = ["version", "changed_at", "change_id", "op", *upsert.VALUE_COLS]


def _settlement_moves(spark: SparkSession, batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """What a micro-batch changes in the settlements: the version that now holds of each payment it
    names, and a row that takes the payment away from the transaction it belonged to before.

    All versions are kept at ``path``, each in the part of its micro-batch.  The state before the
    batch is read from earlier parts only, so a replay gives the same changes."""
    versions = batch.where("_src = 'pay' OR _src = 'change' AND version > 0").select(
        "payment_id", F.coalesce("version", F.lit(0)).alias("version"), *VERSION_COLUMNS[1:])
    write_batch(versions.withColumn(BUCKET, bucket_of(["payment_id"], SETTLEMENT_BUCKETS)), path, batch_id, [BUCKET])
    touched = versions.select("payment_id", bucket_of(["payment_id"], SETTLEMENT_BUCKETS).alias(BUCKET)).distinct()
    stored = spark.read.schema(StructType(versions.schema.fields).add(BATCH, "long").add(BUCKET, "integer")).parquet(path)
    newest = F.struct(*VERSION_COLUMNS)
    states = (stored.where(F.col(BATCH) <= batch_id).join(touched, ["payment_id", BUCKET], "left_semi").groupBy("payment_id")
              .agg(F.max(F.when(F.col(BATCH) < batch_id, newest)).alias("old"), F.max(newest).alias("new")))
    now = F.struct(F.col("new.transaction_id").alias("link"), (F.coalesce("new.op", F.lit("")) != "DELETE").alias("live"),
                   F.col("new.processed_amount").alias("processed_amount"), F.col("new.payment_status").alias("payment_status"))
    gone = F.struct(F.when(F.col("old.transaction_id") != F.coalesce("new.transaction_id", F.lit("\0")), F.col("old.transaction_id")).alias("link"),
                    F.lit(False).alias("live"), F.lit(None).cast("decimal(12,2)").alias("processed_amount"), F.lit(None).cast("string").alias("payment_status"))
    return states.select("payment_id", F.inline(F.array(now, gone))).where("link IS NOT NULL").withColumn("seq", F.lit(batch_id).cast("bigint"))


def _outcomes(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and money per transaction, hour and outcome, from log rows and settlement changes."""
    held = tables["pay"].groupBy("link", "payment_id").agg(F.max(F.struct("seq", "live", "processed_amount", "payment_status")).alias("now"))
    pay = held.where("now.live").select(F.col("link").alias("transaction_id"), "now.processed_amount", "now.payment_status")
    return (reconcile.labelled(tables["txn"], pay, short=True)
            .groupBy("link", full_hour("created_at").alias("txn_hour"), "reconciliation_status")
            .agg(F.count(F.lit(1)).alias("record_count"), F.sum("amount").alias("total_amount_inr")))


def outcome_recompute(out: str) -> BucketedRecompute:
    return BucketedRecompute(
        state_dir=os.path.join(out, "state"), result_dir=os.path.join(out, "outcomes"),
        sources={"txn": ["link"], "pay": ["link"]},
        columns={"txn": ["link", "transaction_id", "amount", "status", "created_at"],
                 "pay": ["link", "payment_id", "seq", "live", "processed_amount", "payment_status"]},
        result_key=["link"], compute=_outcomes)


def start_master_reconciliation(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Real-time master reconciliation: the outcome of every transaction, kept current while log
    rows, settlements and processor changes stream in, in any order.

    A micro-batch first finds which transactions gain, lose or keep a changed settlement, then
    judges these and its own log rows anew from their full history.  Log rows without an id can
    match nothing; a hash of their values spreads them.  :func:`hourly_outcomes` reads the figures."""
    changes = tagged(stream_table(spark, folder, "settlement_changes", CHANGE_SCHEMA, max_files), "change")
    rows = _log_and_settlements(spark, folder, max_files).unionByName(changes, allowMissingColumns=True)
    job = outcome_recompute(out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        moves = _settlement_moves(batch.sparkSession, batch, batch_id, os.path.join(out, "versions"))
        own = F.concat(F.lit("\0"), F.xxhash64("user_id", "amount", "status", "created_at").cast("string"))
        log = batch.where("_src = 'txn'").select(
            F.coalesce("transaction_id", own).alias("link"), "transaction_id", "amount", "status", "created_at", "_src")
        job(log.unionByName(tagged(moves, "pay"), allowMissingColumns=True), batch_id)

    return _start(rows, "master_reconciliation", checkpoint, handle, once=once)


def hourly_outcomes(spark: SparkSession, out: str) -> DataFrame:
    """Reconciled rows and their money per hour of initiation and outcome, as of the last micro-batch."""
    job = outcome_recompute(out)
    if not exists(spark, job.result_dir):
        return spark.createDataFrame([], OUTCOMES_SCHEMA)
    rows = job.result(spark, ["txn_hour", "reconciliation_status", "record_count", "total_amount_inr"])
    return conform(rows.groupBy("txn_hour", "reconciliation_status").agg(
        F.sum("record_count").alias("record_count"), F.sum("total_amount_inr").alias("total_amount_inr")), OUTCOMES_SCHEMA)


# ------------------------------------------------------------------ streaming aggregation

HOURLY_SCHEMA = "window_start timestamp_ntz, upi_app string, total bigint, failed bigint, failure_rate_pct double"


def start_hourly_failure_rate(spark: SparkSession, folder: str, out: str, checkpoint: str,
                              max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Event-time hourly failure rate per app.  The streaming aggregation keeps
    every (hour, app) window in state and updates it when a late row arrives; each
    micro-batch's changed windows replace their rows in ``<out>/hourly`` (one
    partition per day of the window)."""
    rows = stream_table(spark, folder, "txn_log", TXN_SCHEMA, max_files).where(F.col("created_at").isNotNull())
    agg = rows.groupBy(full_hour("created_at").alias("window_start"), "upi_app").agg(
        F.count(F.lit(1)).alias("total"), count_where(is_status("status", "FAILED")).alias("failed"))
    path = os.path.join(out, "hourly")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        changed = conform(batch.withColumn("failure_rate_pct", pct(F.col("failed"), F.col("total"), 2)),
                          HOURLY_SCHEMA).withColumn("_day", F.to_date("window_start"))
        changed = materialize(changed)
        if exists(spark_, path):
            days = changed.select("_day").distinct()
            old = spark_.read.parquet(path).join(days, "_day", "left_semi")
            keep = old.join(changed.select("window_start", "upi_app"),
                            (old["window_start"] == changed["window_start"])
                            & old["upi_app"].eqNullSafe(changed["upi_app"]), "left_anti")
            merged = materialize(keep.unionByName(changed))
        else:
            merged = changed
        replace_partitions(merged, path, ["_day"])

    return _start(agg, "hourly_failure_rate", checkpoint, handle, mode="update", once=once)


def hourly_failure_rate(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "hourly")
    if not exists(spark, path):
        return spark.createDataFrame([], HOURLY_SCHEMA)
    return conform(spark.read.parquet(path), HOURLY_SCHEMA)


def start_settlement_upsert(spark: SparkSession, folder: str, settlements: DataFrame, out: str,
                            checkpoint: str, max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Continuous merge of the change feed into ``<out>/current`` (bucketed by payment).

    A streaming aggregation keeps, per payment, the maximum of (version,
    changed_at, change_id) with the event's values: redelivered events are
    harmless to a maximum and arrival order cannot change it.  Each micro-batch's
    changed winners replace their payments in the touched buckets; the table starts
    as the settlement table."""
    path = os.path.join(out, "current")
    if not exists(spark, path):
        seed = (settlements.select("payment_id", *upsert.VALUE_COLS).withColumn("_mark", F.lit(False))
                .withColumn(BUCKET, bucket_of(["payment_id"], SETTLEMENT_BUCKETS)))
        seed.write.mode("overwrite").partitionBy(BUCKET).parquet(path)
    changes = stream_table(spark, folder, "settlement_changes", CHANGE_SCHEMA, max_files)
    winners = changes.groupBy("payment_id").agg(F.max(F.struct(
        "version", "changed_at", "change_id", "op", *upsert.VALUE_COLS)).alias("w")).select(
        "payment_id", *[F.col("w")[c].alias(c) for c in ["version", "op", *upsert.VALUE_COLS]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        win = materialize(batch.where(F.col("version") > 0)
                          .withColumn(BUCKET, bucket_of(["payment_id"], SETTLEMENT_BUCKETS)))
        touched = sorted({r[0] for r in win.select(BUCKET).distinct().collect()})
        if not touched:
            return
        old = (spark_.read.parquet(path).where(F.col(BUCKET).isin(touched) & ~F.col("_mark"))
               .select("payment_id", *upsert.VALUE_COLS, BUCKET))
        kept = old.join(win.select("payment_id"), "payment_id", "left_anti")
        new = win.where(F.col("op") != F.lit("DELETE")).select("payment_id", *upsert.VALUE_COLS, BUCKET)
        merged = materialize(kept.unionByName(new).withColumn("_mark", F.lit(False)))
        # Touched buckets emptied by deletes are rewritten through a placeholder row.
        marks = spark_.createDataFrame([(i,) for i in touched], f"{BUCKET} int").withColumn("_mark", F.lit(True))
        out_rows = merged.unionByName(marks, allowMissingColumns=True)
        (out_rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(path))

    return _start(winners, "settlement_upsert", checkpoint, handle, mode="update", once=once)


def current_settlements(spark: SparkSession, out: str) -> DataFrame:
    df = spark.read.parquet(os.path.join(out, "current")).where(~F.col("_mark"))
    return conform(df, "payment_id string, transaction_id string, processed_amount decimal(12,2), "
                       "payment_status string, processed_at timestamp_ntz")


# ------------------------------------------------------------------ matching pairs

MATCH_COLUMNS = {"txn": ["transaction_id", "user_id", "amount", "upi_app", "bank", "created_at"],
                 "pay": ["transaction_id", "payment_id", "processed_at"]}


def _new_pairs(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Matching pairs of log row and settlement of which the later one arrived in this micro-batch.

    Both sides are kept in tables under ``state``, each micro-batch as its own part, so memory does not
    grow with the stream.  Only parts up to this one are read, so a replay gives the same pairs."""
    sides = {}
    for src, columns in MATCH_COLUMNS.items():
        rows = batch.where((F.col("_src") == src) & F.col("transaction_id").isNotNull()).select(*columns)
        path = os.path.join(state, src)
        write_batch(rows, path, batch_id)
        sides[src] = batch.sparkSession.read.schema(StructType(rows.schema.fields).add(BATCH, "long")).parquet(path)
    new, earlier = F.col(BATCH) == batch_id, F.col(BATCH) < batch_id
    tx, pay = sides["txn"], sides["pay"]
    pairs = tx.where(new).drop(BATCH).join(pay.where(new | earlier).drop(BATCH), "transaction_id")
    if batch_id:
        pairs = pairs.unionByName(tx.where(earlier).drop(BATCH).join(pay.where(new).drop(BATCH), "transaction_id"))
    return pairs


def start_status_conflict_alerts(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                 max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Live conflict alerts, whichever side arrives first: successful log rows and failed
    settlements are kept, and each micro-batch appends only alerts
    the alert table does not hold yet, so neither repeats nor replays alert twice."""
    path = os.path.join(out, "alerts")
    rows = _log_and_settlements(spark, folder, max_files).where(
        (F.col("_src") == "txn") & status_filter("status", "SUCCESS") | (F.col("_src") == "pay") & status_filter("payment_status", "FAILED"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark_ = batch.sparkSession
        pairs = _new_pairs(batch, batch_id, os.path.join(out, "state"))
        alerts = conform(pairs.withColumn("alert_level", F.lit(reconcile.ALERT_LEVEL)), reconcile.ALERT_SCHEMA).distinct()
        if exists(spark_, path):
            seen = spark_.read.parquet(path)
            cond = None
            for c in alerts.columns:
                e = alerts[c].eqNullSafe(seen[c])
                cond = e if cond is None else cond & e
            alerts = alerts.join(seen, cond, "left_anti")
        materialize(alerts).write.mode("append").parquet(path)

    return _start(rows, "status_conflict_alerts", checkpoint, handle, once=once)


def conflict_alerts(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "alerts")
    if not exists(spark, path):
        return spark.createDataFrame([], reconcile.ALERT_SCHEMA)
    return conform(spark.read.schema(reconcile.ALERT_SCHEMA).parquet(path), reconcile.ALERT_SCHEMA)


SLA_SCHEMA = ("transaction_id string, payment_id string, user_id string, upi_app string, bank string, "
              "created_at timestamp_ntz, processed_at timestamp_ntz, processing_seconds decimal(20,2)")


def start_delay_sla_breaches(spark: SparkSession, folder: str, out: str, checkpoint: str, sla_s: int = 60,
                             max_files: int | None = None, once: bool = True) -> StreamingQuery:
    """Live feed of matching pairs settled more than ``sla_s`` after initiation.  Each
    micro-batch's rows are written as the batch's own partition, which a replay
    replaces."""
    path = os.path.join(out, "breaches")

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = (_new_pairs(batch, batch_id, os.path.join(out, "state"))
                .where(delay_micros("created_at", "processed_at") > F.lit(sla_s * 1_000_000))
                .withColumn("processing_seconds", round_seconds(delay_seconds("created_at", "processed_at"), 2)))
        write_batch(conform(late, SLA_SCHEMA), path, batch_id)

    return _start(_log_and_settlements(spark, folder, max_files), "delay_sla_breaches", checkpoint, handle, once=once)


def sla_breaches(spark: SparkSession, out: str) -> DataFrame:
    path = os.path.join(out, "breaches")
    if not exists(spark, path):
        return spark.createDataFrame([], SLA_SCHEMA)
    return conform(spark.read.schema(SLA_SCHEMA).parquet(path), SLA_SCHEMA)

