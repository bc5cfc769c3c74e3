"""Streaming jobs give the batch result whatever the arrival order, with input
split over several micro-batches, late rows, and a stop and restart in between."""

from __future__ import annotations

import datetime as dt

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgermatch.functions import full_hour
from ledgermatch.operators import duplicates, reconcile, upsert
from ledgermatch.sources.tables import read_changes, read_settlements, read_transactions
from ledgermatch.streaming import jobs as live
from ledgermatch.streaming.runtime import run_available

from conftest import data_dir, spark_rows

PARTS = 4


@pytest.fixture(scope="module")
def tables(spark):
    root = data_dir("sf0.001")
    return read_transactions(spark, root), read_settlements(spark, root), read_changes(spark, root)


def _split(df, folder, name, key):
    """Write ``df`` as PARTS files under ``folder/name`` in a scrambled order, so
    rows arrive out of time order, some hours or days late."""
    path = os.path.join(folder, name)
    parts = df.withColumn("_part", F.pmod(F.xxhash64(*key), F.lit(PARTS)))
    for p in range(PARTS):
        parts.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(path, f"part{p}"))
    return path


def _stage(spark, src: str, dst: str, upto: int) -> None:
    """Deliver parts ``0..upto-1`` of each split table into the streamed folder."""
    for name in os.listdir(src):
        os.makedirs(os.path.join(dst, name), exist_ok=True)
        for p in range(upto):
            for f in os.listdir(os.path.join(src, name, f"part{p}")):
                if f.endswith(".parquet"):
                    target = os.path.join(dst, name, f"p{p}-{f}")
                    if not os.path.exists(target):
                        with open(os.path.join(src, name, f"part{p}", f), "rb") as a, open(target, "wb") as b:
                            b.write(a.read())


@pytest.fixture(scope="module")
def split_tables(spark, tables):
    tx, pay, changes = tables
    src = tempfile.mkdtemp(prefix="stream-src-")
    _split(tx, src, "txn_log", ["transaction_id", "created_at"])
    _split(pay, src, "settlements", ["payment_id"])
    _split(changes, src, "settlement_changes", ["change_id"])
    return src


def _run_twice(spark, split_tables, start):
    """Run on half of the input, stop, deliver the rest, run again."""
    stream_in = tempfile.mkdtemp(prefix="stream-in-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    ckpt = os.path.join(out, "_checkpoint")
    _stage(spark, split_tables, stream_in, PARTS // 2)
    run_available(start(stream_in, out, ckpt))
    _stage(spark, split_tables, stream_in, PARTS)
    run_available(start(stream_in, out, ckpt))
    return out


def test_suspected_duplicates_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_suspected_duplicates(spark, i, o, c, max_files=1))
    assert spark_rows(live.duplicate_flags(spark, out)) == spark_rows(duplicates.suspected_duplicates(tables[0]))


def test_deadline_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_reconcile_with_deadline(spark, i, o, c, max_files=1))
    expected = reconcile.unsettled_by_deadline(tables[0], tables[1])
    assert spark_rows(live.unsettled(spark, out, input_ended=True)) == spark_rows(expected)
    # While input may still arrive, payments of the log's last hour are held back.
    latest = tables[0].agg(F.max("created_at")).first()[0]
    due = spark_rows(expected.where(F.col("created_at") < F.lit(latest - dt.timedelta(hours=1)).cast("timestamp_ntz")))
    assert spark_rows(live.unsettled(spark, out)) == due


def test_conflict_alert_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_status_conflict_alerts(spark, i, o, c, max_files=1))
    assert spark_rows(live.conflict_alerts(spark, out)) == spark_rows(
        reconcile.status_conflict_alerts(tables[0], tables[1]))


def test_sla_breach_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_delay_sla_breaches(spark, i, o, c, max_files=1))
    expected = tables[0].join(tables[1], "transaction_id").where(
        F.timestamp_diff("MICROSECOND", "created_at", "processed_at") > 60_000_000)
    assert live.sla_breaches(spark, out).count() == expected.count()


def test_settlement_upsert_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_settlement_upsert(spark, i, tables[1], o, c, max_files=1))
    assert spark_rows(live.current_settlements(spark, out)) == spark_rows(upsert.apply_changes(tables[1], tables[2]))


def test_hourly_failure_rate_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_hourly_failure_rate(spark, i, o, c, max_files=1))
    got = live.hourly_failure_rate(spark, out)
    tx = tables[0].where(F.col("created_at").isNotNull())
    assert got.agg(F.sum("total")).first()[0] == tx.count()
    assert got.count() == tx.select(F.date_trunc("hour", "created_at"), "upi_app").distinct().count()


def test_master_reconciliation_stream(spark, tables, split_tables):
    out = _run_twice(spark, split_tables,
                     lambda i, o, c: live.start_master_reconciliation(spark, i, o, c, max_files=1))
    rows = reconcile.labelled(tables[0], upsert.apply_changes(tables[1], tables[2]), short=True)
    expected = rows.groupBy(full_hour("created_at"), "reconciliation_status").agg(F.count(F.lit(1)), F.sum("amount"))
    assert spark_rows(live.hourly_outcomes(spark, out)) == spark_rows(expected)


def test_streams_read_a_table_kept_as_a_folder(spark, tables):
    tx, pay, _ = tables
    root, out = tempfile.mkdtemp(prefix="folders-"), tempfile.mkdtemp(prefix="stream-out-")
    tx.repartition(3).write.parquet(f"{root}/txn_log.parquet")
    pay.repartition(3).write.parquet(f"{root}/settlements.parquet")
    run_available(live.start_status_conflict_alerts(spark, root, out, f"{out}/checkpoint"))
    assert spark_rows(live.conflict_alerts(spark, out)) == spark_rows(reconcile.status_conflict_alerts(tx, pay))
    # Nothing is this late: the result is empty, not an error.
    run_available(live.start_delay_sla_breaches(spark, root, out, f"{out}/late", sla_s=10**9))
    assert live.sla_breaches(spark, out).count() == 0
