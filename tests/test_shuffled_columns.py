"""What the continuous jobs keep and what the search for repeated charges moves."""

import datetime as dt
import os
import tempfile

from ledgermatch.operators import duplicates
from ledgermatch.schema import PAY_SCHEMA, TXN_SCHEMA
from ledgermatch.streaming import jobs as live
from ledgermatch.streaming.runtime import run_available


def ledger(spark) -> str:
    """Two made-up charges of one payer, a minute apart; the first is settled after two hours."""
    root, at = tempfile.mkdtemp(prefix="ledger-"), dt.datetime(2025, 1, 1)
    row = {f.name: None for f in TXN_SCHEMA} | {"user_id": "u", "status": "SUCCESS"}
    log = [row | {"transaction_id": "a", "created_at": at}, row | {"transaction_id": "b", "created_at": at + dt.timedelta(minutes=1)}]
    paid = {f.name: None for f in PAY_SCHEMA} | {"transaction_id": "a", "payment_id": "p", "processed_at": at + dt.timedelta(hours=2)}
    spark.createDataFrame(log, TXN_SCHEMA).write.parquet(f"{root}/txn_log.parquet")
    spark.createDataFrame([paid], PAY_SCHEMA).write.parquet(f"{root}/settlements.parquet")
    return root


def test_breaches_are_found_without_rows_held_in_memory(spark):
    root, out = ledger(spark), tempfile.mkdtemp(prefix="stream-out-")
    run_available(live.start_delay_sla_breaches(spark, root, out, f"{out}/_checkpoint"))
    assert [(r.transaction_id, r.payment_id, int(r.processing_seconds)) for r in live.sla_breaches(spark, out).collect()] == [("a", "p", 7200)]
    assert not os.path.exists(f"{out}/_checkpoint/state")


def test_duplicate_stream_keeps_only_what_flags_need(spark):
    root, out = ledger(spark), tempfile.mkdtemp(prefix="stream-out-")
    run_available(live.start_suspected_duplicates(spark, root, out, f"{out}/_checkpoint"))
    assert [r.transaction_id for r in live.duplicate_flags(spark, out).collect()] == ["b"]
    kept = set(spark.read.parquet(f"{out}/state/txn").columns) - {"_batch", "_bucket"}
    assert kept == {"transaction_id", "user_id", "amount", "status", "created_at"}


def test_duplicate_search_moves_only_what_flags_need(spark):
    flags = duplicates.suspected_duplicates(spark.read.parquet(f"{ledger(spark)}/txn_log.parquet"))
    assert [r.transaction_id for r in flags.collect()] == ["b"]
    assert all("device_type" not in line for line in flags._jdf.queryExecution().optimizedPlan().toString().split("\n") if "Relation" not in line)
