"""Jobs over delivered files and late changes.  All lines and rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from ledgermatch.operators import reconcile, upsert
from ledgermatch.plans import jobs
from ledgermatch.schema import CHANGE_SCHEMA, FEED_SCHEMA

from conftest import spark_rows
from helpers import pay_frame, txn_frame

T0 = dt.datetime(2024, 6, 1, 10)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, n, line) for name, lines in files.items() for n, line in enumerate(lines, 1)]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], FEED_SCHEMA)


def _change(cid, pid, op, version, amount, minutes):
    return (cid, pid, "T" + pid, op, version, amount and Decimal(amount), amount and "SUCCESS", amount and T0, T0 + dt.timedelta(minutes=minutes))


def test_delivered_files_reconcile_across_files(spark):
    files = {"gw_txn_1.csv": ["transaction_id,user_id,amount,status,created_at", "T1,U1,5.00,SUCCESS,2024-06-01 10:00:00",
                              "T2,U1,6.00,SUCCESS,2024-06-01 10:00:00", "T3,U1,junk,SUCCESS,2024-06-01 10:00:00"],
             "gw_txn_2.csv": ["transaction_id,user_id,amount,status,created_at", "T4,U2,7.00,FAILED,2024-06-01 10:00:00"],
             "psp_settle_1.csv": ["payment_id,transaction_id,processed_amount,payment_status,processed_at",
                                  "PAY1,T1,5.00,SUCCESS,2024-06-01 10:00:09", "PAY2,T4,7.00,FAILED,2024-06-01 10:00:09"]}
    out = tempfile.mkdtemp(prefix="deliveries-")
    for _ in range(2):
        got = {tuple(r) for r in jobs.reconcile_delivered_files(spark, _lines(spark, files), out).collect()}
        assert got == {("gw_txn_1.csv", "Valid", 1, Decimal("5.00")), ("gw_txn_1.csv", "Missing Payment", 1, Decimal("6.00")),
                       ("gw_txn_2.csv", "Failed Transaction", 1, Decimal("7.00"))}


def test_inferred_types(spark):
    files = {"any.csv": ["id,money,at,text,none,late", '1,"1,250.50",2024-06-01 10:00:00,1 ,,1', "", "-2,3,31/12/2024 10:00:00,2,,2",
                         "3,4,5", "3,-4.5,2024-06-01T10:00:00,3,,x"], "empty.csv": ["\ufeffa,b\r"]}
    out = tempfile.mkdtemp(prefix="inferred-")
    got = {tuple(r) for r in jobs.load_inferred(spark, _lines(spark, files), out).collect()}
    assert got == {("any.csv", 1, "id", 3, "bigint"), ("any.csv", 2, "money", 3, "decimal"), ("any.csv", 3, "at", 3, "timestamp"),
                   ("any.csv", 4, "text", 3, "string"), ("any.csv", 5, "none", 0, "string"), ("any.csv", 6, "late", 3, "string"),
                   ("empty.csv", 1, "a", 0, "string"), ("empty.csv", 2, "b", 0, "string")}
    loaded = spark.read.parquet(f"{out}/inferred_fields")
    assert {r[0] for r in loaded.where("column_name = 'money'").select("decimal_value").collect()} == {Decimal("1250.5"), Decimal(3), Decimal("-4.5")}


def test_late_changes_restate_only_their_days(spark):
    tx = txn_frame(spark, [dict(transaction_id=f"TP{i}", amount="10.00", created_at=T0 + dt.timedelta(days=i)) for i in range(3)]
                   + [dict(transaction_id=None, amount=None, created_at=None)])
    pay = pay_frame(spark, [dict(payment_id=f"P{i}", transaction_id=f"TP{i}", processed_amount="10.00", payment_status="SUCCESS", processed_at=T0)
                            for i in range(3)])
    changes = spark.createDataFrame([_change(1, "P1", "UPDATE", 1, "9.00", 5), _change(2, "P2", "UPDATE", 1, "10.00", 5)], CHANGE_SCHEMA)
    out = tempfile.mkdtemp(prefix="restated-")
    day = (T0 + dt.timedelta(days=1)).date()
    for _ in range(2):
        got = {tuple(r) for r in jobs.restate_daily_reconciliation(spark, tx, pay, changes, out).collect()}
        assert got == {(day, "Valid", 1, 0, Decimal("10.00"), None), (day, "Amount Mismatch", 0, 1, None, Decimal("10.00"))}
        new = reconcile.reconciliation_summary_by_day(tx, upsert.apply_changes(pay, changes))
        assert spark_rows(spark.read.parquet(f"{out}/restated_summary").select(*new.columns)) == spark_rows(new)


def test_settlement_merge_writes_the_same_table_again(spark):
    base = pay_frame(spark, [dict(payment_id="P1", transaction_id="TP1", processed_amount="1.00", payment_status="PENDING", processed_at=T0)])
    feed = [_change(3, "P1", "UPDATE", 2, "3.00", 3), _change(4, "P2", "INSERT", 1, "4.00", 1)]
    older = _change(1, "P1", "UPDATE", 1, "2.00", 9)
    out = tempfile.mkdtemp(prefix="merge-")
    results = [spark_rows(jobs.settlement_upsert(spark, base, spark.createDataFrame(f, CHANGE_SCHEMA), out)) for f in (feed, feed, [*feed, older])]
    assert results[0] == results[1] == results[2] == spark_rows(spark.read.parquet(f"{out}/current_settlements"))
    assert sum(results[0].values()) == 2
