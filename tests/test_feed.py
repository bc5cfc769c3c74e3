"""Parsing delivered CSV lines: headers, byte-order marks, carriage returns,
quoted commas, missing columns, time layouts, and strict quarantine."""

from __future__ import annotations

import tempfile

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F
from ledgermatch.plans import jobs
from ledgermatch.plans.storage import read_files
from ledgermatch.sources import feed
from ledgermatch.schema import FEED_SCHEMA

TXN_HEADER = ("transaction_id,user_id,sender_upi,receiver_upi,amount,currency,status,upi_app,bank,category,"
              "created_at,device_type,city")

# Made-up file contents for the test.
LINES = [
    ("gw_txn_1.csv", 1, "\ufeff" + TXN_HEADER + "\r"),
    ("gw_txn_1.csv", 2, 'T1,U1,a@x,b@y,"1,250.00",INR,SUCCESS,AppA,BankA,Food,2024-03-01 10:00:00,iOS,"Kochi, Kerala"\r'),
    ("gw_txn_1.csv", 3, "T2,U1,a@x,b@y,12.5,,success ,AppA,BankA,Food,2024-03-01T10:00:05,iOS,Pune"),
    ("gw_txn_1.csv", 4, "T3,U1,a@x,b@y,99.999,INR,FAILED,AppA,BankA,Food,01/03/2024 10:00:09,iOS,Pune"),
    ("gw_txn_1.csv", 5, "   "),
    ("gw_txn_1.csv", 6, "T4,U1,truncated"),
    ("gw_txn_1.csv", 7, ",U1,a@x,b@y,10.00,INR,FAILED,AppA,BankA,Food,2024-03-01 10:00:09,iOS,Pune"),
    ("gw_txn_1.csv", 8, "T5,U1,a@x,b@y,abc,INR,FAILED,AppA,BankA,Food,2024-02-30 10:00:09,iOS,Pune"),
    ("gw_txn_2.csv", 1, "transaction_id,user_id,amount,status,created_at"),
    ("gw_txn_2.csv", 2, "T6,U2,5.00,PENDING,2024-03-02 00:00:00"),
    ("psp_settle_1.csv", 1, "payment_id,transaction_id,processed_amount,payment_status,processed_at"),
    ("psp_settle_1.csv", 2, "P1,T1,1250.00,SUCCESS,2024-03-01 10:00:30"),
    ("psp_settle_1.csv", 3, "P2,T2,,pending,"),
    ("psp_settle_1.csv", 4, "P3,T3,9.999,FAILED,2024-03-01T10:00:30"),
]


def _lines(spark):
    return spark.createDataFrame([(i, f, n, line) for i, (f, n, line) in enumerate(LINES)], FEED_SCHEMA)


def test_permissive_transaction_load(spark):
    rows = {r["transaction_id"]: r for r in feed.load_transactions(_lines(spark)).collect()}
    assert set(rows) == {"T1", "T2", "T3", None, "T5", "T6"}
    assert rows["T1"]["amount"] == Decimal("1250.00") and rows["T1"]["city"] == "Kochi, Kerala"
    assert rows["T1"]["created_at"] == dt.datetime(2024, 3, 1, 10, 0, 0)
    assert rows["T2"]["currency"] is None and rows["T2"]["status"] == "success "
    assert rows["T2"]["created_at"] == dt.datetime(2024, 3, 1, 10, 0, 5)
    assert rows["T3"]["created_at"] == dt.datetime(2024, 3, 1, 10, 0, 9)
    assert rows["T5"]["amount"] is None and rows["T5"]["created_at"] is None
    # A file without a currency column means INR.
    assert rows["T6"]["currency"] == "INR" and rows["T6"]["sender_upi"] is None


def test_strict_ingest_quarantines_with_reasons(spark):
    valid, rejected = feed.ingest_transactions(_lines(spark))
    assert sorted(r["transaction_id"] for r in valid.collect()) == ["T1", "T2", "T6"]
    reasons = {(r["line_no"], r["file_name"]): r["reason"] for r in rejected.collect()}
    assert reasons == {
        (4, "gw_txn_1.csv"): "unreadable amount",
        (6, "gw_txn_1.csv"): "field count differs from header",
        (7, "gw_txn_1.csv"): "missing transaction_id",
        (8, "gw_txn_1.csv"): "unreadable amount",
    }


def test_settlement_load_and_ingest(spark):
    loaded = {r["payment_id"]: r for r in feed.load_payments(_lines(spark)).collect()}
    assert loaded["P2"]["processed_amount"] is None and loaded["P2"]["processed_at"] is None
    assert loaded["P3"]["processed_at"] is None
    valid, rejected = feed.ingest_payments(_lines(spark))
    assert sorted(r["payment_id"] for r in valid.collect()) == ["P1", "P2"]
    assert sorted(r["reason"] for r in rejected.collect()) == ["unreadable processed_amount"]


def test_quality_and_counts(spark):
    q = {r["file_name"]: r for r in feed.feed_quality_by_file(_lines(spark)).collect()}
    assert (q["gw_txn_1.csv"]["data_lines"], q["gw_txn_1.csv"]["accepted"], q["gw_txn_1.csv"]["rejected"]) == (6, 2, 4)
    assert q["gw_txn_1.csv"]["has_currency"] is True and q["gw_txn_2.csv"]["has_currency"] is False
    assert q["psp_settle_1.csv"]["has_currency"] is None
    counts = {r["tbl"]: (r["row_count"], r["rejected_count"]) for r in feed.load_counts(_lines(spark)).collect()}
    assert counts == {"transactions": (6, 1), "payments": (3, 0)}


def test_quotes_split_in_one_pass(spark):
    # Made-up lines: an unclosed quote, a quoted comma, and a junk line with very many quotes.
    lines = ['T1,5.00,"Kochi', 'T1,"Kochi, Kerala",,x', 'a,' + '"b,"' * 20_000]
    rows = spark.createDataFrame([(t,) for t in lines], "line string").select(feed.split_fields(F.col("line")).alias("f")).collect()
    assert [r.f for r in rows] == [["T1", "5.00", "Kochi"], ["T1", "Kochi, Kerala", None, "x"], ["a", "b," * 20_000]]


def test_redelivered_file_replaces_all_its_rows(spark):
    # Made-up deliveries of one file: a good and a bad line, then a corrected file, then no good line.
    header, good, bad = "transaction_id,amount,created_at", "T1,5.00,2024-01-01 10:00:00", "T2,much,2024-01-01 10:00:00"
    out = tempfile.mkdtemp(prefix="redelivery-")

    def deliver(*body):
        rows = [(i, "gw_txn_1.csv", i, t) for i, t in enumerate([header, *body], 1)]
        jobs.ingest_files(spark, spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string"), out, "transactions")
        return read_files(spark, f"{out}/transactions").count(), read_files(spark, f"{out}/transactions_quarantine").count()

    assert [deliver(good, bad), deliver(good), deliver(bad), deliver(good, bad)] == [(1, 1), (1, 0), (0, 1), (1, 1)]
