"""Round trips through files: CSV exports read back by header name, and table
writes with partitioning, sorting and bucketing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from ledgermatch.plans.storage import save_table
from ledgermatch.sources.csv_files import read_inferred_csv, read_payments_csv, read_transactions_csv

from conftest import spark_rows
from helpers import txn_frame

# Made-up CSV exports for the test; the second file has no currency column.
TXN_A = ("\ufefftransaction_id,user_id,sender_upi,receiver_upi,amount,currency,status,upi_app,bank,category,"
         "created_at,device_type,city\r\n"
         'T1,U1,a@x,b@y,"1,250.00",INR,SUCCESS,AppA,BankA,Food,2024-03-01 10:00:00,iOS,"Kochi, Kerala"\r\n'
         "T2,U2,a@x,b@y,12.5,,FAILED,AppB,BankB,Rent,01/03/2024 10:00:09,Web,Pune\r\n")
TXN_B = "user_id,transaction_id,amount,status,created_at\nU3,T3,7.00,PENDING,2024-03-02T08:00:00\n"
PAY = ("payment_id,transaction_id,processed_amount,payment_status,processed_at\n"
       "P1,T1,1250.00,SUCCESS,2024-03-01 10:00:30\nP2,T2,,FAILED,\n")


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_csv_files_bind_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    os.makedirs(os.path.join(folder, "a"))
    os.makedirs(os.path.join(folder, "b"))
    _write(os.path.join(folder, "a"), "gw_1.csv", TXN_A)
    _write(os.path.join(folder, "b"), "gw_2.csv", TXN_B)
    _write(folder, "psp.csv", PAY)
    a = {r["transaction_id"]: r for r in read_transactions_csv(spark, os.path.join(folder, "a")).collect()}
    assert a["T1"]["amount"] == Decimal("1250.00") and a["T1"]["city"] == "Kochi, Kerala"
    assert a["T2"]["created_at"] == dt.datetime(2024, 3, 1, 10, 0, 9) and a["T2"]["currency"] is None
    (b,) = read_transactions_csv(spark, os.path.join(folder, "b")).collect()
    assert (b["transaction_id"], b["user_id"], b["currency"]) == ("T3", "U3", "INR")
    pays = {r["payment_id"]: r for r in read_payments_csv(spark, os.path.join(folder, "psp.csv")).collect()}
    assert pays["P2"]["processed_amount"] is None and pays["P1"]["processed_at"] == dt.datetime(2024, 3, 1, 10, 0, 30)
    inferred = read_inferred_csv(spark, os.path.join(folder, "psp.csv"), table="payments")
    assert [f.dataType.simpleString() for f in inferred.schema.fields][2] == "decimal(12,2)"


def test_table_writes_round_trip(spark):
    tx = txn_frame(spark, [dict(transaction_id=f"T{i}", user_id=f"U{i % 3}",
                                created_at=dt.datetime(2024, 1, 1 + i % 4)) for i in range(20)])
    tx = tx.withColumn("txn_date", F.to_date("created_at"))
    folder = tempfile.mkdtemp(prefix="tables-")
    plain = os.path.join(folder, "plain")
    save_table(tx, plain, partition_by=["txn_date"], sort_by=["user_id"])
    save_table(tx, plain, partition_by=["txn_date"], sort_by=["user_id"])
    assert spark_rows(spark.read.parquet(plain).select(*tx.columns)) == spark_rows(tx)
    bucketed = os.path.join(folder, "bucketed")
    save_table(tx, bucketed, bucket_by=["transaction_id"], buckets=4, sort_by=["transaction_id"], table="tx_test")
    assert spark_rows(spark.table("tx_test").select(*tx.columns)) == spark_rows(tx)
