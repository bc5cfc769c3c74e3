"""Reconciliation labels on hand-written cases covering every rule and its
precedence, plus the summary invariants."""

from __future__ import annotations

import datetime as dt

from ledgermatch.operators import reconcile as r

from helpers import pay_frame, txn_frame

T0 = dt.datetime(2024, 3, 1, 10, 0, 0)

# (transaction status, settlements as (amount, status) or [], expected short label, expected variance)
CASES = [
    ("SUCCESS", [("100.00", "SUCCESS")], ["Valid"], ["0.00"]),
    ("SUCCESS", [], ["Missing Payment"], ["100.00"]),
    ("SUCCESS", [("100.01", "SUCCESS")], ["Amount Mismatch"], ["-0.01"]),
    ("SUCCESS", [("100.00", "FAILED")], ["Status Conflict"], ["0.00"]),
    ("SUCCESS", [("90.00", "FAILED")], ["Amount Mismatch"], ["10.00"]),
    ("SUCCESS", [("100.00", "PENDING")], ["Valid"], ["0.00"]),
    ("SUCCESS", [(None, "SUCCESS")], ["Valid"], ["100.00"]),
    ("SUCCESS", [("50.00", "SUCCESS"), ("50.00", "SUCCESS")], ["Amount Mismatch", "Amount Mismatch"],
     ["50.00", "50.00"]),
    ("FAILED", [], ["Failed Transaction"], ["100.00"]),
    ("FAILED", [("90.00", "FAILED")], ["Amount Mismatch"], ["10.00"]),
    ("FAILED", [("100.00", "SUCCESS")], ["Failed Transaction"], ["0.00"]),
    ("PENDING", [], ["Pending — No Record"], ["100.00"]),
    ("PENDING", [("100.00", None)], ["Pending — No Record"], ["0.00"]),
    ("PENDING", [("100.00", "FAILED")], ["Valid"], ["0.00"]),
    (None, [], ["Valid"], ["100.00"]),
    ("success", [], ["Valid"], ["100.00"]),
]


def _tables(spark):
    tx, pay = [], []
    for i, (status, settles, _, _) in enumerate(CASES):
        tid = f"T{i:03d}"
        tx.append(dict(transaction_id=tid, status=status, created_at=T0 + dt.timedelta(minutes=i)))
        for j, (amt, st) in enumerate(settles):
            pay.append(dict(payment_id=f"P{i:03d}{j}", transaction_id=tid, processed_amount=amt,
                            payment_status=st, processed_at=T0))
    # A log row without an id and an orphan settlement.
    tx.append(dict(transaction_id=None, status="SUCCESS", created_at=T0))
    pay.append(dict(payment_id="PX", transaction_id="NOPE", processed_amount="1.00", payment_status="SUCCESS"))
    return txn_frame(spark, tx), pay_frame(spark, pay)


def test_labels_and_variance(spark):
    tx, pay = _tables(spark)
    rows = r.reconcile(tx, pay, ordered=False, short=True).collect()
    by_id = {}
    for row in rows:
        by_id.setdefault(row["transaction_id"], []).append(
            (row["reconciliation_status"], f"{row['variance']:.2f}"))
    for i, (_, _, labels, variances) in enumerate(CASES):
        assert sorted(by_id[f"T{i:03d}"]) == sorted(zip(labels, variances)), CASES[i]
    assert by_id[None] == [("Missing Payment", "100.00")]
    assert "NOPE" not in by_id


def test_full_labels_and_basic_preset(spark):
    tx, pay = _tables(spark)
    full = {row["reconciliation_status"] for row in r.reconcile(tx, pay, ordered=False).collect()}
    assert "Pending — No Payment Record" in full
    assert "Status Conflict — Txn Success / Payment Failed" in full
    basic = {row["transaction_id"]: row["reconciliation_status"] for row in r.reconcile_basic(tx, pay).collect()}
    # Without the pending rule an unpaid pending row is Valid.
    assert basic["T011"] == "Valid"
    assert basic["T003"] == "Status Conflict"


def test_summary_invariants(spark):
    tx, pay = _tables(spark)
    summary = {row["reconciliation_status"]: row for row in r.reconciliation_summary(tx, pay).collect()}
    detail = r.reconcile(tx, pay, ordered=False)
    assert sum(row["record_count"] for row in summary.values()) == detail.count()
    assert summary["Missing Payment"]["record_count"] == r.missing_payment_count(tx, pay).first()[0]
    assert summary["Amount Mismatch"]["record_count"] == r.mismatch_summary(tx, pay).first()["mismatch_count"]
    assert r.status_conflicts(tx, pay).count() >= summary["Status Conflict"]["record_count"]
    assert round(sum(row["pct_of_total"] for row in summary.values())) == 100


def test_sorted_by_label_then_time(spark):
    tx, pay = _tables(spark)
    rows = [(row["reconciliation_status"], row["created_at"]) for row in r.reconcile(tx, pay).collect()]
    assert rows == sorted(rows)


def test_unsettled_by_deadline(spark):
    tx = txn_frame(spark, [dict(transaction_id="A", created_at=T0), dict(transaction_id="B", created_at=T0),
                           dict(transaction_id="C", created_at=T0), dict(transaction_id="D", created_at=T0),
                           dict(transaction_id="C", created_at=T0)])
    pay = pay_frame(spark, [
        dict(payment_id="P1", transaction_id="B", processed_at=T0 + dt.timedelta(seconds=3600)),
        dict(payment_id="P2", transaction_id="C", processed_at=T0 + dt.timedelta(seconds=3601)),
        dict(payment_id="P3", transaction_id="D", processed_at=None),
        dict(payment_id="P4", transaction_id="D", processed_at=T0 - dt.timedelta(seconds=5))])
    got = sorted((row["transaction_id"], row["outcome"]) for row in r.unsettled_by_deadline(tx, pay).collect())
    # B settles exactly on the deadline, D has an early stamp: both on time.  C is repeated.
    assert got == [("A", "Missing Payment"), ("C", "Late Settlement"), ("C", "Late Settlement")]
