"""Duplicate definitions: pairs versus previous-row flags, strict 300 s boundary,
microsecond exactness, copies and bursts."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from ledgermatch.operators import duplicates as d

from helpers import txn_frame

T0 = dt.datetime(2024, 5, 1, 12, 0, 0)


def _at(seconds, tid, user="U1", amount="100.00", status="SUCCESS"):
    return dict(transaction_id=tid, user_id=user, amount=amount, status=status,
                created_at=T0 + dt.timedelta(seconds=seconds))


def test_burst_pairs_and_flags(spark):
    tx = txn_frame(spark, [_at(0, "T1"), _at(100, "T2"), _at(200, "T3")])
    assert d.duplicate_pairs(tx).count() == 3
    flags = d.suspected_duplicates(tx).collect()
    assert sorted(r["transaction_id"] for r in flags) == ["T2", "T3"]


def test_strict_boundary_and_rounding(spark):
    tx = txn_frame(spark, [_at(0, "A1", user="A"), _at(299.5, "A2", user="A"),
                           _at(0, "B1", user="B"), _at(300, "B2", user="B")])
    flags = {r["transaction_id"]: r["seconds_apart"] for r in d.suspected_duplicates(tx).collect()}
    assert flags == {"A2": 300}
    assert d.suspected_duplicate_count(tx).first()[0] == 1


def test_negative_minutes_when_smaller_id_is_later(spark):
    tx = txn_frame(spark, [_at(45, "T1"), _at(0, "T2")])
    (pair,) = d.duplicate_pairs(tx).collect()
    assert (pair["original_txn"], float(pair["minutes_apart"])) == ("T1", -0.75)


def test_exact_copies_are_flagged_and_filtered(spark):
    row = _at(0, "T1")
    tx = txn_frame(spark, [row, row, row, dict(_at(0, "T9"), created_at=None), dict(_at(0, "T9"), created_at=None)])
    assert d.suspected_duplicate_count(tx).first()[0] == 2
    kept = d.idempotency_filter(tx).collect()
    # One copy of the timed charge, both untimed rows (never flagged).
    assert sorted(r["transaction_id"] for r in kept) == ["T1", "T9", "T9"]
    assert tx.count() == len(kept) + d.suspected_duplicates(tx).count()


def test_pairs_match_brute_force(spark):
    rows = []
    for i, (u, s) in enumerate(itertools.product(["U1", "U2"], [0, 50, 120, 299, 301, 650, 900, 1190])):
        rows.append(_at(s, f"T{i:02d}", user=u))
    tx = txn_frame(spark, rows)
    got = sorted((r["original_txn"], r["duplicate_txn"]) for r in d.duplicate_pairs(tx).collect())
    expected = sorted((a["transaction_id"], b["transaction_id"]) for a in rows for b in rows
                      if a["user_id"] == b["user_id"] and a["transaction_id"] < b["transaction_id"]
                      and abs((b["created_at"] - a["created_at"]).total_seconds()) < 300)
    assert got == expected


def test_double_charges_need_two_successes(spark):
    tx = txn_frame(spark, [_at(0, "T1"), _at(10, "T2"), _at(20, "T3", status="FAILED"), _at(30, "T4")])
    got = sorted((r["transaction_id"], r["prev_transaction_id"]) for r in d.double_charges(tx).collect())
    assert got == [("T2", "T1")]


def test_retry_bursts_follow_chains(spark):
    # A chain of gaps under 300 s links T1..T4 even though T1 and T4 are 600 s apart.
    tx = txn_frame(spark, [_at(0, "T1"), _at(200, "T2"), _at(400, "T3"), _at(600, "T4"), _at(2000, "T5"),
                           _at(0, "S1", user="U2"), _at(10, "S2", user="U2")])
    got = {r["transaction_id"]: (r["burst_id"], r["burst_size"]) for r in d.retry_burst_groups(tx).collect()}
    assert got == {"T1": ("T1", 4), "T2": ("T1", 4), "T3": ("T1", 4), "T4": ("T1", 4),
                   "S1": ("S1", 2), "S2": ("S1", 2)}


def test_flags_match_sorted_groups(spark):
    """A busy payer, unknown payers and amounts, ties and times on both sides of every edge."""
    rng = random.Random(3)
    rows = [_at(rng.choice([0, 1, 150, 299.999999, 300, 450]) + 300 * rng.randint(0, 12), f"T{i:03d}",
                user="U1" if i % 2 else rng.choice(["U2", None]), amount=rng.choice(["1.00", "2.00", None])) for i in range(300)]
    expected = []
    for key in {(r["user_id"], r["amount"]) for r in rows}:
        group = sorted((r for r in rows if (r["user_id"], r["amount"]) == key), key=lambda r: (r["created_at"], r["transaction_id"]))
        expected += [(b["transaction_id"], a["created_at"]) for a, b in itertools.pairwise(group)
                     if b["created_at"] - a["created_at"] < dt.timedelta(seconds=300)]
    tx = txn_frame(spark, rows)
    assert sorted((r["transaction_id"], r["prev_txn_time"]) for r in d.suspected_duplicates(tx).collect()) == sorted(expected)
    assert d.suspected_duplicate_count(tx).first()[0] == len(expected)
