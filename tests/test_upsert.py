"""Change-feed merge: newest version wins, deletes remove, inserts add, and
neither repeated events nor arrival order change the result."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgermatch.operators.upsert import apply_changes
from ledgermatch.schema import CHANGE_SCHEMA

from helpers import pay_frame

T0 = dt.datetime(2024, 6, 1)


def _change(cid, pid, op, version, amount=None, status=None, minutes=0):
    return (cid, pid, "T" + pid, op, version, None if amount is None else Decimal(amount), status,
            None if op == "DELETE" else T0, T0 + dt.timedelta(minutes=minutes))


CHANGES = [
    _change(1, "P1", "UPDATE", 1, "10.00", "SUCCESS", 1),
    _change(2, "P1", "UPDATE", 2, "11.00", "FAILED", 2),
    _change(3, "P2", "DELETE", 1, minutes=3),
    _change(4, "P4", "INSERT", 1, "40.00", "SUCCESS", 4),
    _change(5, "P5", "INSERT", 1, "50.00", "SUCCESS", 1),
    _change(6, "P5", "DELETE", 2, minutes=5),
    _change(7, "P6", "UPDATE", 3, "60.00", "SUCCESS", 1),
    _change(8, "P6", "UPDATE", 3, "61.00", "SUCCESS", 9),
]


def _base(spark):
    return pay_frame(spark, [dict(payment_id=p, transaction_id="T" + p, processed_amount="1.00",
                                  payment_status="PENDING", processed_at=T0) for p in ["P1", "P2", "P3", "P6"]])


def _result(spark, changes):
    df = apply_changes(_base(spark), spark.createDataFrame(changes, CHANGE_SCHEMA))
    return {r["payment_id"]: (str(r["processed_amount"]), r["payment_status"]) for r in df.collect()}


def test_merge_rules(spark):
    got = _result(spark, CHANGES)
    assert got == {"P1": ("11.00", "FAILED"), "P3": ("1.00", "PENDING"), "P4": ("40.00", "SUCCESS"),
                   "P6": ("61.00", "SUCCESS")}


def test_order_and_repeats_do_not_matter(spark):
    shuffled = list(reversed(CHANGES)) + CHANGES[:3]
    assert _result(spark, shuffled) == _result(spark, CHANGES)
