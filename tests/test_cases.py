"""Disputes, lifetimes of issues, open payments and causes of failures on small made-up ledgers,
with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ledgermatch.operators import cases, failures, upsert
from ledgermatch.schema import CHANGE_SCHEMA

from helpers import pay_frame, txn_frame

NOON = dt.datetime(2024, 3, 1, 12)


def at(seconds: float) -> dt.datetime:
    return NOON + dt.timedelta(seconds=seconds)


def test_each_charge_is_disputed_for_one_reason(spark):
    def charge(id, seconds, **more):
        return dict(transaction_id=id, created_at=at(seconds), **more)

    tx = txn_frame(spark, [
        charge("missing", 0, user_id="A"), charge("missing", 0, user_id="A"), charge(None, 5, user_id="A"),
        charge("conflict", 0, user_id="B"), charge("pending", 0, user_id="B"),
        charge("short", 0, user_id="C"), charge("refund", 1, user_id="C", amount="-5"), charge("failed", 1, user_id="C", status="FAILED"),
        # The second and third follow a paid charge by less than 300 s, the fourth by exactly that.
        charge("d1", 290, user_id="D"), charge("d2", 290, user_id="D"), charge("d3", 589, user_id="D"), charge("d4", 889, user_id="D"),
        charge("n1", 0, user_id=None), charge("n2", 1, user_id=None)])
    settled = {"pending": ("100", "PENDING"), "conflict": ("100", "FAILED"), "short": ("60", "SUCCESS")}
    settled |= {id: ("100", "SUCCESS") for id in ("d1", "d2", "d3", "d4", "n1", "n2")}
    pay = pay_frame(spark, [dict(payment_id=id, transaction_id=id, processed_amount=amount, payment_status=status)
                            for id, (amount, status) in settled.items()])
    found = sorted((str(r.transaction_id), r.case_reason, r.disputed_inr) for r in cases.dispute_cases(tx, pay).collect())
    assert found == [("None", "Missing Payment", 100), ("conflict", "Status Conflict", 100), ("d2", "Double Charge", 100),
                     ("d3", "Double Charge", 100), ("missing", "Missing Payment", 100), ("short", "Short Settlement", 40)]
    assert cases.dispute_cases(tx.limit(0), pay).count() == 0


def test_an_issue_lasts_until_a_change_resolves_it(spark):
    tx = txn_frame(spark, [dict(transaction_id="T", created_at=NOON)] * 2)
    pay = pay_frame(spark, [dict(payment_id="P", transaction_id="T", processed_amount="90", payment_status="SUCCESS", processed_at=at(10))])

    def change(version, op, amount, status):
        values = dict(change_id=version, payment_id="P", op=op, version=version, changed_at=at(100 * version), transaction_id="T",
                      processed_amount=amount and Decimal(amount), payment_status=status, processed_at=at(20))
        return tuple(values.get(c) for c in CHANGE_SCHEMA.fieldNames())

    changes = spark.createDataFrame([change(1, "UPDATE", 80, "FAILED"), change(2, "UPDATE", 100, "FAILED"), change(3, "DELETE", None, None),
                                     change(4, "INSERT", 70, "SUCCESS")], CHANGE_SCHEMA)
    found = cases.issue_lifetimes(tx, upsert.settlement_history(pay, changes))
    assert sorted(tuple(r)[3:] for r in found.collect() if r.resolved_at) == [
        ("Amount Mismatch", at(10), at(200)), ("Status Conflict", at(100), at(300))]
    assert [tuple(r)[3:] for r in found.where("resolved_at IS NULL").collect()] == [("Amount Mismatch", at(400), None)]


def test_open_payments_are_carried_over_hours_and_midnight(spark):
    spans = {"a": (0, 50_000), "b": (10, 20), "c": (20, 30), "d": (7200, 7300), "e": (43_200, 43_201), "never": (15, None), "back": (15, 10)}
    tx = txn_frame(spark, [dict(transaction_id=id, created_at=at(start)) for id, (start, _) in spans.items()] * 2)
    pay = pay_frame(spark, [dict(payment_id=id, transaction_id=id, processed_at=at(end)) for id, (_, end) in spans.items() if end])
    found = sorted(tuple(r) for r in cases.peak_open_payments(tx, pay).collect())
    # b ends as c starts, so no three are open; the next day begins with a still open.
    assert found == [("BankA", NOON.date(), 4, 2, at(10)), ("BankA", dt.date(2024, 3, 2), 1, 2, at(43_200))]


def test_an_app_used_at_a_bad_bank_is_not_blamed(spark):
    def rows(app, bank, failed, total):
        return [dict(upi_app=app, bank=bank, created_at=NOON, status="FAILED" if i < failed else "SUCCESS") for i in range(total)]

    tx = txn_frame(spark, rows("A", "bad", 8, 16) + rows("B", "bad", 2, 4) + rows("B", "good", 1, 10) + rows("A", "good", 0, 0))
    causes = {(r.cause, r.dim_value): r for r in failures.failure_causes(tx).collect()}
    assert causes["upi_app", "A"].failure_ratio == causes["upi_app", "B"].failure_ratio == 1
    # At B, 3 of 14 fail: 10 rows of the good bank should have had 30/14 failures.
    assert abs(causes["bank", "good"].expected_failed - 30 / 14) < 1e-12
    for cause in failures.CAUSES:
        own = [r for (name, _), r in causes.items() if name == cause]
        assert sum(r.total for r in own) == 30 and abs(sum(r.expected_failed for r in own) - 11) < 1e-9
    doubled = {(r.cause, r.dim_value): r.failure_ratio for r in failures.failure_causes(tx.union(tx)).collect()}
    assert all(abs(doubled[key] - r.failure_ratio) < 1e-12 for key, r in causes.items())
