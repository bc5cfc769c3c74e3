"""Builders for small hand-written ledger tables used by the tests."""

from __future__ import annotations

from decimal import Decimal

from ledgermatch.schema import PAY_SCHEMA, TXN_SCHEMA


def _dec(v):
    return None if v is None else Decimal(v)


def txn_frame(spark, rows: list[dict]):
    """A transaction log from partial rows; unspecified columns are filled with
    plain made-up values."""
    defaults = dict(transaction_id=None, user_id="U1", sender_upi="payer@bank", receiver_upi="shop@bank",
                    amount="100.00", currency="INR", status="SUCCESS", upi_app="AppA", bank="BankA",
                    category="Food", created_at=None, device_type="Android", city="Pune")
    out = []
    for r in rows:
        full = {**defaults, **r}
        full["amount"] = _dec(full["amount"])
        out.append(tuple(full[f.name] for f in TXN_SCHEMA.fields))
    return spark.createDataFrame(out, TXN_SCHEMA)


def pay_frame(spark, rows: list[dict]):
    out = []
    for r in rows:
        full = {**dict(payment_id=None, transaction_id=None, processed_amount=None, payment_status=None,
                       processed_at=None), **r}
        full["processed_amount"] = _dec(full["processed_amount"])
        out.append(tuple(full[f.name] for f in PAY_SCHEMA.fields))
    return spark.createDataFrame(out, PAY_SCHEMA)
