"""Applying the processor's change feed to the settlement table.

Each settlement row is version 0 of its payment.  Every change event carries a
payment id, an operation (INSERT, UPDATE, DELETE) and a version.  The newest
version wins (ties: later ``changed_at``, then larger ``change_id``); a winning
DELETE removes the payment.  Redelivered events share a ``change_id`` and count
once, and the result never depends on arrival order, so applying the same feed
again leaves the table unchanged.

The winner is a ``max`` over a struct ordered (version, changed_at, change_id),
which aggregates map-side: a payment changed very often costs one partial
maximum per task, and no window sorts its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform
from ledgermatch.operators.quality import PAY_SCHEMA_STR

VALUE_COLS = ["transaction_id", "processed_amount", "payment_status", "processed_at"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """The winning event per payment: ``payment_id``, ``version``, ``op`` and values."""
    best = changes.groupBy("payment_id").agg(F.max(F.struct(
        F.col("version"), F.col("changed_at"), F.col("change_id"), F.col("op"),
        *[F.col(c) for c in VALUE_COLS])).alias("w"))
    return best.select("payment_id", *[F.col("w")[c].alias(c) for c in ["version", "op", *VALUE_COLS]])


def apply_changes(settlements: DataFrame, changes: DataFrame) -> DataFrame:
    """The current settlement table after applying ``changes`` to ``settlements``."""
    win = latest_changes(changes).where(F.col("version") > 0)
    base = settlements.select("payment_id", *VALUE_COLS)
    merged = base.join(win.select("payment_id", F.col("op").alias("_op"),
                                  *[F.col(c).alias("_new_" + c) for c in VALUE_COLS]), "payment_id", "full_outer")
    changed = F.col("_op").isNotNull()
    out = merged.where(~changed | (F.col("_op") != F.lit("DELETE"))).select(
        "payment_id", *[F.when(changed, F.col("_new_" + c)).otherwise(F.col(c)).alias(c) for c in VALUE_COLS])
    return conform(out, PAY_SCHEMA_STR)


def settlement_history(settlements: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of a payment that ever held, with the time span in which it did.

    The settlement table holds version 0, valid from the start.  A version ends when any
    newer one is committed; one that was committed after a newer one never held.  A DELETE
    ends the version before it and has no row.  Versions with an open end are the result
    of :func:`apply_changes`."""
    base = settlements.select("payment_id", *VALUE_COLS, F.lit(0).alias("version"))
    events = (changes.where("version > 0").dropDuplicates(["change_id"])
              .select("payment_id", *VALUE_COLS, "version", "op", "change_id", F.col("changed_at").alias("valid_from")))
    newer = (Window.partitionBy("payment_id").orderBy(F.desc("version"), F.desc("valid_from"), F.desc("change_id"))
             .rowsBetween(Window.unboundedPreceding, -1))
    versions = base.unionByName(events, allowMissingColumns=True).withColumn("valid_to", F.min("valid_from").over(newer))
    held = F.col("valid_to").isNull() | F.col("valid_from").isNull() | (F.col("valid_to") > F.col("valid_from"))
    return conform(versions.where(held & (F.col("op").isNull() | (F.col("op") != "DELETE"))),
                   "payment_id string, version int, transaction_id string, processed_amount decimal(12,2), payment_status string, "
                   "processed_at timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz")
