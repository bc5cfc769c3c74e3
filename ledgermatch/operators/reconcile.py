"""Reconciliation of the transaction log against the settlement table.

A log row and a settlement *match* when both carry the same non-null
``transaction_id`` (exact text).  A log row joins every matching settlement, so a
transaction settled twice yields two reconciled rows, and a repeated log row joins
once per copy.  Settlements that match no log row never appear here (see
``quality.orphan_payments``).

Every reconciled row gets one of six labels; the first true rule wins and a rule
whose test is NULL does not fire:

1. no settlement and the log says SUCCESS          -> ``Missing Payment``
2. both amounts known and different                -> ``Amount Mismatch``
3. the log says FAILED                             -> ``Failed Transaction``
4. the log says PENDING and no settlement status   -> ``Pending — No Payment Record``
5. the log says SUCCESS and the settlement FAILED  -> ``Status Conflict — Txn Success / Payment Failed``
6. otherwise                                       -> ``Valid``

The amount test outranks the failure and conflict tests on purpose, so the
failed and conflict counts of the summary can be below those of the dedicated
reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform, count_where, is_status, ntz_literal, pct, status_filter, sum_where

# Reconciliation labels, full and short forms.
MISSING = "Missing Payment"
MISMATCH = "Amount Mismatch"
FAILED = "Failed Transaction"
PENDING = "Pending — No Payment Record"
PENDING_SHORT = "Pending — No Record"
CONFLICT = "Status Conflict — Txn Success / Payment Failed"
CONFLICT_SHORT = "Status Conflict"
VALID = "Valid"
ALERT_LEVEL = "CRITICAL: Status Conflict"

MATCHED = "_matched"

# Sorted by these last, rows that tie in a report's own order spread over many tasks.
TIES = ["transaction_id", "user_id"]

RECONCILE_SCHEMA = (
    "transaction_id string, user_id string, txn_amount decimal(12,2), processed_amount decimal(12,2), "
    "variance decimal(13,2), txn_status string, payment_status string, upi_app string, bank string, "
    "city string, created_at timestamp_ntz, processed_at timestamp_ntz, reconciliation_status string")


def settlement_side(pay: DataFrame) -> DataFrame:
    """Settlements that can match (non-null id), marked so an unmatched log row is
    told apart from a matched settlement whose columns are NULL."""
    return (pay.where(F.col("transaction_id").isNotNull())
            .withColumn(MATCHED, F.lit(True)))


def salted_key(col: str = "transaction_id") -> Column:
    """Join key that spreads rows with a NULL id.

    A NULL id matches nothing, but hashed as NULL every such row would land in one
    shuffle partition.  They get a unique key instead, starting with a NUL
    character that no real id carries, so they still match nothing while spreading
    evenly, and the log is scanned only once."""
    return F.coalesce(F.col(col), F.concat(F.lit("\u0000"), F.monotonically_increasing_id().cast("string")))


def match_left(tx: DataFrame, pay: DataFrame, co_located: bool = False) -> DataFrame:
    """Every log row joined to every matching settlement, unmatched rows kept.
    Hot non-null ids are left to adaptive skew-join splitting.

    With ``co_located``, both tables are stored in buckets of ``transaction_id``
    (``storage.save_table``).  They are joined on the bare column, so no row is shuffled;
    log rows without an id, which can match nothing, are read apart from them."""
    if co_located:
        matched = tx.where("transaction_id IS NOT NULL").join(settlement_side(pay), "transaction_id", "left")
        return matched.unionByName(tx.where("transaction_id IS NULL"), allowMissingColumns=True)
    pay_side = settlement_side(pay).withColumnRenamed("transaction_id", "_key")
    return tx.withColumn("_key", salted_key()).join(pay_side, "_key", "left").drop("_key")


def match_inner(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Matching (log row, settlement) pairs only."""
    return tx.join(pay.where(F.col("transaction_id").isNotNull()), "transaction_id", "inner")


def reconciliation_label(short: bool = False, pending_rule: bool = True) -> Column:
    """The six-rule classifier over a matched row (see module docstring)."""
    matched = F.coalesce(F.col(MATCHED), F.lit(False))
    status, pay_status = F.col("status"), F.col("payment_status")
    amount, processed = F.col("amount"), F.col("processed_amount")
    expr = (F.when(~matched & is_status(status, "SUCCESS"), F.lit(MISSING))
            .when(amount.isNotNull() & processed.isNotNull() & (amount != processed), F.lit(MISMATCH))
            .when(is_status(status, "FAILED"), F.lit(FAILED)))
    if pending_rule:
        expr = expr.when(is_status(status, "PENDING") & pay_status.isNull(),
                         F.lit(PENDING_SHORT if short else PENDING))
    expr = expr.when(is_status(status, "SUCCESS") & is_status(pay_status, "FAILED"),
                     F.lit(CONFLICT_SHORT if (short or not pending_rule) else CONFLICT))
    return expr.otherwise(F.lit(VALID))


def variance() -> Column:
    """Transaction minus settled amount, a missing settled amount counting as 0."""
    return (F.col("amount") - F.coalesce(F.col("processed_amount"), F.lit(0).cast("decimal(12,2)"))).cast(
        "decimal(13,2)")


def labelled(tx: DataFrame, pay: DataFrame, short: bool = False, co_located: bool = False) -> DataFrame:
    """Matched rows with ``variance`` and ``reconciliation_status``, log columns kept."""
    return (match_left(tx, pay, co_located)
            .withColumn("variance", variance())
            .withColumn("reconciliation_status", reconciliation_label(short=short)))


def reconciled_rows(rows: DataFrame) -> DataFrame:
    """The columns of :func:`reconcile` from labelled rows."""
    return conform(rows.withColumnsRenamed({"amount": "txn_amount", "status": "txn_status"}), RECONCILE_SCHEMA)


def reconcile(tx: DataFrame, pay: DataFrame, ordered: bool = True, short: bool = False, co_located: bool = False) -> DataFrame:
    """Master reconciliation: one labelled row per match, plus one per unmatched log
    row, ordered by label then initiation time when ``ordered``."""
    out = reconciled_rows(labelled(tx, pay, short=short, co_located=co_located))
    if ordered:
        out = out.orderBy(F.col("reconciliation_status").asc_nulls_last(), F.col("created_at").asc_nulls_last(), *TIES)
    return out


def reconcile_basic(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Short-form reconciliation with five outcomes: no pending rule, so an unpaid
    pending transaction counts as ``Valid``."""
    rows = match_left(tx, pay).withColumn("reconciliation_status", reconciliation_label(pending_rule=False))
    return conform(rows.select(
        "transaction_id", "user_id", F.col("amount").alias("txn_amount"), "processed_amount",
        F.col("status").alias("txn_status"), "payment_status", "reconciliation_status"),
        "transaction_id string, user_id string, txn_amount decimal(12,2), processed_amount decimal(12,2), "
        "txn_status string, payment_status string, reconciliation_status string")


def _summary(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount_inr"))


def reconciliation_summary(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Rows, transaction money and share of all rows per short label, largest first.

    The per-label aggregate has at most six rows, so the grand total is a window
    over that tiny result."""
    return summary_of(labelled(tx, pay, short=True))


def summary_of(rows: DataFrame) -> DataFrame:
    """The summary of rows that already carry short labels."""
    agg = _summary(rows, ["reconciliation_status"])
    total = F.sum("record_count").over(Window.partitionBy(F.lit(0)))
    out = agg.withColumn("pct_of_total", pct(F.col("record_count"), total, 2))
    return conform(out, "reconciliation_status string, record_count bigint, total_amount_inr decimal(22,2), "
                        "pct_of_total double").orderBy(F.col("record_count").desc())


def reconciliation_summary_by_day(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Short-label counts and money per date of initiation."""
    rows = labelled(tx, pay, short=True).withColumn("txn_date", F.to_date("created_at"))
    return conform(_summary(rows, ["txn_date", "reconciliation_status"]),
                   "txn_date date, reconciliation_status string, record_count bigint, "
                   "total_amount_inr decimal(22,2)")


def summary_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Dates and labels whose figures differ between two results of
    :func:`reconciliation_summary_by_day`, with both figures.  A missing pair counts 0 rows."""
    sides = [df.select("txn_date", "reconciliation_status", F.col("record_count").alias(f"{side}_count"),
                       F.col("total_amount_inr").alias(f"{side}_amount_inr")) for side, df in (("old", old), ("new", new))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy("txn_date", "reconciliation_status").agg(
        *[F.coalesce(F.sum(f"{side}_count"), F.lit(0)).alias(f"{side}_count") for side in ("old", "new")],
        *[F.sum(f"{side}_amount_inr").alias(f"{side}_amount_inr") for side in ("old", "new")])
    same = (F.col("old_count") == F.col("new_count")) & F.col("old_amount_inr").eqNullSafe(F.col("new_amount_inr"))
    return conform(both.where(~same), "txn_date date, reconciliation_status string, old_count bigint, new_count bigint, "
                                      "old_amount_inr decimal(22,2), new_amount_inr decimal(22,2)")


def reconciliation_summary_by_app_bank(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Short-label counts and money per payer app and bank."""
    return conform(_summary(labelled(tx, pay, short=True), ["upi_app", "bank", "reconciliation_status"]),
                   "upi_app string, bank string, reconciliation_status string, record_count bigint, "
                   "total_amount_inr decimal(22,2)")


def reconciliation_rate(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Share of reconciled rows labelled ``Valid`` and the anomalous rest."""
    agg = labelled(tx, pay).agg(
        count_where(F.col("reconciliation_status") == F.lit(VALID)).alias("valid"),
        F.count(F.lit(1)).alias("n"))
    valid_pct = pct(F.col("valid"), F.col("n"), 2)
    out = agg.select(valid_pct.alias("valid_pct"),
                     (F.lit(100).cast("decimal(5,2)") - valid_pct.cast("decimal(5,2)")).cast("double")
                     .alias("anomaly_pct"))
    return out


# ---------------------------------------------------------------- issue reports

def without_settlement(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Log rows for which no settlement carries their id (NULL ids included)."""
    ids = pay.where(F.col("transaction_id").isNotNull()).select(F.col("transaction_id").alias("_key"))
    return tx.withColumn("_key", salted_key()).join(ids, "_key", "left_anti").drop("_key")


def missing_payments(tx: DataFrame, pay: DataFrame, ordered: bool = True) -> DataFrame:
    """Successful log rows with no settlement at all: money debited, never settled."""
    out = missing_of(without_settlement(tx.where(status_filter("status", "SUCCESS")), pay))
    return out.orderBy(F.col("amount").desc_nulls_first(), "created_at", *TIES) if ordered else out


def missing_of(rows: DataFrame) -> DataFrame:
    """The columns of :func:`missing_payments` from log rows known to lack a settlement."""
    return conform(rows.withColumns({"txn_status": F.col("status"), "issue_type": F.lit(MISSING)}),
                   "transaction_id string, user_id string, amount decimal(12,2), txn_status string, "
                   "upi_app string, bank string, created_at timestamp_ntz, issue_type string")


def missing_payment_count(tx: DataFrame, pay: DataFrame) -> DataFrame:
    return missing_payments(tx, pay, ordered=False).agg(
        F.count(F.lit(1)).cast("bigint").alias("missing_payment_count"))


def mismatched_pairs(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Matching pairs whose amounts are both known and differ, with ``variance``."""
    return match_inner(tx, pay).where(F.col("amount") != F.col("processed_amount")).withColumn("variance", variance())


def amount_mismatches(tx: DataFrame, pay: DataFrame, ordered: bool = True) -> DataFrame:
    """Matched pairs whose amounts differ, whatever either status: revenue leakage."""
    out = mismatches_of(mismatched_pairs(tx, pay))
    return out.orderBy(F.abs("variance").desc_nulls_first(), "created_at", *TIES) if ordered else out


def mismatches_of(pairs: DataFrame) -> DataFrame:
    """The columns of :func:`amount_mismatches` from pairs whose amounts differ."""
    return conform(pairs.withColumnsRenamed({"amount": "transaction_amount", "status": "txn_status"}),
                   "transaction_id string, user_id string, transaction_amount decimal(12,2), "
                   "processed_amount decimal(12,2), variance decimal(13,2), txn_status string, payment_status string, "
                   "upi_app string, bank string, created_at timestamp_ntz")


def mismatch_summary(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Count and total absolute money of amount mismatches."""
    return mismatched_pairs(tx, pay).agg(
        F.count(F.lit(1)).cast("bigint").alias("mismatch_count"),
        F.sum(F.abs("variance")).cast("decimal(23,2)").alias("total_variance_inr"))


def issues_by(tx: DataFrame, pay: DataFrame, *keys: str | Column) -> DataFrame:
    """Rows and money of missing payments, amount mismatches and status conflicts per value
    of ``keys``, all from one join of log and settlements."""
    success = is_status("status", "SUCCESS")
    variance = F.abs(F.col("amount") - F.col("processed_amount"))
    issues = {"missing_payments": (F.col(MATCHED).isNull() & success, F.col("amount")),
              "amount_mismatches": (variance != 0, variance),
              "status_conflicts": (success & is_status("payment_status", "FAILED"), F.col("amount"))}
    return match_left(tx, pay).groupBy(*keys).agg(
        *[count_where(test).alias(name) for name, (test, _) in issues.items()],
        *[sum_where(test, money).alias(f"{name}_inr") for name, (test, money) in issues.items()])


def conflict_pairs(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Pairs where the log says SUCCESS and the settlement FAILED (exact text)."""
    return match_inner(tx.where(status_filter("status", "SUCCESS")),
                       pay.where(status_filter("payment_status", "FAILED")))


def status_conflicts(tx: DataFrame, pay: DataFrame, ordered: bool = True) -> DataFrame:
    """Status conflicts whatever the amounts, largest amount first."""
    out = conform(conflict_pairs(tx, pay).select(
        "transaction_id", "user_id", "amount", F.col("status").alias("txn_status"), "payment_status",
        "upi_app", "bank", "created_at", "processed_at", F.lit(ALERT_LEVEL).alias("alert_level")),
        "transaction_id string, user_id string, amount decimal(12,2), txn_status string, "
        "payment_status string, upi_app string, bank string, created_at timestamp_ntz, "
        "processed_at timestamp_ntz, alert_level string")
    return out.orderBy(F.col("amount").desc_nulls_first(), "created_at", *TIES) if ordered else out


ALERT_SCHEMA = ("transaction_id string, payment_id string, user_id string, amount decimal(12,2), "
                "upi_app string, bank string, created_at timestamp_ntz, processed_at timestamp_ntz, "
                "alert_level string")


def status_conflict_alerts(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """One alert per distinct (transaction, settlement, log details): repeated log
    rows raise a single alert.  The de-duplication aggregates map-side first, so a
    hot group of copies is collapsed before the shuffle."""
    rows = conflict_pairs(tx, pay).select(
        "transaction_id", "payment_id", "user_id", "amount", "upi_app", "bank", "created_at",
        "processed_at", F.lit(ALERT_LEVEL).alias("alert_level"))
    return conform(rows, ALERT_SCHEMA).distinct()


def multi_settlement_transactions(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Transaction ids settled two or more times, with the log rows carrying them."""
    multi = (pay.where(F.col("transaction_id").isNotNull())
             .groupBy("transaction_id")
             .agg(F.count(F.lit(1)).alias("settlement_count"),
                  F.sum("processed_amount").cast("decimal(22,2)").alias("total_processed_inr"))
             .where(F.col("settlement_count") >= 2))
    log_rows = (tx.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id")
                .agg(F.count(F.lit(1)).alias("log_rows")))
    out = multi.join(log_rows, "transaction_id", "left").withColumn(
        "log_rows", F.coalesce(F.col("log_rows"), F.lit(0)))
    return conform(out, "transaction_id string, settlement_count bigint, total_processed_inr decimal(22,2), "
                        "log_rows bigint")


def unsettled_by_deadline(tx: DataFrame, pay: DataFrame, deadline_s: int = 3600) -> DataFrame:
    """Successful log rows with no settlement within ``deadline_s`` of initiation.

    A match is on time when it has a settlement time at most ``deadline_s`` after
    ``created_at`` (early stamps count as on time).  ``outcome`` is ``Missing
    Payment`` without any match and ``Late Settlement`` otherwise;
    ``first_processed_at`` is the earliest known settlement time.  Settlement facts
    are aggregated per (id, initiation time) before they meet the log rows, so
    repeated log rows keep their multiplicity without any fan-out."""
    cand = tx.where(status_filter("status", "SUCCESS") & F.col("created_at").isNotNull()).select(
        "transaction_id", "user_id", "amount", "created_at")
    keys = cand.where(F.col("transaction_id").isNotNull()).select("transaction_id", "created_at").distinct()
    on_time = (F.col("processed_at").isNotNull()
               & (F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("processed_at"))
                  <= F.lit(deadline_s * 1_000_000)))
    facts = (match_inner(keys, pay.select("transaction_id", "processed_at"))
             .groupBy("transaction_id", "created_at")
             .agg(F.max(on_time).alias("_on_time"), F.min("processed_at").alias("first_processed_at"),
                  F.lit(True).alias("_matched")))
    rows = cand.join(facts, ["transaction_id", "created_at"], "left")
    out = (rows.where(~F.coalesce(F.col("_on_time"), F.lit(False)))
           .withColumn("outcome", F.when(F.col("_matched").isNull(), F.lit(MISSING)).otherwise(F.lit("Late Settlement"))))
    return conform(out, "transaction_id string, user_id string, amount decimal(12,2), created_at timestamp_ntz, "
                        "first_processed_at timestamp_ntz, outcome string")


def status_crosstab(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Reconciled rows per (log status, settlement status), raw text, with a flag for
    rows that found no settlement: which status combinations drive the labels."""
    rows = match_left(tx, pay)
    agg = rows.groupBy(F.col("status").alias("txn_status"), "payment_status",
                       F.coalesce(F.col(MATCHED), F.lit(False)).alias("matched")).agg(
        F.count(F.lit(1)).alias("record_count"), F.sum("amount").alias("total_amount_inr"))
    return conform(agg, "txn_status string, payment_status string, matched boolean, record_count bigint, "
                        "total_amount_inr decimal(22,2)")


# Age bands of open payments, in whole days before the as-of time: (upper bound, label).
AGE_BANDS = [(1, "0-1 days"), (7, "1-7 days"), (30, "7-30 days")]
OLDEST_AGE_BAND = "30+ days"


def missing_payment_aging(tx: DataFrame, pay: DataFrame, as_of) -> DataFrame:
    """Missing payments by age against ``as_of``: how long money has been debited
    without any settlement.  Rows without a time form their own NULL band."""
    rows = without_settlement(tx.where(status_filter("status", "SUCCESS")), pay)
    days = F.timestamp_diff("DAY", F.col("created_at"), ntz_literal(as_of))
    band = None
    for upper, label in AGE_BANDS:
        band = F.when(days < upper, F.lit(label)) if band is None else band.when(days < upper, F.lit(label))
    band = F.when(F.col("created_at").isNull(), F.lit(None)).otherwise(band.otherwise(F.lit(OLDEST_AGE_BAND)))
    agg = rows.groupBy(band.alias("age_band")).agg(F.count(F.lit(1)).alias("missing_count"),
                                                   F.sum("amount").alias("missing_amount_inr"))
    return conform(agg, "age_band string, missing_count bigint, missing_amount_inr decimal(22,2)")
