"""What happened after a payment: completed again, retried, or settled without a link.

Each report looks a few minutes ahead or back in the history of one payer or amount.  Rows
are therefore grouped by time bucket as well, with copies in the neighbouring bucket, and
read in order of time: no pairs are formed, and a busy payer is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform, delay_category, delay_micros, delay_seconds, is_status, pct
from ledgermatch.operators.duplicates import WINDOW_S, time_bucket
from ledgermatch.operators.reconcile import missing_payments, salted_key


def _micros(time: str) -> Column:
    return delay_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def failed_payment_recovery(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Failed payments per app and bank, how many of them the same payer completed for the
    same amount within ``window_s``, and the money of the others."""
    failed = F.col("status") == "FAILED"
    rows = (tx.where(F.col("status").isin("FAILED", "SUCCESS"))
            .groupBy("user_id", "amount", "created_at", failed.alias("failed"),
                     *[F.when(failed, F.col(c)).alias(c) for c in ("upi_app", "bank")]).agg(F.count(F.lit(1)).alias("n")))
    bucket = time_bucket(F.col("created_at"), window_s)
    spread = rows.withColumn("_bucket", F.explode(F.when(F.col("failed"), F.array(bucket)).otherwise(F.array(bucket - 1, bucket))))
    # From late to early; rows of the same instant see each other.
    later = Window.partitionBy("user_id", "amount", "_bucket").orderBy(F.col("created_at").desc())
    completed = F.min(F.when(~F.col("failed"), F.col("created_at"))).over(later)
    soon = delay_micros("created_at", "completed_at") < F.lit(window_s * 1_000_000)
    recovered = F.coalesce(soon & F.col("user_id").isNotNull() & F.col("amount").isNotNull(), F.lit(False))
    agg = (spread.withColumn("completed_at", completed).where("failed").withColumn("_recovered", recovered)
           .groupBy("upi_app", "bank").agg(
               F.sum("n").alias("failed"), F.sum(F.when(F.col("_recovered"), F.col("n")).otherwise(0)).alias("recovered"),
               F.sum(F.when(~F.col("_recovered"), F.col("amount") * F.col("n"))).alias("lost_amount_inr")))
    return conform(agg.withColumn("recovery_rate_pct", pct("recovered", "failed")),
                   "upi_app string, bank string, failed bigint, recovered bigint, recovery_rate_pct double, "
                   "lost_amount_inr decimal(22,2)")


def retries_by_delay(tx: DataFrame, pay: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Settled payments per delay band, and how many of them the payer repeated under another
    id within ``window_s``: do slow settlements make payers try again?

    The delay is that of a payment's earliest settlement."""
    rows = (tx.where(F.col("created_at").isNotNull() & F.col("transaction_id").isNotNull())
            .groupBy("transaction_id", "user_id", "amount", "created_at").agg(F.count(F.lit(1)).alias("n")))
    # Rows without a payer or amount are never retried, so their ids may spread them.
    known = F.col("user_id").isNotNull() & F.col("amount").isNotNull()
    bucket = time_bucket(F.col("created_at"), window_s)
    spread = (rows.withColumn("_known", known)
              .withColumn("_context", F.explode(F.when(known, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
              .withColumn("_bucket", F.when(known, bucket - F.col("_context")).otherwise(F.xxhash64("transaction_id"))))
    soon = (Window.partitionBy("user_id", "amount", "_bucket").orderBy(_micros("created_at"))
            .rangeBetween(1, window_s * 1_000_000 - 1))
    own = F.col("transaction_id")
    retried = F.coalesce(F.col("_known") & ((F.col("_first") != own) | (F.col("_last") != own)), F.lit(False))
    judged = (spread.withColumns({"_first": F.min("transaction_id").over(soon), "_last": F.max("transaction_id").over(soon)})
              .where("_context = 0").select("transaction_id", "created_at", "n", retried.alias("_retried")))
    settled = (pay.where(F.col("transaction_id").isNotNull() & F.col("processed_at").isNotNull())
               .groupBy("transaction_id").agg(F.min("processed_at").alias("processed_at")))
    agg = (judged.join(settled, "transaction_id")
           .groupBy(delay_category(delay_seconds("created_at", "processed_at")).alias("delay_category"))
           .agg(F.sum("n").alias("payments"), F.sum(F.when(F.col("_retried"), F.col("n")).otherwise(0)).alias("retried")))
    return conform(agg.withColumn("retry_rate_pct", pct("retried", "payments")),
                   "delay_category string, payments bigint, retried bigint, retry_rate_pct double")


def match_unlinked_settlements(tx: DataFrame, pay: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """For every settlement that names no logged transaction, the latest unsettled payment of
    the same amount at most ``window_s`` before it, and how many such payments there are.

    Payments and settlements of one amount are read in order of time with a running count.  A
    settlement is met twice: when its time span opens and when it closes; the difference
    of the two counts is the number of its candidates."""
    window = F.lit(window_s * 1_000_000)
    logged = tx.where(F.col("transaction_id").isNotNull()).select(F.col("transaction_id").alias("_key"))
    unlinked = pay.withColumn("_key", salted_key()).join(logged, "_key", "left_anti")
    payments = (missing_payments(tx, pay, ordered=False).where(F.col("amount").isNotNull() & F.col("created_at").isNotNull())
                .select("transaction_id", "user_id", "amount", "created_at").distinct())
    bucket = time_bucket(F.col("created_at"), window_s)
    offered = payments.select(
        "amount", F.explode(F.array(bucket, bucket + 1)).alias("_bucket"), _micros("created_at").alias("_time"), F.lit(1).alias("_turn"),
        F.struct("transaction_id", "user_id", "created_at").alias("payment"))
    turns = F.explode(F.array(F.lit(0), F.lit(2)))
    asked = unlinked.select(
        F.col("processed_amount").alias("amount"), "payment_id", "payment_status", "processed_at", turns.alias("_turn"),
        F.when(F.col("processed_amount").isNotNull(), time_bucket(F.col("processed_at"), window_s)).alias("_bucket"))
    asked = (asked.withColumn("_bucket", F.coalesce("_bucket", F.xxhash64("payment_id")))
             .withColumn("_time", _micros("processed_at") - F.when(F.col("_turn") == 0, window).otherwise(0)))
    # Payments of one instant end with the smallest id, so that the last one seen is the one to suggest.
    so_far = (Window.partitionBy("amount", "_bucket")
              .orderBy("_time", "_turn", F.col("payment.transaction_id").desc_nulls_first(), F.col("payment.user_id").desc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seen = (offered.unionByName(asked, allowMissingColumns=True)
            .withColumns({"_seen": F.count("payment").over(so_far), "_latest": F.last("payment", ignorenulls=True).over(so_far)})
            .where("_turn <> 1"))
    closing = F.col("_turn") == 2
    found = seen.groupBy("payment_id", F.col("amount").alias("processed_amount"), "payment_status", "processed_at").agg(
        F.sum(F.when(closing, F.col("_seen")).otherwise(-F.col("_seen"))).alias("candidate_count"),
        F.max(F.when(closing, F.col("_latest"))).alias("_latest"))
    suggested = {f"suggested_{c}": F.when(F.col("candidate_count") > 0, F.col(f"_latest.{c}")) for c in ("transaction_id", "user_id", "created_at")}
    return conform(found.withColumns(suggested),
                   "payment_id string, processed_amount decimal(12,2), payment_status string, processed_at timestamp_ntz, "
                   "candidate_count bigint, suggested_transaction_id string, suggested_user_id string, "
                   "suggested_created_at timestamp_ntz")


def ledger_balance(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Successful money of the log against that of the processor, in four classes of
    transaction ids: only charged, only settled, both with equal sums, both with different sums.

    Repeated log rows count once.  A row without an id is an id of its own."""
    zero = F.lit(0).cast("decimal(12,2)")
    charges = tx.where(is_status("status", "SUCCESS")).distinct().select(
        "transaction_id", F.coalesce("amount", zero).alias("charged"), zero.alias("settled"), F.lit(1).alias("charges"), F.lit(0).alias("payouts"))
    payouts = pay.where(is_status("payment_status", "SUCCESS")).select(
        "transaction_id", zero.alias("charged"), F.coalesce("processed_amount", zero).alias("settled"), F.lit(0).alias("charges"), F.lit(1).alias("payouts"))
    sums = charges.unionByName(payouts).groupBy("transaction_id").agg(*[F.sum(c).alias(c) for c in ("charged", "settled", "charges", "payouts")])

    def entry(name: str | Column, count: str | Column, charged: str | Column, settled: str | Column) -> Column:
        return F.struct(*[(F.lit(v) if not isinstance(v, Column) else v).alias(n) for n, v in
                          [("balance_class", name), ("ids", count), ("charged", charged), ("settled", settled)]])

    none, charged, settled = F.lit(0).cast("decimal(22,2)"), F.col("charged").cast("decimal(22,2)"), F.col("settled").cast("decimal(22,2)")
    label = (F.when(F.col("payouts") == 0, "Charged Only").when(F.col("charges") == 0, "Settled Only")
             .when(charged == settled, "Equal").otherwise("Different"))
    entries = F.when(F.col("transaction_id").isNull(), F.array(entry("Charged Only", F.col("charges"), charged, none),
                                                               entry("Settled Only", F.col("payouts"), none, settled))
                     ).otherwise(F.array(entry(label, F.lit(1).cast("bigint"), charged, settled)))
    classes = F.array(*[entry(name, F.lit(0).cast("bigint"), none, none) for name in ("Charged Only", "Settled Only", "Equal", "Different")])
    always = sums.sparkSession.range(1).select(F.inline(classes))
    agg = sums.select(F.inline(entries)).unionByName(always).groupBy("balance_class").agg(
        F.sum("ids").alias("transaction_count"), F.sum("charged").alias("charged_inr"), F.sum("settled").alias("settled_inr"))
    return conform(agg.withColumn("difference_inr", F.col("charged_inr") - F.col("settled_inr")),
                   "balance_class string, transaction_count bigint, charged_inr decimal(22,2), settled_inr decimal(22,2), "
                   "difference_inr decimal(23,2)")
