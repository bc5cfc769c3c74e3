"""Overview reports that combine the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import conform, count_where, is_status, pct, sum_where
from ledgermatch.operators.duplicates import duplicate_exposure_by_app
from ledgermatch.operators.reconcile import issues_by


def dataset_overview(tx: DataFrame) -> DataFrame:
    """One row: status counts and shares (1 place), money, date range and distinct
    payers, apps and banks."""
    agg = tx.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        count_where(is_status("status", "SUCCESS")).alias("successful"),
        count_where(is_status("status", "FAILED")).alias("failed"),
        count_where(is_status("status", "PENDING")).alias("pending"),
        F.sum("amount").alias("total_volume_inr"),
        sum_where(is_status("status", "FAILED"), "amount").alias("failed_volume_inr"),
        F.min("created_at").alias("first_txn_at"), F.max("created_at").alias("last_txn_at"),
        F.count_distinct("user_id").alias("distinct_users"), F.count_distinct("upi_app").alias("distinct_apps"),
        F.count_distinct("bank").alias("distinct_banks"))
    out = agg.select("*", *[pct(F.col(c), F.col("total_transactions"), 1).alias(f"{p}_pct")
                            for c, p in [("successful", "success"), ("failed", "failed"), ("pending", "pending")]])
    return conform(out, "total_transactions bigint, successful bigint, failed bigint, pending bigint, "
                        "success_pct double, failed_pct double, pending_pct double, total_volume_inr decimal(22,2), "
                        "failed_volume_inr decimal(22,2), first_txn_at timestamp_ntz, last_txn_at timestamp_ntz, "
                        "distinct_users bigint, distinct_apps bigint, distinct_banks bigint")


def exposure_summary(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Count and money per issue type, plus a total that counts every issue but only
    sums the missing and mismatched money (the others are not money lost)."""
    repeats = duplicate_exposure_by_app(tx).agg(F.coalesce(F.sum("flagged"), F.lit(0)).alias("suspected_duplicates"),
                                                F.sum("flagged_amount_inr").alias("suspected_duplicates_inr"))

    def rows(figures: DataFrame, *names: str) -> DataFrame:
        columns = {name: name.lower().replace(" ", "_") for name in names}
        return figures.select(F.inline(F.array(*[
            F.struct(F.lit(name).alias("issue"), F.col(c).alias("issue_count"), F.col(f"{c}_inr").cast("decimal(23,2)").alias("exposure_inr"))
            for name, c in columns.items()])))

    four = (rows(issues_by(tx, pay), "Missing Payments", "Amount Mismatches", "Status Conflicts")
            .unionByName(rows(repeats, "Suspected Duplicates")))
    lost = F.when(F.col("issue").isin("Missing Payments", "Amount Mismatches"), F.coalesce(F.col("exposure_inr"), F.lit(0)))
    out = (four.withColumn("lost_inr", lost).rollup("issue")
           .agg(F.sum("issue_count").alias("issue_count"), F.sum("exposure_inr").alias("own_inr"), F.sum("lost_inr").alias("lost_inr"),
                F.grouping("issue").alias("is_total"))
           .withColumns({"issue": F.coalesce("issue", F.lit("Total")),
                         "exposure_inr": F.when(F.col("is_total") == 1, F.col("lost_inr")).otherwise(F.col("own_inr"))}))
    return conform(out, "issue string, issue_count bigint, exposure_inr decimal(23,2)")


def approx_top_receivers(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest payees by successful payments, for hot-merchant monitoring.

    Counting per payee aggregates map-side, so a very hot payee costs one partial
    counter per task; the top-k is a per-partition take-ordered plus a small merge.
    The counts are exact, which is inside any error allowance of an estimate."""
    counts = (tx.where(is_status("status", "SUCCESS") & F.col("receiver_upi").isNotNull())
              .groupBy("receiver_upi").agg(F.count(F.lit(1)).alias("est_count")))
    top = counts.orderBy(F.col("est_count").desc(), F.col("receiver_upi").asc()).limit(k)
    return conform(top, "receiver_upi string, est_count bigint")
