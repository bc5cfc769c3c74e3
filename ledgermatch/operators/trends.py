"""Daily and monthly trends of volume, success and failure.

Daily rows are aggregated first; the number of dates is bounded by the calendar
(a few thousand for a decade), so the moving windows over dates run on that
small result.  "Seven days" means seven *rows* of dates present, and the
previous day is the previous row: no gap filling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform, count_where, is_status, pct, rounded_ratio, sum_where
from ledgermatch.operators.reconcile import issues_by



def _date_window(rows: int | None = None):
    w = Window.orderBy(F.col("txn_date").asc_nulls_last())
    return w.rowsBetween(-(rows - 1), 0) if rows else w


def daily_trend(tx: DataFrame, rows: int = 7) -> DataFrame:
    """Daily counts with a ``rows``-row moving mean (1 place) and the change from
    the previous row, in date order (a NULL date last)."""
    daily = tx.groupBy(F.to_date("created_at").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("total_txns"), count_where(is_status("status", "SUCCESS")).alias("successful"),
        count_where(is_status("status", "FAILED")).alias("failed"), sum_where(is_status("status", "SUCCESS"), "amount").alias("successful_volume_inr"))
    frame = _date_window(rows)
    mean = F.avg(F.col("total_txns").cast("decimal(20,0)")).over(frame)
    prev = F.lag("total_txns").over(_date_window())
    out = (daily.withColumn("rolling_7d_avg_txns", F.round(mean, 1).cast("double"))
           .withColumn("prev_day_txns", prev)
           .withColumn("day_over_day_change", F.col("total_txns") - F.col("prev_day_txns")))
    return conform(out, "txn_date date, total_txns bigint, successful bigint, failed bigint, "
                        "successful_volume_inr decimal(22,2), rolling_7d_avg_txns double, prev_day_txns bigint, "
                        "day_over_day_change bigint").orderBy(F.col("txn_date").asc_nulls_last())


def rolling_failure_rate(tx: DataFrame, rows: int = 7) -> DataFrame:
    """Daily failure rate and the unweighted ``rows``-row mean of the unrounded daily
    rates, rounded half-up to 2 places.

    Each rate is a whole number of 10^-18 parts, cut off.  What was cut off a mean is less than one part, which is added before rounding, so
    that a mean on a tie is rounded up; only a mean within one part below a tie is taken for the tie."""
    daily = tx.groupBy(F.to_date("created_at").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("total"), count_where(is_status("status", "FAILED")).alias("failed"))
    parts = F.call_function("div", F.col("failed").cast("decimal(38,0)") * F.lit(10 ** 18).cast("decimal(19,0)"), F.col("total").cast("decimal(20,0)"))
    total, days = (f.over(_date_window(rows)).cast("decimal(20,0)") for f in (F.sum(parts.cast("decimal(19,0)")), F.count("total")))
    out = (daily.withColumn("daily_fail_pct", pct(F.col("failed"), F.col("total"), 2))
           .withColumn("rolling_7d_fail_rate", rounded_ratio(total + days, days * F.lit(10 ** 16))))
    return conform(out, "txn_date date, total bigint, failed bigint, daily_fail_pct double, "
                        "rolling_7d_fail_rate double").orderBy(F.col("txn_date").asc_nulls_last())


def _month(col: str = "created_at"):
    return F.trunc(F.to_date(F.col(col)), "month")


def monthly_kpis(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Monthly volume, failures, payers and reconciliation issues.

    Issue counts are aggregated per month on each report before they meet the
    monthly log figures, so only month-level rows are joined."""
    base = tx.groupBy(_month().alias("txn_month")).agg(
        F.count(F.lit(1)).alias("transactions"), count_where(is_status("status", "FAILED")).alias("failed"),
        sum_where(is_status("status", "SUCCESS"), "amount").alias("successful_volume_inr"),
        F.count_distinct("user_id").alias("distinct_users"))
    issues = issues_by(tx, pay, _month().alias("txn_month"))
    joined = base.join(issues, base["txn_month"].eqNullSafe(issues["txn_month"]), "left").select(
        base["*"], *[F.coalesce(issues[c], F.lit(0)).alias(c)
                     for c in ["missing_payments", "amount_mismatches", "status_conflicts"]])
    out = joined.withColumn("failure_rate_pct", pct(F.col("failed"), F.col("transactions"), 2))
    return conform(out, "txn_month date, transactions bigint, failed bigint, failure_rate_pct double, "
                        "successful_volume_inr decimal(22,2), distinct_users bigint, missing_payments bigint, "
                        "amount_mismatches bigint, status_conflicts bigint")


def approx_daily_active_users(tx: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct payers per date, from mergeable HyperLogLog++ sketches
    built map-side (relative standard deviation ``rsd``)."""
    agg = (tx.where(F.col("created_at").isNotNull())
           .groupBy(F.to_date("created_at").alias("txn_date"))
           .agg(F.approx_count_distinct("user_id", rsd).alias("active_users")))
    return conform(agg, "txn_date date, active_users bigint")
