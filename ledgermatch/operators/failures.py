"""Failure analysis: failure counts and rates broken down by dimension.

The failure rate of a group is ``100 x failed / rows`` rounded half-up, where a
row is failed when its status is exactly ``FAILED``; pending, NULL and
non-standard statuses stay in the denominator.  Every breakdown is one
``groupBy`` whose partial aggregation runs before the shuffle, so a hot group
costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import (amount_band, amount_band_floor, conform, count_where, is_status, pct,
                                   status_filter, sum_where, time_segment, weekday_name, weekday_number)
from ledgermatch.operators.reconcile import TIES



def failure_rate(tx: DataFrame, by: Sequence[Column | str], places: int = 2,
                 total: str = "total", failed: str = "failed",
                 measures: Sequence[Column] = ()) -> DataFrame:
    """Rows, failed rows and failure rate per group of ``by``; NULLs form a group."""
    keys = [F.col(b) if isinstance(b, str) else b for b in by]
    agg = tx.groupBy(*keys).agg(F.count(F.lit(1)).alias(total), count_where(is_status("status", "FAILED")).alias(failed),
                                *measures)
    return agg.withColumn("failure_rate_pct", pct(F.col(failed), F.col(total), places))


def failed_transactions(tx: DataFrame, ordered: bool = True) -> DataFrame:
    """Every failed log row with its hour of day, oldest first."""
    out = conform(tx.where(status_filter("status", "FAILED")).select(
        "transaction_id", "user_id", "amount", "upi_app", "bank", "city", "created_at",
        F.hour("created_at").alias("failure_hour")),
        "transaction_id string, user_id string, amount decimal(12,2), upi_app string, bank string, "
        "city string, created_at timestamp_ntz, failure_hour int")
    return out.orderBy(F.col("created_at").asc_nulls_last(), *TIES) if ordered else out


def high_value_failures(tx: DataFrame, threshold: int = 10000, ordered: bool = True) -> DataFrame:
    """Failed rows above ``threshold`` rupees, largest first."""
    out = failed_transactions(tx.where(F.col("amount") > F.lit(threshold)), ordered=False)
    return out.orderBy(F.col("amount").desc_nulls_first(), "created_at", *TIES) if ordered else out


def failure_rate_overall(tx: DataFrame) -> DataFrame:
    """Status counts and the overall failure rate (NULL on an empty log)."""
    agg = tx.agg(F.count(F.lit(1)).alias("total_transactions"),
                 count_where(is_status("status", "FAILED")).alias("failed_count"),
                 count_where(is_status("status", "SUCCESS")).alias("success_count"),
                 count_where(is_status("status", "PENDING")).alias("pending_count"))
    out = agg.withColumn("failure_rate_pct", pct(F.col("failed_count"), F.col("total_transactions"), 2))
    return conform(out, "total_transactions bigint, failed_count bigint, success_count bigint, "
                        "pending_count bigint, failure_rate_pct double")


def _by_dimension(tx: DataFrame, dim: str) -> DataFrame:
    out = conform(failure_rate(tx, [dim]), f"{dim} string, total bigint, failed bigint, failure_rate_pct double")
    return out.orderBy(F.col("failure_rate_pct").desc_nulls_first())


def failure_rate_by_app(tx: DataFrame) -> DataFrame:
    return _by_dimension(tx, "upi_app")


def failure_rate_by_bank(tx: DataFrame) -> DataFrame:
    return _by_dimension(tx, "bank")


def failure_rate_by_app_bank(tx: DataFrame) -> DataFrame:
    return conform(failure_rate(tx, ["upi_app", "bank"]),
                   "upi_app string, bank string, total bigint, failed bigint, failure_rate_pct double")


def failure_rate_by_hour(tx: DataFrame) -> DataFrame:
    """Failures per hour of day with a peak-period label, most failures first."""
    agg = failure_rate(tx, [F.hour("created_at").alias("hour_of_day")],
                       total="total_transactions", failed="failed_count")
    out = agg.withColumn("time_segment", time_segment(F.col("hour_of_day")))
    return conform(out, "hour_of_day int, total_transactions bigint, failed_count bigint, "
                        "failure_rate_pct double, time_segment string").orderBy(F.col("failed_count").desc())


def failure_rate_by_weekday(tx: DataFrame, pad: bool = True) -> DataFrame:
    """Failure rate per day of week, Sunday (0) first."""
    agg = failure_rate(tx, [weekday_name(F.col("created_at"), pad).alias("day_name"),
                            weekday_number(F.col("created_at")).alias("dow_number")])
    return conform(agg, "day_name string, dow_number int, total bigint, failed bigint, "
                        "failure_rate_pct double").orderBy(F.col("dow_number").asc_nulls_last())


def failure_rate_by_hour_weekday(tx: DataFrame) -> DataFrame:
    """Failure heat map: rate per weekday and hour."""
    agg = failure_rate(tx, [weekday_number(F.col("created_at")).alias("dow_number"),
                            F.hour("created_at").alias("hour_of_day")])
    return conform(agg, "dow_number int, hour_of_day int, total bigint, failed bigint, failure_rate_pct double")


def failure_rate_by_amount_band(tx: DataFrame) -> DataFrame:
    """Failure rate and failed money per amount band, lowest band first."""
    agg = failure_rate(tx, [amount_band(F.col("amount")).alias("amount_bucket")], total="total_txns",
                       measures=[sum_where(is_status("status", "FAILED"), "amount").alias("failed_volume_inr")])
    out = conform(agg, "amount_bucket string, total_txns bigint, failed bigint, failure_rate_pct double, "
                       "failed_volume_inr decimal(22,2)")
    return out.orderBy(amount_band_floor(F.col("amount_bucket")))


def failure_rate_by_city(tx: DataFrame) -> DataFrame:
    """Failure rate and money of every status per payer city."""
    agg = failure_rate(tx, ["city"], measures=[F.sum("amount").alias("total_volume_inr")])
    return conform(agg, "city string, total bigint, failed bigint, failure_rate_pct double, "
                        "total_volume_inr decimal(22,2)").orderBy(F.col("failure_rate_pct").desc_nulls_first())


def failure_rate_by_category(tx: DataFrame, places: int = 1) -> DataFrame:
    """Failure rate (one place by default) and successful money per spend category."""
    agg = failure_rate(tx, ["category"], places=places, total="total_txns",
                       measures=[sum_where(is_status("status", "SUCCESS"), "amount").alias("successful_volume_inr")])
    return conform(agg, "category string, total_txns bigint, failed bigint, failure_rate_pct double, "
                        "successful_volume_inr decimal(22,2)").orderBy(F.col("failure_rate_pct").desc_nulls_first())


def failure_rate_rollup(tx: DataFrame) -> DataFrame:
    """Failure rates for (app, bank), app, bank and overall in one pass.

    A ``GROUPING SETS`` aggregate expands each row once per level map-side, then
    aggregates all levels in a single shuffle.  ``grouping_id`` tells a level's
    NULL apart from a NULL value in the data."""
    agg = (tx.groupingSets([["upi_app", "bank"], ["upi_app"], ["bank"], []], "upi_app", "bank")
           .agg(F.count(F.lit(1)).alias("total"), count_where(is_status("status", "FAILED")).alias("failed"),
                F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, F.lit("app_bank")).when(F.col("_gid") == 1, F.lit("app"))
             .when(F.col("_gid") == 2, F.lit("bank")).otherwise(F.lit("all")))
    out = agg.withColumn("level", level).withColumn("failure_rate_pct", pct(F.col("failed"), F.col("total"), 2))
    return conform(out, "level string, upi_app string, bank string, total bigint, failed bigint, "
                        "failure_rate_pct double")


def top_failing_merchants(tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` payees with most failed payments (ties by payee).  The top-k runs as a
    per-partition take-ordered followed by one small merge, never a global sort."""
    agg = failure_rate(tx.where(F.col("receiver_upi").isNotNull()), ["receiver_upi"])
    top = agg.orderBy(F.col("failed").desc(), F.col("receiver_upi").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("failed").desc(), F.col("receiver_upi").asc())))
    return conform(ranked, "rank int, receiver_upi string, failed bigint, total bigint, failure_rate_pct double")


REPORT_DIMENSIONS = ["upi_app", "bank", "hour", "weekday", "amount_band", "city", "category"]


def failure_breakdowns(tx: DataFrame) -> DataFrame:
    """Every failure breakdown as one long table ``(report, dim_value, total, failed,
    failure_rate_pct)``.

    Each row is expanded once per report map-side (seven dimension values as an
    array of structs) and aggregated in a single shuffle, instead of seven scans."""
    dims = F.array(
        F.struct(F.lit("upi_app").alias("report"), F.col("upi_app").alias("dim_value")),
        F.struct(F.lit("bank").alias("report"), F.col("bank").alias("dim_value")),
        F.struct(F.lit("hour").alias("report"), F.hour("created_at").cast("string").alias("dim_value")),
        F.struct(F.lit("weekday").alias("report"),
                 weekday_number(F.col("created_at")).cast("string").alias("dim_value")),
        F.struct(F.lit("amount_band").alias("report"), amount_band(F.col("amount")).alias("dim_value")),
        F.struct(F.lit("city").alias("report"), F.col("city").alias("dim_value")),
        F.struct(F.lit("category").alias("report"), F.col("category").alias("dim_value")),
    )
    exploded = tx.select(F.explode(dims).alias("d"), is_status("status", "FAILED").alias("_failed")).select("d.*", "_failed")
    agg = exploded.groupBy("report", "dim_value").agg(
        F.count(F.lit(1)).alias("total"), count_where(F.col("_failed")).alias("failed"))
    rate = F.when(F.col("report") == F.lit("category"), pct(F.col("failed"), F.col("total"), 1)).otherwise(
        pct(F.col("failed"), F.col("total"), 2))
    return conform(agg.withColumn("failure_rate_pct", rate),
                   "report string, dim_value string, total bigint, failed bigint, failure_rate_pct double")


CAUSES = ["upi_app", "bank", "hour", "amount_band"]


def failure_causes(tx: DataFrame) -> DataFrame:
    """Does an app, bank, hour or amount band fail more often than its payments' other
    conditions explain?  A ``failure_ratio`` above 1 says so.

    Each row is expected to fail as often as all rows that share its other three causes, so an
    app that is merely used at bad hours is not blamed.  The log is first reduced to one row per
    combination of causes; all the rest works on these."""
    cells = tx.groupBy("upi_app", "bank", F.hour("created_at").cast("string").alias("hour"), amount_band(F.col("amount")).alias("amount_band")).agg(
        F.count(F.lit(1)).alias("total"), count_where(is_status("status", "FAILED")).alias("failed"))
    views = F.array(*[F.struct(F.lit(cause).alias("cause"), F.col(cause).alias("dim_value"),
                               F.array(*[c for c in CAUSES if c != cause]).alias("_others")) for cause in CAUSES])
    alike = Window.partitionBy("cause", "_others")
    expected = F.col("total") * F.sum("failed").over(alike) / F.sum("total").over(alike)
    agg = (cells.select(F.inline(views), "total", "failed").withColumn("_expected", expected)
           .groupBy("cause", "dim_value").agg(F.sum("total").alias("total"), F.sum("failed").alias("failed"),
                                              F.sum("_expected").alias("expected_failed")))
    ratio = F.when(F.col("expected_failed") > 0, F.col("failed") / F.col("expected_failed"))
    return conform(agg.withColumn("failure_ratio", ratio), "cause string, dim_value string, total bigint, failed bigint, "
                                                           "expected_failed double, failure_ratio double")
