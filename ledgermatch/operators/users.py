"""Per-user analytics: recency-frequency-monetary scores, cohorts and risk profiles."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform, count_where, is_status, ntz_literal, pct, status_filter, sum_where
from ledgermatch.operators.duplicates import COPIES, sequenced
from ledgermatch.operators.reconcile import issues_by
from ledgermatch.operators.sequence import with_rank
from ledgermatch.session import materialize

TILES = 5


def user_metrics(tx: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Frequency (all rows), monetary (successful money), last activity and failures
    per payer; the NULL payer is one group."""
    as_of_col = ntz_literal(as_of)
    agg = tx.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("frequency"), sum_where(is_status("status", "SUCCESS"), "amount").alias("monetary"),
        F.max("created_at").alias("last_txn_date"), count_where(is_status("status", "FAILED")).alias("failed_txns"))
    return (agg.withColumn("recency_days", F.timestamp_diff("DAY", F.col("last_txn_date"), as_of_col))
            .withColumn("personal_fail_rate", pct(F.col("failed_txns"), F.col("frequency"), 2)))


def tile(rank: Column, n: Column, tiles: int = TILES) -> Column:
    """``ntile(tiles)`` from a 1-based rank among ``n`` rows: the first ``n mod tiles``
    tiles hold one row more than the rest."""
    i = rank - F.lit(1)
    q = F.call_function("div", n, F.lit(tiles))
    r = F.pmod(n, F.lit(tiles))
    big = r * (q + F.lit(1))
    return (F.when(i < big, F.call_function("div", i, q + F.lit(1)) + F.lit(1))
            .otherwise(r + F.call_function("div", i - big, F.greatest(q, F.lit(1))) + F.lit(1))).cast("int")


SCORES = {"recency_days": "recency_score", "frequency": "frequency_score", "monetary": "monetary_score"}
METRIC_TYPE = "decimal(22,2)"


def _place(value: Column, user: Column) -> Column:
    """Sorts like the value, then the user, NULLs last."""
    return F.struct(value.isNull().alias("a"), value.cast(METRIC_TYPE).alias("b"), user.isNull().alias("c"), user.cast("string").alias("d"))


def tile_starts(users: DataFrame, metrics: Sequence[str], tiles: int = TILES) -> dict[str, list[Row]]:
    """The first user of every tile but the lowest, for each metric: rows with ``value`` and ``user_id``, in order.

    All metrics are ranked together, as narrow rows of a metric's name, value and user."""
    narrow = users.select("user_id", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast(METRIC_TYPE).alias("value")) for m in metrics])).alias("m")).select("m.*", "user_id")
    ranked = with_rank(narrow, ["metric"], [F.col("value").asc_nulls_last(), F.col("user_id").asc_nulls_last()], "rank", "size")
    own = tile(F.col("rank"), F.col("size"), tiles)
    first = ranked.where((F.col("rank") > 1) & (own > tile(F.col("rank") - 1, F.col("size"), tiles)))
    rows = first.select("metric", "value", "user_id", "rank").collect()  # at most tiles - 1 for each metric
    return {m: sorted((r for r in rows if r.metric == m), key=lambda r: r["rank"]) for m in metrics}


def rfm_scores(tx: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Recency, frequency and monetary quintiles and the resulting segment per user.

    Quintiles are exact ``ntile(5)`` tiles by ascending metric (NULLs last, ties by
    user id).  The users at which a tile starts are found first; a user's score is the number of
    them that it does not come before, so whole user rows are never sorted.  Recency score 1 is the
    most recent, so R = 6 - recency_score."""
    users = materialize(user_metrics(tx, as_of))
    starts = tile_starts(users, list(SCORES))
    for metric, score in SCORES.items():
        here = _place(F.col(metric), F.col("user_id"))
        passed = [(here >= _place(F.lit(r["value"]).cast(METRIC_TYPE), F.lit(r["user_id"]).cast("string"))).cast("int") for r in starts[metric]]
        users = users.withColumn(score, reduce(Column.__add__, passed, F.lit(1)))
    r = F.lit(TILES + 1) - F.col("recency_score")
    f, m = F.col("frequency_score"), F.col("monetary_score")
    segment = (F.when((r >= 4) & (f >= 4) & (m >= 4), F.lit("Champion"))
               .when((r >= 3) & (f >= 3), F.lit("Loyal User"))
               .when(r >= 3, F.lit("New User"))
               .otherwise(F.lit("At Risk")))
    out = users.withColumn("rfm_total", r + f + m).withColumn("user_segment", segment)
    return conform(out, "user_id string, frequency bigint, monetary decimal(22,2), last_txn_date timestamp_ntz, "
                        "recency_days bigint, failed_txns bigint, personal_fail_rate double, recency_score int, "
                        "frequency_score int, monetary_score int, rfm_total int, user_segment string")


def rfm_segments(tx: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Users and mean behaviour per segment, highest mean spend first."""

    def mean(value: Column, places: int) -> Column:
        # ``avg`` of a decimal rounds to few places itself, and would round twice.
        return F.round(F.try_divide(F.sum(value).cast("decimal(24,2)"), F.count(value).cast("decimal(14,0)")), places)

    agg = rfm_scores(tx, as_of).groupBy("user_segment").agg(
        F.count(F.lit(1)).alias("user_count"),
        mean(F.col("frequency").cast("decimal(20,0)"), 1).cast("double").alias("avg_transactions"),
        mean(F.col("monetary"), 2).alias("avg_spend_inr"),
        mean(F.col("personal_fail_rate").cast("decimal(5,2)"), 2).cast("double")
        .alias("avg_failure_rate_pct"))
    return conform(agg, "user_segment string, user_count bigint, avg_transactions double, "
                        "avg_spend_inr decimal(16,2), avg_failure_rate_pct double").orderBy(
        F.col("avg_spend_inr").desc_nulls_first())


def approx_rfm_quintile_cutoffs(tx: DataFrame, as_of: dt.datetime, accuracy: int = 10000) -> DataFrame:
    """Approximate quintile cut points of frequency, spend and recency from quantile
    sketches, so users can be scored without any sort."""
    users = user_metrics(tx, as_of)
    qs = [0.2, 0.4, 0.6, 0.8]
    agg = users.agg(*[F.percentile_approx(F.col(m).cast("double"), qs, accuracy).alias(m)
                      for m in ["frequency", "monetary", "recency_days"]])
    rows = agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.lit(q).alias("quantile"), F.col(m)[i].alias("cutoff"))
        for m in ["frequency", "monetary", "recency_days"] for i, q in enumerate(qs)])).alias("r")).select("r.*")
    return conform(rows, "metric string, quantile double, cutoff double")


def _user_months(tx: DataFrame) -> DataFrame:
    """Distinct (payer, activity month) with each payer's first month.  Distinct
    first: a hot payer shrinks to one row per month before any window."""
    months = (tx.where(F.col("user_id").isNotNull())
              .select("user_id", F.trunc(F.to_date("created_at"), "month").alias("activity_month")).distinct())
    return months.withColumn("cohort", F.min("activity_month").over(Window.partitionBy("user_id")))


def cohort_retention(tx: DataFrame, wrap_year: bool = True, approximate: bool = False) -> DataFrame:
    """Distinct active payers by cohort month (first activity) and months since.

    With ``wrap_year`` the offset is the month field of the interval, so month 13
    merges with month 1; otherwise the true offset."""
    rows = _user_months(tx)
    months = ((F.year("activity_month") - F.year("cohort")) * 12
              + (F.month("activity_month") - F.month("cohort")))
    offset = F.pmod(months, F.lit(12)) if wrap_year else months
    keyed = rows.select(F.col("cohort").cast("timestamp_ntz").alias("cohort_month"),
                        offset.cast("int").alias("months_since_first"), "user_id")
    users = F.approx_count_distinct("user_id", 0.01) if approximate else F.count_distinct("user_id")
    agg = keyed.groupBy("cohort_month", "months_since_first").agg(users.alias("active_users"))
    out = conform(agg, "cohort_month timestamp_ntz, months_since_first int, active_users bigint")
    return out.orderBy(F.col("cohort_month").asc_nulls_last(), F.col("months_since_first").asc_nulls_last())


def _profile(parts: list[DataFrame], key: str, counts: list[str], sums: list[str]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.groupBy(key).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts],
                                *[F.sum(c).alias(c) for c in sums])


def user_anomaly_profile(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Per payer: rows, failures and the count of every anomaly type.

    Each report is pre-aggregated per payer, then one union-aggregate combines them,
    so no report is joined row by row."""
    base = tx.groupBy("user_id").agg(F.count(F.lit(1)).alias("transactions"),
                                     count_where(is_status("status", "FAILED")).alias("failed"))
    issues = issues_by(tx, pay, "user_id").drop("missing_payments_inr", "amount_mismatches_inr", "status_conflicts_inr")
    seq = sequenced(tx)
    flagged = (F.when(F.col("_first_flagged"), F.lit(1)).otherwise(F.lit(0))
               + F.when(F.col("created_at").isNotNull(), F.col(COPIES) - 1).otherwise(F.lit(0)))
    dups = seq.groupBy("user_id").agg(F.sum(flagged).alias("suspected_duplicates"))
    counts = ["transactions", "failed", "missing_payments", "amount_mismatches", "status_conflicts",
              "suspected_duplicates"]
    out = _profile([base, issues, dups], "user_id", counts, [])
    return conform(out, "user_id string, transactions bigint, failed bigint, missing_payments bigint, "
                        "amount_mismatches bigint, status_conflicts bigint, suspected_duplicates bigint")


def merchant_exposure(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Per payee: volume, and the money of missing and mismatched settlements."""
    base = tx.groupBy("receiver_upi").agg(F.count(F.lit(1)).alias("transactions"),
                                          sum_where(is_status("status", "SUCCESS"), "amount").alias("successful_volume_inr"))
    issues = issues_by(tx, pay, "receiver_upi").select(
        "receiver_upi", F.col("missing_payments").alias("missing_count"), F.col("missing_payments_inr").alias("missing_amount_inr"),
        F.col("amount_mismatches").alias("mismatch_count"), F.col("amount_mismatches_inr").alias("abs_variance_inr"))
    out = _profile([base, issues], "receiver_upi", ["transactions", "missing_count", "mismatch_count"],
                   ["successful_volume_inr", "missing_amount_inr", "abs_variance_inr"])
    return conform(out, "receiver_upi string, transactions bigint, successful_volume_inr decimal(22,2), "
                        "missing_count bigint, missing_amount_inr decimal(22,2), mismatch_count bigint, "
                        "abs_variance_inr decimal(23,2)")
