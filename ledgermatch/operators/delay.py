"""Settlement delay: how long the processor took to settle a payment.

The delay of a matching (log row, settlement) pair is ``processed_at -
created_at`` in exact seconds (microseconds count), NULL when either time is
NULL.  Bands are taken on the unrounded delay: above 60 s is a high delay, above
30 s a moderate one; negative and NULL delays are normal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import (conform, delay_category, delay_micros, delay_seconds, pct, round_seconds,
                                   rounded_ratio, status_filter)
from ledgermatch.functions.columns import MICROS_PER_SECOND
from ledgermatch.operators.reconcile import TIES, match_inner
from ledgermatch.operators.sequence import with_rank


def with_delays(pairs: DataFrame) -> DataFrame:
    """Matching pairs with ``delay_micros`` and exact ``delay_sec`` (decimal(20,6))."""
    return (pairs.withColumn("delay_micros", delay_micros("created_at", "processed_at"))
            .withColumn("delay_sec", delay_seconds("created_at", "processed_at")))


def matched_delays(tx: DataFrame, pay: DataFrame) -> DataFrame:
    return with_delays(match_inner(tx, pay))


def processing_delays(tx: DataFrame, pay: DataFrame, moderate_s: float = 30, high_s: float = 60,
                      ordered: bool = True) -> DataFrame:
    """Delay (2 places) and band for every matching pair, slowest first."""
    out = delays_of(match_inner(tx, pay), moderate_s, high_s)
    return out.orderBy(F.col("processing_seconds").desc_nulls_first(), "created_at", *TIES) if ordered else out


def delays_of(pairs: DataFrame, moderate_s: float = 30, high_s: float = 60) -> DataFrame:
    """The rows of :func:`processing_delays` for pairs that are already matched."""
    rows = with_delays(pairs).select(
        "transaction_id", "user_id", "amount", "created_at", "processed_at",
        round_seconds("delay_sec", 2).alias("processing_seconds"),
        delay_category(F.col("delay_sec"), moderate_s, high_s).alias("delay_category"), "upi_app", "bank")
    return conform(rows, "transaction_id string, user_id string, amount decimal(12,2), created_at timestamp_ntz, "
                         "processed_at timestamp_ntz, processing_seconds decimal(20,2), delay_category string, "
                         "upi_app string, bank string")


def _mean_delay() -> Column:
    """Mean of the non-null delays in seconds, rounded once: ``avg`` of a decimal would round before."""
    return rounded_ratio(F.sum("delay_micros"), F.count("delay_micros") * F.lit(MICROS_PER_SECOND))


def processing_time_by(tx: DataFrame, pay: DataFrame, dim: str) -> DataFrame:
    """Mean non-null delay (2 places) and matching pairs (NULL delays included) per
    value of the log column ``dim``."""
    agg = matched_delays(tx, pay).groupBy(dim).agg(
        _mean_delay().alias("avg_processing_sec"),
        F.count(F.lit(1)).cast("bigint").alias("payment_count"))
    return conform(agg, f"{dim} string, avg_processing_sec double, payment_count bigint")


def processing_time_by_app(tx: DataFrame, pay: DataFrame) -> DataFrame:
    return processing_time_by(tx, pay, "upi_app").orderBy(F.col("avg_processing_sec").desc_nulls_first())


def processing_time_by_bank(tx: DataFrame, pay: DataFrame) -> DataFrame:
    return processing_time_by(tx, pay, "bank")


def processing_time_overall(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Mean and maximum non-null delay over all matching pairs."""
    return matched_delays(tx, pay).agg(
        _mean_delay().alias("avg_processing_sec"),
        F.round(F.max("delay_sec"), 2).cast("double").alias("max_processing_sec"))


def delay_category_distribution(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Pairs per (app, delay band) and the band's share of the app's pairs.  The
    per-app total is a window over the already aggregated (app, band) rows."""
    agg = (matched_delays(tx, pay)
           .groupBy("upi_app", delay_category(F.col("delay_sec")).alias("delay_category"))
           .agg(F.count(F.lit(1)).alias("pair_count")))
    app_total = F.sum("pair_count").over(Window.partitionBy("upi_app"))
    out = agg.withColumn("pct_of_app", pct(F.col("pair_count"), app_total, 2))
    return conform(out, "upi_app string, delay_category string, pair_count bigint, pct_of_app double")


# Percentiles as exact fractions: (label, numerator, denominator).
PERCENTILES = [("p50_sec", 1, 2), ("p90_sec", 9, 10), ("p99_sec", 99, 100)]


def delay_percentiles_by_app(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile delay per app.

    The value at rank ``ceil(q n)`` needs each row's rank within its app.  Ranking
    runs on range-partitioned cells (``sequence.with_rank``), so one dominant app
    is spread over many tasks rather than sorted by one."""
    delays = matched_delays(tx, pay).where(F.col("delay_micros").isNotNull()).select("upi_app", "delay_sec")
    ranked = with_rank(delays, ["upi_app"], [F.col("delay_sec").asc()])
    n = F.col("_group_size")
    picks = []
    for label, num, den in PERCENTILES:
        target = F.call_function("div", n * F.lit(num) + F.lit(den - 1), F.lit(den))
        picks.append(F.max(F.when(F.col("_rank") == target, F.col("delay_sec"))).cast("double").alias(label))
    agg = ranked.groupBy("upi_app").agg(F.max(n).alias("settled_pairs"), *picks)
    return conform(agg, "upi_app string, settled_pairs bigint, p50_sec double, p90_sec double, p99_sec double")


def approx_delay_percentiles_by_app(tx: DataFrame, pay: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile delay per app in one aggregation.

    ``percentile_approx`` keeps a mergeable quantile sketch per group, so it
    aggregates map-side; its result is an observed value whose rank is within
    ``n / accuracy`` of the exact one."""
    delays = matched_delays(tx, pay).where(F.col("delay_micros").isNotNull())
    agg = delays.groupBy("upi_app").agg(
        F.count(F.lit(1)).alias("settled_pairs"),
        F.percentile_approx(F.col("delay_micros"), [0.5, 0.9, 0.99], accuracy).alias("_q"))
    out = agg.select("upi_app", "settled_pairs",
                     *[(F.col("_q")[i].cast("double") / F.lit(1e6)).alias(lbl)
                       for i, (lbl, _, _) in enumerate(PERCENTILES)])
    return conform(out, "upi_app string, settled_pairs bigint, p50_sec double, p90_sec double, p99_sec double")


def settlement_clock_anomalies(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Matching pairs with no settlement time, or settled before initiation."""
    rows = match_inner(tx, pay)
    no_time = F.col("processed_at").isNull()
    early = F.col("created_at").isNotNull() & (F.col("processed_at") < F.col("created_at"))
    out = rows.where(no_time | early).select(
        "transaction_id", "payment_id", "created_at", "processed_at",
        F.when(no_time, F.lit(None)).otherwise(
            delay_seconds("processed_at", "created_at").cast("double")).alias("seconds_early"),
        F.when(no_time, F.lit("No Settlement Time")).otherwise(F.lit("Settled Before Initiation")).alias("anomaly"))
    return conform(out, "transaction_id string, payment_id string, created_at timestamp_ntz, "
                        "processed_at timestamp_ntz, seconds_early double, anomaly string")


def settlement_coverage_by_day(tx: DataFrame, pay: DataFrame, sla_s: int = 60) -> DataFrame:
    """Per initiation date: successful log rows, how many have any settlement, how
    many settled within ``sla_s`` seconds, and both shares.  Settlement facts are
    aggregated per (id, initiation time) first, so no log row fans out."""
    ok = tx.where(status_filter("status", "SUCCESS"))
    keys = ok.where(F.col("transaction_id").isNotNull()).select("transaction_id", "created_at").distinct()
    within = F.coalesce(delay_micros("created_at", "processed_at") <= F.lit(sla_s * 1_000_000), F.lit(False))
    facts = (match_inner(keys, pay.select("transaction_id", "processed_at"))
             .groupBy("transaction_id", "created_at").agg(F.max(within).alias("_fast"))
             .select(F.col("transaction_id").alias("_tid"), F.col("created_at").alias("_at"), "_fast"))
    cond = (F.col("transaction_id") == F.col("_tid")) & F.col("created_at").eqNullSafe(F.col("_at"))
    rows = ok.join(facts, cond, "left")
    agg = rows.groupBy(F.to_date("created_at").alias("txn_date")).agg(
        F.count(F.lit(1)).alias("successful"),
        F.count_if(F.col("_fast").isNotNull()).alias("settled"),
        F.count_if(F.coalesce(F.col("_fast"), F.lit(False))).alias("settled_within_sla"))
    out = (agg.withColumn("settled_pct", pct(F.col("settled"), F.col("successful"), 2))
           .withColumn("sla_pct", pct(F.col("settled_within_sla"), F.col("successful"), 2)))
    return conform(out, "txn_date date, successful bigint, settled bigint, settled_within_sla bigint, "
                        "settled_pct double, sla_pct double")
