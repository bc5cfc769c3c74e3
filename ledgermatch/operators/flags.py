"""All anomaly flags of every log row, for operations review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import conform, delay_micros, is_status
from ledgermatch.operators.duplicates import COPIES, sequenced
from ledgermatch.operators.reconcile import salted_key

HIGH_DELAY_MICROS = 60 * 1_000_000

FLAGS_SCHEMA = ("transaction_id string, user_id string, amount decimal(12,2), status string, "
                "created_at timestamp_ntz, has_payment boolean, missing_payment boolean, amount_mismatch boolean, "
                "status_conflict boolean, high_delay boolean, suspected_duplicate boolean, anomaly_count int")


def settlement_facts(pay: DataFrame) -> DataFrame:
    """One row per settled id: how many settlements, the range of known amounts, the
    latest settlement time and whether any failed.  Aggregated map-side, so the log
    joins at most one row per id and never fans out."""
    return (pay.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("processed_amount").alias("_min_amt"),
        F.max("processed_amount").alias("_max_amt"), F.max("processed_at").alias("_last_at"),
        F.max(is_status("payment_status", "FAILED")).alias("_any_failed")))


def daily_anomaly_flags(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """One row per log row (repeats repeated) with every anomaly flag and their count."""
    seq = sequenced(tx)
    facts = settlement_facts(pay)
    rows = (seq.withColumn("_key", salted_key())
            .join(facts.withColumnRenamed("transaction_id", "_key"), "_key", "left").drop("_key"))
    has = F.coalesce(F.col("_n") > 0, F.lit(False))
    amount = F.col("amount")
    flags = {
        "has_payment": has,
        "missing_payment": ~has & is_status("status", "SUCCESS"),
        "amount_mismatch": F.coalesce((F.col("_min_amt") != amount) | (F.col("_max_amt") != amount), F.lit(False)),
        "status_conflict": is_status("status", "SUCCESS") & F.coalesce(F.col("_any_failed"), F.lit(False)),
        "high_delay": F.coalesce(delay_micros("created_at", "_last_at") > F.lit(HIGH_DELAY_MICROS), F.lit(False)),
    }
    rows = rows.select("transaction_id", "user_id", "amount", "status", "created_at", COPIES, "_first_flagged",
                       *[v.alias(k) for k, v in flags.items()])
    first = rows.withColumn("suspected_duplicate", F.col("_first_flagged"))
    copies = (rows.where(F.col(COPIES) > 1)
              .withColumn("suspected_duplicate", F.col("created_at").isNotNull())
              .withColumn("_r", F.explode(F.array_repeat(F.lit(1), (F.col(COPIES) - 1).cast("int")))).drop("_r"))
    out = first.unionByName(copies)
    count = sum((F.col(c).cast("int") for c in ["missing_payment", "amount_mismatch", "status_conflict",
                                                "high_delay", "suspected_duplicate"]), F.lit(0))
    return conform(out.withColumn("anomaly_count", count), FLAGS_SCHEMA)
