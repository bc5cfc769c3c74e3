"""Data quality audits and the clean transaction layer.

The raw log arrives dirty: any column can be NULL, rows repeat, statuses come
padded or lower-case.  Spark file sources enforce no constraints, so the declared
table constraints (keys, not-null, value domains, lengths, references) become
audit reports here instead of load-time rejections.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.functions import conform, count_where
from ledgermatch.schema import PAY_LENGTHS, TXN_COLUMNS, TXN_LENGTHS, VALID_STATUSES

TXN_SCHEMA_STR = (
    "transaction_id string, user_id string, sender_upi string, receiver_upi string, amount decimal(12,2), "
    "currency string, status string, upi_app string, bank string, category string, "
    "created_at timestamp_ntz, device_type string, city string")
PAY_SCHEMA_STR = ("payment_id string, transaction_id string, processed_amount decimal(12,2), "
                  "payment_status string, processed_at timestamp_ntz")


def is_clean():
    """A row is clean with an id, a positive amount and a raw status that is exactly
    one of the valid values (a padded or lower-case status is not repaired)."""
    return (F.col("transaction_id").isNotNull() & (F.col("amount") > 0)
            & F.col("status").isin(*VALID_STATUSES))


def raw_record_count(tx: DataFrame) -> DataFrame:
    return tx.agg(F.count(F.lit(1)).cast("bigint").alias("total_raw_records"))


def null_profile(tx: DataFrame) -> DataFrame:
    """NULL counts of the five key columns in one scan."""
    cols = ["transaction_id", "user_id", "amount", "status", "created_at"]
    return tx.agg(*[count_where(F.col(c).isNull()).alias(f"null_{c}") for c in cols])


def status_distribution(tx: DataFrame) -> DataFrame:
    """Rows per raw status text, NULL included, most frequent first."""
    return (tx.groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
            .orderBy(F.col("count").desc()))


def amount_profile(tx: DataFrame) -> DataFrame:
    """Non-positive amounts, and the range and mean (half-up, 2 places) of all
    non-null amounts."""
    agg = tx.agg(count_where(F.col("amount") <= 0).alias("invalid_amounts"),
                 F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
                 F.sum("amount").alias("_sum"), F.count("amount").alias("_n"))
    avg = F.when(F.col("_n") > 0, F.round(F.col("_sum") / F.col("_n"), 2))
    return conform(agg.withColumn("avg_amount", avg),
                   "invalid_amounts bigint, min_amount decimal(12,2), max_amount decimal(12,2), "
                   "avg_amount decimal(16,2)")


def duplicate_ids(tx: DataFrame) -> DataFrame:
    """Ids on two or more rows (NULL ids form one group), most repeated first."""
    return (tx.groupBy("transaction_id").agg(F.count(F.lit(1)).cast("bigint").alias("dup_count"))
            .where(F.col("dup_count") > 1).orderBy(F.col("dup_count").desc()))


def clean_transactions(tx: DataFrame) -> DataFrame:
    """The clean layer: clean rows only, status trimmed and upper-cased (a no-op for
    the rows kept), repeats kept."""
    return conform(tx.where(is_clean()).withColumn("status", F.upper(F.trim(F.col("status")))), TXN_SCHEMA_STR)


def clean_transactions_normalized(tx: DataFrame) -> DataFrame:
    """Clean layer that repairs the status text first, so ``' success '`` is kept as
    ``SUCCESS`` while ``REVERSED`` and NULL are still dropped."""
    repaired = tx.withColumn("status", F.upper(F.trim(F.col("status"))))
    return conform(repaired.where(is_clean()), TXN_SCHEMA_STR)


def clean_status_distribution(tx: DataFrame) -> DataFrame:
    return clean_transactions(tx).groupBy("status").agg(F.count(F.lit(1)).cast("bigint").alias("count"))


def quality_summary(tx: DataFrame) -> DataFrame:
    """One-row scorecard: raw, clean and excluded rows, non-positive amounts and
    NULL statuses, from a single scan."""
    agg = tx.agg(F.count(F.lit(1)).alias("total_raw"), count_where(is_clean()).alias("total_clean"),
                 count_where(F.col("amount") <= 0).alias("zero_neg_amounts"),
                 count_where(F.col("status").isNull()).alias("null_statuses"))
    out = agg.withColumn("records_excluded", F.col("total_raw") - F.col("total_clean"))
    return conform(out, "total_raw bigint, total_clean bigint, records_excluded bigint, "
                        "zero_neg_amounts bigint, null_statuses bigint")


def dedupe_transaction_log(tx: DataFrame) -> DataFrame:
    """One row per non-null transaction id.  A row whose status is exactly SUCCESS or
    FAILED (a final status) beats the others; among equals the largest row in
    column order is kept, so the choice is deterministic.  ``max`` of a struct
    aggregates map-side, so heavily repeated ids are collapsed before the shuffle."""
    final = F.col("status").isin("SUCCESS", "FAILED")
    others = [c for c in TXN_COLUMNS if c != "transaction_id"]
    best = (tx.where(F.col("transaction_id").isNotNull())
            .groupBy("transaction_id")
            .agg(F.max(F.struct(F.coalesce(final, F.lit(False)).alias("_final"),
                                *[F.col(c).alias(c) for c in others])).alias("_best")))
    return conform(best.select("transaction_id", *[F.col("_best")[c].alias(c) for c in others]), TXN_SCHEMA_STR)


def orphan_payments(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Settlements whose non-null id names no log row."""
    ids = tx.where(F.col("transaction_id").isNotNull()).select("transaction_id")
    return conform(pay.where(F.col("transaction_id").isNotNull()).join(ids, "transaction_id", "left_anti"),
                   PAY_SCHEMA_STR)


def table_row_counts(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Row counts of both ledger tables, labelled ``transactions`` and ``payments``."""
    t = tx.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit("transactions").alias("tbl"),
                                                                            "row_count")
    p = pay.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit("payments").alias("tbl"),
                                                                             "row_count")
    return t.unionByName(p)


def _too_long(lengths: dict[str, int]):
    cond = F.lit(False)
    for c, n in lengths.items():
        cond = cond | F.coalesce(F.char_length(F.col(c)) > F.lit(n), F.lit(False))
    return cond


def constraint_violations(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Rows breaking each declared constraint, one row per rule.  NULL passes the
    domain and length rules.

    Each table is read once.  Its rows become ids with marks for the rules that they break;
    the marks are added up per id before and after one shuffle, where repeated
    ids and settlements without a log row show in the counts."""
    def breaks(kind: str, status: str, lengths: dict[str, int], *needed: str) -> dict[str, Column]:
        missing = reduce(Column.__or__, [F.col(c).isNull() for c in needed], F.lit(False))
        return {f"{kind}_not_null": missing, f"{kind}_length": _too_long(lengths),
                f"{kind}_status_domain": F.col(status).isNotNull() & ~F.col(status).isin(*VALID_STATUSES)}

    def marked(rules: dict[str, Column]) -> list[Column]:
        return [F.coalesce(rule, F.lit(False)).cast("bigint").alias(name) for name, rule in rules.items()]

    log_rules = breaks("txn", "status", TXN_LENGTHS, "user_id", "amount", "created_at")
    pay_rules = breaks("pay", "payment_status", PAY_LENGTHS)
    log = tx.select(F.lit("txn").alias("kind"), F.col("transaction_id").alias("id"), F.lit(1).alias("keys"), *marked(log_rules))
    ids = F.explode(F.array(F.struct(F.lit("pay").alias("kind"), F.col("payment_id").alias("id"), F.lit(1).alias("keys")),
                            F.struct(F.lit("txn").alias("kind"), F.col("transaction_id").alias("id"), F.lit(0).alias("keys"))))
    settled = (pay.select(ids.alias("of"), *marked(pay_rules))
               .select("of.*", *[(F.col(name) * F.expr("of.keys")).alias(name) for name in pay_rules], (1 - F.expr("of.keys")).alias("references")))
    counts = [*log_rules, *pay_rules, "keys", "references"]
    per_id = log.unionByName(settled, allowMissingColumns=True).groupBy("kind", "id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    known, keys = F.col("id").isNotNull(), F.col("keys")
    rules = {f"{kind}_pk_{name}": F.when((F.col("kind") == kind) & test, keys)
             for kind in ("txn", "pay") for name, test in (("null", ~known), ("repeat", known & (keys > 1)))}
    rules |= {name: F.col(name) for name in [*log_rules, *pay_rules] if name != "pay_not_null"}
    rules["pay_fk"] = F.when((F.col("kind") == "txn") & known & (keys == 0), F.col("references"))
    totals = per_id.agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("bigint").alias(name) for name, value in rules.items()])
    return conform(totals.unpivot([], totals.columns, "rule", "violations"), "rule string, violations bigint")


def orphan_payments_by_day(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Orphan settlements (naming an id the log lacks) per settlement date, with
    their settled money, to chase processor records of unknown transactions."""
    agg = orphan_payments(tx, pay).groupBy(F.to_date("processed_at").alias("processed_date")).agg(
        F.count(F.lit(1)).alias("orphan_count"), F.sum("processed_amount").alias("orphan_amount_inr"))
    return conform(agg, "processed_date date, orphan_count bigint, orphan_amount_inr decimal(22,2)")
