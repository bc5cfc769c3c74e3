"""Duplicate-charge detection.

Two definitions are kept, as both are in use:

* **Pairs**: every two log rows of the same payer and amount less than 300 s
  apart (a burst of n rows gives n(n-1)/2 pairs).
* **Suspected duplicates**: rows less than 300 s after the *previous* row of the
  same payer and amount (a burst of n rows gives n-1 flags).

Both ignore status and payee.  The pairs are a band self-join: rows are keyed by
(payer, amount, 300-second bucket) and one side is replicated to the neighbouring
buckets, so each qualifying pair meets exactly once and a payer's long history is
never joined against itself.  The suspected flags need the previous row of a
(payer, amount) group, but only if it is recent, so a window over one 300-second
bucket at a time finds it and a busy payer is split over many tasks; exact repeated
rows are counted first and expanded afterwards, so a group of copies never travels
as many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform, delay_micros, is_status
from ledgermatch.operators.quality import TXN_SCHEMA_STR
from ledgermatch.schema import TXN_COLUMNS

WINDOW_S = 300
FLAG = "Suspected Duplicate"
GROUP = ["user_id", "amount"]
ORDER_HEAD = ["created_at", "transaction_id", "status"]
COPIES = "_copies"
# All that the order of a group and the reports on its flagged rows depend on.
CHARGE_COLUMNS = ["transaction_id", *GROUP, "status", "created_at"]


def time_bucket(ts: Column, width_s: int) -> Column:
    micros = delay_micros(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)
    width = F.lit(width_s * 1_000_000)
    return F.call_function("div", micros - F.pmod(micros, width), width)


def duplicate_pairs(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Every pair (a, b) with equal payer and amount, ``a.id < b.id`` and
    ``|b.created_at - a.created_at| < window_s``; ``minutes_apart`` may be negative."""
    rows = (tx.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()
                     & F.col("transaction_id").isNotNull() & F.col("created_at").isNotNull())
            .select("transaction_id", "user_id", "amount", "created_at",
                    time_bucket(F.col("created_at"), window_s).alias("_bucket")))
    a = rows.select(F.col("transaction_id").alias("original_txn"), "user_id", "amount",
                    F.col("created_at").alias("original_time"), "_bucket")
    b = rows.select(F.col("transaction_id").alias("duplicate_txn"), "user_id", "amount",
                    F.col("created_at").alias("duplicate_time"),
                    F.explode(F.array(F.col("_bucket") - 1, F.col("_bucket"), F.col("_bucket") + 1)).alias("_bucket"))
    gap = delay_micros(F.col("original_time"), F.col("duplicate_time"))
    pairs = (a.join(b, ["user_id", "amount", "_bucket"], "inner")
             .where((F.col("original_txn") < F.col("duplicate_txn")) & (F.abs(gap) < F.lit(window_s * 1_000_000))))
    minutes = F.round(gap.cast("decimal(20,0)") / F.lit(60_000_000), 2)
    return conform(pairs.select("original_txn", "duplicate_txn", "user_id", "amount", "original_time",
                                "duplicate_time", minutes.alias("minutes_apart")),
                   "original_txn string, duplicate_txn string, user_id string, amount decimal(12,2), "
                   "original_time timestamp_ntz, duplicate_time timestamp_ntz, minutes_apart decimal(10,2)")


def with_recent_previous(rows: DataFrame, carry: list[str], window_s: int) -> DataFrame:
    """Add ``prev_ + c`` for each ``c`` in ``carry`` (``created_at`` among them): the value on the previous row
    of the same payer and amount, for every row whose previous row is less than ``window_s`` older.
    Other rows have NULL or an older row's values.

    A row stands in the bucket of its time and once more, with the ordering columns only,
    in the next bucket, where it can be the row before the first.  Rows without a time have
    no recent row before them; their own hash spreads them."""
    head = [c for c in ORDER_HEAD if c in rows.columns]
    tail = [c for c in rows.columns if c not in GROUP + head]
    copies = F.when(F.col("created_at").isNull(), F.array(F.lit(0))).otherwise(F.array(F.lit(0), F.lit(1)))
    spread = (rows.withColumn("_bucket", F.coalesce(time_bucket(F.col("created_at"), window_s), F.xxhash64(*rows.columns)))
              .withColumn("_later", F.explode(copies))
              .select(*GROUP, *head, *[F.when(F.col("_later") == 0, F.col(c)).alias(c) for c in tail], "_later",
                      F.when(F.col("_later") == 0, F.col("_bucket")).otherwise(F.col("_bucket") + 1).alias("_bucket")))
    order = Window.partitionBy(*GROUP, "_bucket").orderBy(*[F.col(c).asc_nulls_last() for c in head + tail])
    return (spread.withColumns({"prev_" + c: F.lag(c).over(order) for c in carry})
            .where("_later = 0").drop("_later", "_bucket"))


def sequenced(tx: DataFrame, window_s: int = WINDOW_S, columns: list[str] = TXN_COLUMNS) -> DataFrame:
    """Distinct log rows, as told apart by ``columns``, in (payer, amount) groups with their copy count and the
    time, id and status of the previous distinct row, if that is recent.

    Order within a group: created_at, transaction_id, status (NULLs last), then the
    remaining columns, so the order is total and every result is reproducible.
    ``_first_flagged`` says whether the first copy of the row is a suspected
    duplicate; later copies follow an identical row 0 s earlier, so they are flagged
    whenever ``created_at`` is known.
    """
    distinct_rows = tx.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))
    seq = with_recent_previous(distinct_rows, ["created_at", "transaction_id", "status"], window_s)
    gap = delay_micros(F.col("prev_created_at"), F.col("created_at"))
    return (seq.withColumn("_gap", gap)
            .withColumn("_first_flagged", F.coalesce(gap < F.lit(window_s * 1_000_000), F.lit(False))))


def _seconds(micros: Column) -> Column:
    """Non-negative microseconds rounded half-up to whole seconds."""
    return F.call_function("div", micros + F.lit(500_000), F.lit(1_000_000))


def _repeat(n: Column) -> Column:
    return F.explode(F.array_repeat(F.lit(1), n.cast("int")))


def flagged_rows(seq: DataFrame) -> DataFrame:
    """One row per flagged log row with ``prev_created_at``, ``prev_transaction_id``,
    ``prev_status`` and the gap ``_gap`` (microseconds) to its previous row."""
    first = seq.where(F.col("_first_flagged"))
    copies = (seq.where(F.col("created_at").isNotNull() & (F.col(COPIES) > 1))
              .withColumn("prev_created_at", F.col("created_at"))
              .withColumn("prev_transaction_id", F.col("transaction_id"))
              .withColumn("prev_status", F.col("status"))
              .withColumn("_gap", F.lit(0).cast("bigint"))
              .withColumn("_n", _repeat(F.col(COPIES) - 1)).drop("_n"))
    return first.unionByName(copies)


def suspected_duplicates(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Rows logged less than ``window_s`` after the previous row of the same payer
    and amount."""
    rows = flagged_rows(sequenced(tx, window_s, CHARGE_COLUMNS)).select(
        "transaction_id", "user_id", "amount", "status", "created_at",
        F.col("prev_created_at").alias("prev_txn_time"), _seconds(F.col("_gap")).alias("seconds_apart"),
        F.lit(FLAG).alias("flag"))
    return conform(rows, "transaction_id string, user_id string, amount decimal(12,2), status string, "
                         "created_at timestamp_ntz, prev_txn_time timestamp_ntz, seconds_apart bigint, flag string")


def suspected_duplicate_count(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Number of suspected duplicate rows.  Of the rows of one instant all but the first
    follow another at once, so a count per instant is enough."""
    instants = tx.where(F.col("created_at").isNotNull()).groupBy(*GROUP, "created_at").agg(F.count(F.lit(1)).alias(COPIES))
    recent = delay_micros("prev_created_at", "created_at") < F.lit(window_s * 1_000_000)
    flagged = F.col(COPIES) - F.when(recent, F.lit(0)).otherwise(F.lit(1))
    return with_recent_previous(instants, ["created_at"], window_s).agg(
        F.coalesce(F.sum(flagged), F.lit(0)).cast("bigint").alias("suspected_duplicates"))


def double_charges(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Suspected duplicates where the flagged row and the row before it both
    succeeded: money likely taken twice."""
    rows = flagged_rows(sequenced(tx, window_s, CHARGE_COLUMNS)).where(
        is_status("status", "SUCCESS") & is_status("prev_status", "SUCCESS"))
    return conform(rows.select("transaction_id", "prev_transaction_id", "user_id", "amount", "created_at",
                               _seconds(F.col("_gap")).alias("seconds_apart")),
                   "transaction_id string, prev_transaction_id string, user_id string, amount decimal(12,2), "
                   "created_at timestamp_ntz, seconds_apart bigint")


def duplicate_exposure_by_app(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Flagged rows, their money and their successful count per payer app."""
    seq = sequenced(tx, window_s)
    flagged = (F.when(F.col("_first_flagged"), F.lit(1)).otherwise(F.lit(0))
               + F.when(F.col("created_at").isNotNull(), F.col(COPIES) - 1).otherwise(F.lit(0)))
    rows = seq.withColumn("_flagged", flagged).where(F.col("_flagged") > 0)
    agg = rows.groupBy("upi_app").agg(
        F.sum("_flagged").alias("flagged"),
        F.sum(F.col("amount") * F.col("_flagged")).alias("flagged_amount_inr"),
        F.sum(F.when(is_status("status", "SUCCESS"), F.col("_flagged")).otherwise(F.lit(0))).alias("flagged_success"))
    return conform(agg, "upi_app string, flagged bigint, flagged_amount_inr decimal(22,2), flagged_success bigint")


def idempotency_filter(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Every log row that is not a suspected duplicate, unchanged: each charge is
    accepted once, as an idempotency key would.  Rows with no time are never
    flagged, so all their copies stay."""
    seq = sequenced(tx, window_s)
    keep = (F.when(F.col("created_at").isNull(), F.col(COPIES))
            .when(~F.col("_first_flagged"), F.lit(1)).otherwise(F.lit(0)))
    rows = seq.withColumn("_keep", keep).where(F.col("_keep") > 0).withColumn("_n", _repeat(F.col("_keep")))
    return conform(rows, TXN_SCHEMA_STR)


def link_edges(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Links between ids of consecutive rows of a (payer, amount) group under
    ``window_s`` apart.

    Rows sorted by time form runs of neighbours under the window; every pair of a
    run's distinct ids is linked through the run, and no pair links two runs, so
    these consecutive links connect exactly the ids that duplicate pairs connect,
    with linear rather than quadratic output."""
    rows = (tx.where(F.col("user_id").isNotNull() & F.col("amount").isNotNull()
                     & F.col("transaction_id").isNotNull() & F.col("created_at").isNotNull())
            .select(*GROUP, "created_at", "transaction_id").distinct())
    seq = with_recent_previous(rows, ["created_at", "transaction_id"], window_s)
    gap = delay_micros(F.col("prev_created_at"), F.col("created_at"))
    return (seq.where((gap < F.lit(window_s * 1_000_000)) & (F.col("prev_transaction_id") != F.col("transaction_id")))
            .select(F.col("prev_transaction_id").alias("src"), F.col("transaction_id").alias("dst"), *GROUP))


def retry_burst_groups(tx: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Retry bursts as incidents: connected sets of ids linked by duplicate pairs,
    with the smallest id as the burst id."""
    from ledgermatch.operators.graph import connected_components

    edges = link_edges(tx, window_s)
    comp = connected_components(edges.select("src", "dst"))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("burst_size"))
    shared = (edges.join(comp.withColumnRenamed("node", "src"), "src")
              .groupBy("component").agg(F.min("user_id").alias("user_id"), F.min("amount").alias("amount")))
    out = (comp.join(sizes, "component").join(shared, "component")
           .where(F.col("burst_size") >= 2)
           .select(F.col("node").alias("transaction_id"), F.col("component").alias("burst_id"),
                   "burst_size", "user_id", "amount"))
    return conform(out, "transaction_id string, burst_id string, burst_size bigint, user_id string, "
                        "amount decimal(12,2)")
