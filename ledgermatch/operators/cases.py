"""Work lists and timelines of payments: disputes, how long issues lasted, and open payments.

* ``dispute_cases``: one reason per successful charge that is missing money, so sums of
  disputed money count nothing twice.
* ``issue_lifetimes``: from when to when a conflict or a mismatch stood in the settlements.
* ``peak_open_payments``: how many payments a bank had open at its busiest moment of a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.functions import conform, delay_micros, is_status
from ledgermatch.operators.duplicates import WINDOW_S, time_bucket
from ledgermatch.operators.reconcile import CONFLICT_SHORT, MISMATCH, MISSING, salted_key

SHORT_SETTLEMENT = "Short Settlement"
DOUBLE_CHARGE = "Double Charge"
BROKEN_CLOCK_DAY = "1970-01-01"


def dispute_cases(tx: DataFrame, pay: DataFrame, window_s: int = WINDOW_S) -> DataFrame:
    """Successful charges that were not settled, settled as failed, settled short, or taken
    twice, each under the first of these reasons that holds.

    Repeated log rows are one charge.  A charge is taken twice when it is fully paid and
    another fully paid one of the same payer and amount came less than ``window_s`` before it;
    of two at the same instant, the one with the larger id is the second."""
    charges = tx.where("status = 'SUCCESS' AND amount > 0").select("transaction_id", "user_id", "amount", "created_at").distinct()
    success = is_status("payment_status", "SUCCESS")
    settled = pay.where("transaction_id IS NOT NULL").groupBy(F.col("transaction_id").alias("_key")).agg(
        F.max(success).alias("_paid"), F.max(is_status("payment_status", "FAILED")).alias("_failed"),
        F.sum(F.when(success, F.col("processed_amount"))).alias("_sum"))
    paid = F.coalesce("_sum", F.lit(0).cast("decimal(22,2)"))
    reason = (F.when(F.col("_paid").isNull(), MISSING)
              .when(~F.col("_paid") & F.col("_failed"), CONFLICT_SHORT)
              .when(F.col("_paid") & (paid < F.col("amount")), SHORT_SETTLEMENT)
              .when(F.col("_paid") & F.col("user_id").isNotNull() & F.col("created_at").isNotNull(), DOUBLE_CHARGE))
    judged = (charges.withColumn("_key", salted_key()).join(settled, "_key", "left")
              .withColumns({"case_reason": reason, "_sum": paid}).where("case_reason IS NOT NULL"))
    # Fully paid charges stand in the bucket of their time and in the next, where one can be the
    # charge before the first.  The other cases are settled; their ids spread them.
    candidate = F.col("case_reason") == DOUBLE_CHARGE
    spread = (judged.withColumn("_later", F.explode(F.when(candidate, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
              .withColumn("_bucket", F.when(candidate, time_bucket(F.col("created_at"), window_s) + F.col("_later"))
                          .otherwise(F.xxhash64("_key", "created_at"))))
    before = F.lag("created_at").over(Window.partitionBy("user_id", "amount", "case_reason", "_bucket").orderBy("created_at", "transaction_id"))
    repeated = delay_micros("_before", "created_at") < F.lit(window_s * 1_000_000)
    cases = spread.withColumn("_before", before).where((F.col("_later") == 0) & (~candidate | repeated))
    disputed = F.col("amount") - F.when(F.col("case_reason") == SHORT_SETTLEMENT, F.col("_sum")).otherwise(0)
    return conform(cases.withColumn("disputed_inr", disputed),
                   "transaction_id string, user_id string, amount decimal(12,2), created_at timestamp_ntz, case_reason string, "
                   "disputed_inr decimal(23,2)")


def issue_lifetimes(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Unbroken stretches of settlement versions that show a status conflict or an amount
    mismatch with the log.  ``history`` is that of ``upsert.settlement_history``.

    A stretch opens with its first version (one from the settlement table: at its processing
    time) and is resolved when its last version ends; it is open while that has no end."""
    payments = tx.where("transaction_id IS NOT NULL").groupBy("transaction_id", "amount").agg(
        F.max(is_status("status", "SUCCESS")).alias("_success"))
    conflict = F.when(F.col("_success") & is_status("payment_status", "FAILED"), CONFLICT_SHORT)
    mismatch = F.when(F.col("amount") != F.col("processed_amount"), MISMATCH)
    shown = (payments.join(history, "transaction_id")
             .withColumn("issue_type", F.explode(F.array_compact(F.array(conflict, mismatch)))))
    issue = ["transaction_id", "amount", "payment_id", "issue_type"]
    in_time = Window.partitionBy(*issue).orderBy(F.col("valid_from").asc_nulls_first(), "version")
    opens = ~F.coalesce(F.lag("valid_to").over(in_time) == F.col("valid_from"), F.lit(False))
    stretches = (shown.withColumn("_opens", opens).withColumn("_stretch", F.sum(F.col("_opens").cast("int")).over(in_time))
                 .groupBy(*issue, "_stretch").agg(
                     F.max(F.when(F.col("_opens"), F.coalesce("valid_from", "processed_at"))).alias("opened_at"),
                     F.when(F.count("valid_to") == F.count(F.lit(1)), F.max("valid_to")).alias("resolved_at")))
    return conform(stretches, "transaction_id string, amount decimal(12,2), payment_id string, issue_type string, "
                              "opened_at timestamp_ntz, resolved_at timestamp_ntz")


def peak_open_payments(tx: DataFrame, pay: DataFrame) -> DataFrame:
    """Per bank and day: payments opened, the most that were open at the start of one of them,
    and the first moment with that many.

    A payment is open from its initiation up to its earliest settlement.  Those never settled,
    settled before they began or stamped by a broken clock are left out.  The count is a running
    sum of starts and ends.  It is taken hour by hour, from what each hour takes over from those
    before it, so that a bank with most of the payments is split over many tasks."""
    ends = pay.where("transaction_id IS NOT NULL AND processed_at IS NOT NULL").groupBy("transaction_id").agg(F.min("processed_at").alias("_end"))
    spans = (tx.where(F.col("created_at").isNotNull() & (F.to_date("created_at") != F.lit(BROKEN_CLOCK_DAY).cast("date")))
             .select("transaction_id", "bank", "created_at").distinct().join(ends, "transaction_id").where("_end > created_at"))
    events = F.array(F.struct(F.col("created_at").alias("at"), F.lit(1).alias("starts"), F.lit(1).alias("change")),
                     F.struct(F.col("_end").alias("at"), F.lit(0).alias("starts"), F.lit(-1).alias("change")))
    moments = (spans.select("bank", F.inline(events)).groupBy("bank", "at").agg(F.sum("starts").alias("starts"), F.sum("change").alias("change"))
               .withColumn("_hour", time_bucket(F.col("at"), 3600)))
    earlier = Window.partitionBy("bank").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    taken_over = (moments.groupBy("bank", "_hour").agg(F.sum("change").alias("change"))
                  .select("bank", "_hour", F.sum("change").over(earlier).alias("change"), F.lit(0).alias("starts")))
    # What an hour takes over has no time of its own and comes first.
    so_far = Window.partitionBy("bank", "_hour").orderBy(F.col("at").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = (moments.unionByName(taken_over, allowMissingColumns=True).withColumn("open", F.sum("change").over(so_far))
               .where("starts > 0").withColumn("txn_date", F.to_date("at")))
    epoch = F.lit(BROKEN_CLOCK_DAY).cast("timestamp_ntz")
    busiest = F.max(F.struct("open", (-delay_micros(epoch, F.col("at"))).alias("_early"), "at"))
    days = counted.groupBy("bank", "txn_date").agg(F.sum("starts").alias("opened"), busiest.alias("_peak"))
    return conform(days.withColumns({"peak_open": F.col("_peak.open"), "peak_at": F.col("_peak.at")}),
                   "bank string, txn_date date, opened bigint, peak_open bigint, peak_at timestamp_ntz")
