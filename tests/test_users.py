"""Quintile tiles, RFM edge cases and cohorts on small made-up logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgermatch.operators.users import cohort_retention, rfm_scores, tile

from helpers import txn_frame


def test_tile_equals_ntile_for_small_counts(spark):
    for n in range(1, 40):
        df = spark.range(1, n + 1).withColumnRenamed("id", "r")
        got = df.select(tile(F.col("r"), F.lit(n)).alias("t"),
                        F.ntile(5).over(Window.orderBy("r")).alias("nt")).collect()
        assert all(row["t"] == row["nt"] for row in got), n


def test_rfm_user_without_success_gets_top_monetary_tile(spark):
    t0 = dt.datetime(2025, 1, 1)
    rows = []
    for u in range(6):
        rows.append(dict(transaction_id=f"T{u}", user_id=f"U{u}", amount="100.00", status="SUCCESS",
                         created_at=t0 + dt.timedelta(days=u)))
    # U9 never succeeds: its spend is NULL, which sorts last, so it lands in tile 5.
    rows.append(dict(transaction_id="T9", user_id="U9", amount="50.00", status="FAILED", created_at=t0))
    scores = {r["user_id"]: r for r in rfm_scores(txn_frame(spark, rows), dt.datetime(2025, 7, 1)).collect()}
    assert scores["U9"]["monetary"] is None
    assert scores["U9"]["monetary_score"] == 5
    assert scores["U9"]["personal_fail_rate"] == 100.0
    assert sorted(r["recency_score"] for r in scores.values()) == [1, 1, 2, 2, 3, 4, 5]


def test_cohort_offsets_wrap_or_not(spark):
    rows = [dict(transaction_id=f"T{i}", user_id="U1", amount="10.00", status="SUCCESS", created_at=ts)
            for i, ts in enumerate([dt.datetime(2024, 1, 5), dt.datetime(2024, 2, 9), dt.datetime(2025, 2, 1)])]
    tx = txn_frame(spark, rows)
    wrapped = sorted(r["months_since_first"] for r in cohort_retention(tx, wrap_year=True).collect())
    true = sorted(r["months_since_first"] for r in cohort_retention(tx, wrap_year=False).collect())
    assert wrapped == [0, 1]
    assert true == [0, 1, 13]
