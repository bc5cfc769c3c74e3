"""Approximate reports stay inside their error allowance, the review sample is
stratified and uniform, and the failure-risk model ranks and calibrates."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from ledgermatch import queries as q
from ledgermatch.operators import sampling
from ledgermatch.sources.tables import read_transactions

from conftest import data_dir
from helpers import pay_frame, txn_frame


def _close(est, exact):
    return abs(est - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_daily_active_users(spark):
    root = data_dir("sf0.01")
    tx = read_transactions(spark, root).where(F.col("created_at").isNotNull())
    exact = {r[0]: r[1] for r in tx.groupBy(F.to_date("created_at")).agg(F.count_distinct("user_id")).collect()}
    est = {r["txn_date"]: r["active_users"] for r in q.approx_daily_active_users(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[d], exact[d]) for d in exact)


def test_cohorts(spark):
    root = data_dir("sf0.01")
    key = ["cohort_month", "months_since_first"]
    exact = {tuple(r[k] for k in key): r["active_users"] for r in q.cohort_retention_true_offset(spark, root).collect()}
    est = {tuple(r[k] for k in key): r["active_users"] for r in q.approx_cohort_retention(spark, root).collect()}
    assert set(est) == set(exact)
    assert all(_close(est[k], exact[k]) for k in exact)


def _rank_ok(value, ordered, quantile):
    n = len(ordered)
    target = math.ceil(quantile * n)
    ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
    return any(abs(r - target) <= 0.01 * n for r in ranks)


def test_delay_percentiles(spark):
    root = data_dir("sf0.01")
    exact = q.delay_percentiles_by_app(spark, root).collect()
    approx = {r["upi_app"]: r for r in q.approx_delay_percentiles_by_app(spark, root).collect()}
    delays = {}
    pairs = q.processing_delays(spark, root).where(F.col("processed_at").isNotNull() & F.col("created_at").isNotNull())
    for r in pairs.select("upi_app", (F.timestamp_diff("MICROSECOND", "created_at", "processed_at") / 1e6)).collect():
        delays.setdefault(r[0], []).append(r[1])
    assert {r["upi_app"] for r in exact} == set(approx)
    for app, values in delays.items():
        values.sort()
        row = approx[app]
        assert row["settled_pairs"] == len(values)
        for col, qv in [("p50_sec", 0.5), ("p90_sec", 0.9), ("p99_sec", 0.99)]:
            assert _rank_ok(row[col], values, qv), (app, col)


def test_rfm_cutoffs(spark):
    root = data_dir("sf0.01")
    users = q.rfm_scores(spark, root).collect()
    got = {(r["metric"], r["quantile"]): r["cutoff"] for r in q.approx_rfm_quintile_cutoffs(spark, root).collect()}
    for metric in ["frequency", "monetary", "recency_days"]:
        values = sorted(float(u[metric]) for u in users if u[metric] is not None)
        for qv in [0.2, 0.4, 0.6, 0.8]:
            assert _rank_ok(got[(metric, qv)], values, qv), (metric, qv)


def test_top_receivers(spark):
    root = data_dir("sf0.01")
    tx = read_transactions(spark, root).where((F.col("status") == "SUCCESS") & F.col("receiver_upi").isNotNull())
    true = Counter({r[0]: r[1] for r in tx.groupBy("receiver_upi").count().collect()})
    n = sum(true.values())
    top = q.approx_top_receivers(spark, root).collect()
    assert len(top) == min(20, len(true))
    twentieth = sorted(true.values(), reverse=True)[19]
    listed = {r["receiver_upi"] for r in top}
    for r in top:
        assert abs(r["est_count"] - true[r["receiver_upi"]]) <= 0.001 * n
        assert true[r["receiver_upi"]] >= twentieth - 0.002 * n
    assert all(p in listed for p, c in true.items() if c > twentieth + 0.002 * n)


def test_review_sample_is_stratified_and_uniform(spark):
    # 60 made-up valid rows and 3 missing ones: every valid row should be picked 50/60 of the time.
    tx = txn_frame(spark, [dict(transaction_id=f"V{i:02d}", status="FAILED") for i in range(60)]
                   + [dict(transaction_id=f"M{i}", status="SUCCESS") for i in range(3)])
    pay = pay_frame(spark, [dict(payment_id="P", transaction_id="none")])
    hits = Counter()
    runs = 12
    for seed in range(runs):
        rows = sampling.review_sample_by_label(tx, pay, seed=seed).collect()
        labels = Counter(r["reconciliation_status"] for r in rows)
        assert labels == {"Failed Transaction": 50, "Missing Payment": 3}
        hits.update(r["transaction_id"] for r in rows)
    valid = [hits[f"V{i:02d}"] for i in range(60)]
    assert min(valid) >= 5 and max(valid) == runs
    assert abs(sum(valid) / 60 - runs * 50 / 60) < 1e-9


def test_failure_risk_model_quality(spark):
    root = data_dir("sf0.1")
    scored = q.failure_risk_model(spark, root)
    labels = read_transactions(spark, root).select("transaction_id", "created_at", "status").where(
        F.col("status").isin("SUCCESS", "FAILED"))
    joined = scored.join(labels, ["transaction_id", "created_at"]).withColumn(
        "label", (F.col("status") == "FAILED").cast("double")).dropDuplicates(["transaction_id", "created_at"])
    stats = joined.agg(F.count(F.lit(1)), F.avg("failure_probability"), F.avg("label")).first()
    assert stats[0] >= 10000
    assert abs(stats[1] - stats[2]) <= 0.03
    auc = BinaryClassificationEvaluator(rawPredictionCol="failure_probability", labelCol="label").evaluate(joined)
    assert auc >= 0.60, auc
