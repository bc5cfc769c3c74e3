"""Stratified review samples of reconciled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.operators.reconcile import reconcile


def review_sample_by_label(tx: DataFrame, pay: DataFrame, per_label: int = 50, seed: int = 17) -> DataFrame:
    """Up to ``per_label`` reconciled rows per short label, drawn uniformly without
    replacement.

    Every row gets an independent uniform key; the ``per_label`` smallest keys of a
    label form a uniform sample.  The ``row_number() <= k`` filter is planned as a
    group limit: each task keeps only its own ``k`` smallest keys per label before
    the shuffle, so even the largest label (usually ``Valid``) sends at most ``k``
    rows per task to the final pick.
    """
    rows = reconcile(tx, pay, ordered=False, short=True)
    keyed = rows.withColumn("_key", F.rand(seed))
    w = Window.partitionBy("reconciliation_status").orderBy(F.col("_key"))
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.lit(per_label)).drop("_key", "_r")
