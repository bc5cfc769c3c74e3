"""Ranks agree with a plain per-group sort, including
a dominant group, NULL group keys and ties."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgermatch.operators.sequence import with_rank


def _rows(seed: int = 3):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        # One hot group holds half of the rows; NULL keys form their own group.
        g = "hot" if i % 2 == 0 else rng.choice(["a", "b", None, "c"])
        rows.append((g, rng.randint(0, 50), i))
    return rows


def test_with_rank_matches_sorted_groups(spark):
    rows = _rows(5)
    df = spark.createDataFrame(rows, "g string, t int, id int")
    got = {r["id"]: (r["_rank"], r["_group_size"]) for r in with_rank(
        df, ["g"], [F.col("t").asc(), F.col("id").asc()], num_partitions=5).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], r[2]))
        for i, r in enumerate(ordered, 1):
            expected[r[2]] = (i, len(ordered))
    assert got == expected


def test_global_rank_without_groups(spark):
    df = spark.range(0, 257).select((F.col("id") * 7 % 257).alias("v"))
    ranks = [r["_rank"] for r in with_rank(df, [], [F.col("v").asc()], num_partitions=6).orderBy("v").collect()]
    assert ranks == list(range(1, 258))
