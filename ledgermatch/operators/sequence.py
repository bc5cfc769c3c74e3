"""Rank within a group, for groups too large for one task.

A window over a whole group sends all its rows to one task.  Here the rows are first
range-partitioned on the full sort key, which splits a large group over many *cells*.
A row's rank is its number inside its cell plus the rows that the group has in earlier
cells, taken from a table of counts per group and cell.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.session import materialize


def with_rank(df: DataFrame, group_cols: Sequence[str], order: Sequence[Column],
              rank_col: str = "_rank", size_col: str = "_group_size",
              num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row within its group in ``order`` and the
    group's row count.  NULL group values form one group; ties are numbered in
    an arbitrary order."""
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_last() for g in group_cols] + list(order)
    # Materialised, so that the counts and the ranks see the same cells.
    cells = materialize(df.repartitionByRange(n, *keys).withColumn("_cell", F.spark_partition_id()))
    group = Window.partitionBy(*group_cols)
    earlier = group.orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    counts = (cells.groupBy(*group_cols, "_cell").agg(F.count(F.lit(1)).alias("_rows"))
              .select(*[F.col(g).alias(f"_of_{g}") for g in group_cols], F.col("_cell").alias("_of_cell"),
                      F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
                      F.sum("_rows").over(group).alias(size_col)))
    numbered = cells.withColumn("_number", F.row_number().over(Window.partitionBy(*group_cols, "_cell").orderBy(*order)))
    same = reduce(Column.__and__, [numbered[g].eqNullSafe(counts[f"_of_{g}"]) for g in group_cols],
                  numbered["_cell"] == counts["_of_cell"])
    return numbered.join(counts, same).select(*df.columns, (F.col("_number") + F.col("_before")).alias(rank_col), size_col)
