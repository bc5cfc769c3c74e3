"""Table writes used by the jobs."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_dir(root: str, name: str) -> str:
    return os.path.join(root, name)


def replace_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = ()) -> None:
    """Write ``df`` as the whole table at ``path``, replacing any previous content."""
    if partition_by:
        # Gathers each partition's rows, but splits a partition too large for one task.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *sort_by)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
               bucket_by: Sequence[str] = (), buckets: int = 64, table: str | None = None) -> None:
    """Re-runnable table write.  Partition folders let date filters prune files, a
    sort within files tightens Parquet min/max statistics for the sort columns, and
    bucketing (which needs a catalog table, ``table``) lets later joins on the
    bucket columns skip the shuffle."""
    if not bucket_by:
        replace_table(df, path, partition_by, sort_by)
        return
    writer = df.write.mode("overwrite").option("path", path).bucketBy(buckets, *bucket_by)
    if sort_by:
        writer = writer.sortBy(*sort_by)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.format("parquet").saveAsTable(table or "ledger_" + os.path.basename(path.rstrip("/")))


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace only the partitions of ``path`` present in ``df`` (dynamic overwrite);
    other partitions are left as they are."""
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def read_back(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table has been written at ``path``.  A folder that holds only hidden files
    is what a stopped first write leaves, not a table."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    names = [f.getPath().getName() for f in fs.listStatus(p)] if fs.exists(p) else []
    # A partition folder may start with an underscore, but then has an equals sign.
    return any(n[0] not in "._" or n[0] == "_" and "=" in n for n in names)


def replace_files(rows: DataFrame, files: DataFrame, path: str) -> None:
    """Replace what the table at ``path``, partitioned by ``file_name``, holds of the
    delivered ``files``.  Each file also gets a row without a ``line_no``, so a file that has
    no rows any more replaces its old ones too; :func:`read_files` leaves that row out."""
    marks = files.select("file_name").distinct()
    replace_partitions(rows.unionByName(marks, allowMissingColumns=True), path, ["file_name"])


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows written by :func:`replace_files`."""
    return spark.read.parquet(path).where("line_no IS NOT NULL")
