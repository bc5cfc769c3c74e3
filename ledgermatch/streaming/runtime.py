"""Stream sources, sinks and the bucketed recompute used by the streaming jobs."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgermatch.plans.storage import exists, is_folder
from ledgermatch.session import materialize

BUCKET = "_bucket"
BATCH = "_batch"


def stream_table(spark: SparkSession, folder: str, name: str, schema: StructType,
                 max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``folder``: the files of a folder
    ``<name>`` or ``<name>.parquet`` as they land, or else the one file ``<name>.parquet``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    for sub in (os.path.join(folder, name), os.path.join(folder, f"{name}.parquet")):
        if is_folder(spark, sub):
            return reader.parquet(sub)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def run_available(query: StreamingQuery) -> None:
    """Block until the query has processed everything available, then re-raise any failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def bucket_of(cols: Sequence[str], buckets: int):
    """Stable key bucket in ``[0, buckets)``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows as partition ``_batch=<id>``; a replay of the same
    batch replaces them."""
    (df.withColumn(BATCH, F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH, *partition_by).parquet(path))


def _null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return left.join(right, cond, how)


class BucketedRecompute:
    """Keep every input row in bucketed state tables and, per micro-batch, recompute
    the result of exactly the keys the batch touched.

    ``sources`` maps a source tag to its key columns (the same key names for every
    source); the stream carries a ``_src`` column naming the source of each row.
    ``compute`` receives, per source, the state rows of the touched keys and returns
    their result rows, which carry the key columns ``result_key``.  The result of a
    key depends on that key's state alone, so the touched keys' rows are replaced
    inside their buckets and every other row is kept.  A replayed batch rewrites
    the same content, and the final table equals the batch computation over all
    input, whatever the arrival order.
    """

    def __init__(self, state_dir: str, result_dir: str, sources: dict[str, Sequence[str]],
                 columns: dict[str, Sequence[str]], result_key: Sequence[str],
                 compute: Callable[[dict[str, DataFrame]], DataFrame], buckets: int = 64):
        self.state_dir, self.result_dir = state_dir, result_dir
        self.sources, self.columns, self.result_key = sources, columns, list(result_key)
        self.compute, self.buckets = compute, buckets

    def state_path(self, src: str) -> str:
        return os.path.join(self.state_dir, src)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = self.result_key
        stored, touched_keys = {}, None
        for src, src_key in self.sources.items():
            rows = (batch.where(F.col("_src") == F.lit(src)).select(*self.columns[src])
                    .withColumn(BUCKET, bucket_of(src_key, self.buckets)))
            path = self.state_path(src)
            write_batch(rows, path, batch_id, [BUCKET])
            # From here on the batch is read from its part of the state, not from its source again.
            stored[src] = spark.read.schema(StructType([f for f in rows.schema if f.name != BUCKET]).add(BATCH, "long").add(BUCKET, "integer")).parquet(path)
            keys = stored[src].where(F.col(BATCH) == batch_id).select(*[F.col(a).alias(b) for a, b in zip(src_key, key)], BUCKET)
            touched_keys = keys if touched_keys is None else touched_keys.unionByName(keys)
        # At most ``buckets`` values reach the driver.
        ids = sorted(r[0] for r in touched_keys.select(BUCKET).distinct().collect())
        if not ids:
            return
        # Without earlier results, every stored row belongs to a key of this batch.
        first = not exists(spark, self.result_dir)
        if not first:
            touched_keys = materialize(touched_keys.distinct())
        tables = {}
        for src, src_key in self.sources.items():
            state = stored[src].where(F.col(BUCKET).isin(ids)).drop(BATCH)
            if not first:
                probe = touched_keys.select(*[F.col(b).alias(a) for a, b in zip(src_key, key)], BUCKET)
                state = _null_safe(state, probe, [*src_key, BUCKET], "left_semi")
            tables[src] = state.drop(BUCKET)
        fresh = self.compute(tables).withColumn(BUCKET, bucket_of(key, self.buckets)).withColumn(
            "_mark", F.lit(False))
        if not first:
            old = spark.read.parquet(self.result_dir).where(F.col(BUCKET).isin(ids) & ~F.col("_mark"))
            kept = _null_safe(old, touched_keys, [*key, BUCKET], "left_anti")
            fresh = kept.unionByName(fresh)
        # A placeholder row per touched bucket makes a bucket emptied of results overwrite too.
        marks = spark.createDataFrame([(i,) for i in ids], f"{BUCKET} int").withColumn("_mark", F.lit(True))
        out = fresh.unionByName(marks, allowMissingColumns=True)
        if not first:
            out = materialize(out)
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BUCKET).parquet(self.result_dir))

    def result(self, spark: SparkSession, columns: Sequence[str]) -> DataFrame:
        return spark.read.parquet(self.result_dir).where(~F.col("_mark")).select(*columns)


def tagged(df: DataFrame, src: str) -> DataFrame:
    return df.withColumn("_src", F.lit(src))
