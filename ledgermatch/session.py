"""Session helpers: building a session for the command line and locating the
shared folder used to cut lineage.

Operators never change session settings.  Jobs that must materialise an
intermediate result (to cut a long lineage, or so that two passes see the same
range partitioning) use Spark's reliable checkpoint in the folder the cluster
names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "ledgermatch", master: str | None = None,
                  shuffle_partitions: int | None = None, driver_memory: str | None = None) -> SparkSession:
    """Create or reuse a session with adaptive execution on and the web UI off.
    In local mode the driver does all the work, so give it memory (``"8g"``)."""
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory:
        builder = builder.config("spark.driver.memory", driver_memory)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Read from the session (``spark.checkpoint.dir`` or the context's folder).  Only
    when neither is set -- a local or test session -- a fresh folder is created and
    registered, so a cluster always uses the folder it names.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="ledgermatch-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return it with its lineage cut.

    A reliable checkpoint survives the loss of any executor, and every later pass
    over the result reads the same rows in the same partitions.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession) -> str:
    """Default root for job outputs: ``spark.ledgermatch.output.dir`` if set, else a
    folder beside the shared checkpoints."""
    configured = spark.conf.get("spark.ledgermatch.output.dir", None)
    if configured:
        return configured
    base = checkpoint_dir(spark).rstrip("/")
    parent = base.rsplit("/", 1)[0] if "/" in base else base
    return parent + "/ledgermatch-output"
