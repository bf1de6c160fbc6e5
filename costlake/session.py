"""Spark session defaults for the cost jobs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "costlake", driver_memory: str | None = None) -> SparkSession:
    """Create (or reuse) a session configured the way the jobs expect.

    * UTC session time zone: every bill and report is in UTC.
    * Adaptive execution with skew-join splitting and partition coalescing, so
      a hot account, cluster or namespace is split at run time.
    * No web UI.

    ``master``, ``shuffle_partitions`` and ``driver_memory`` are set only when given
    (local runs and tests). On a cluster, spark-submit and the cluster's own settings
    decide them: ``getOrCreate`` applies SQL settings to an existing session too, so a
    fixed default here would override a large cluster's shuffle width.
    """
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if driver_memory is not None:
        builder = builder.config("spark.driver.memory", driver_memory)
    builder = (
        builder
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Uses the session's checkpoint folder (``spark.checkpoint.dir`` or one already set on the
    context). Only when none is configured (local runs and tests) is ``fallback`` installed.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir
    if fallback is None:
        raise ValueError("spark.checkpoint.dir is not set and no fallback folder was given")
    sc.setCheckpointDir(fallback)
    return fallback


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that nothing uses yet, in the shared folder for checkpoints, for a table that a job stores.

    Only a local session without that setting gets a temporary folder."""
    sc = spark.sparkContext
    local = sc.master.startswith("local") and "cluster" not in sc.master
    configured = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    fallback = tempfile.mkdtemp(prefix="run-") if local and not configured else None
    return f"{checkpoint_dir(spark, fallback)}/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for several consumers and cut its lineage.

    With a checkpoint folder on the session the rows are written there as Parquet (reliable: a lost
    executor does not force recomputation from the raw tables). Consumers read only the columns they
    need, and Spark knows the size when it plans joins. Without a folder the rows are persisted in
    memory and on local disk for the life of the job."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        path = new_folder(spark, "table")
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
