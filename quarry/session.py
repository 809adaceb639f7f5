"""Session-level helpers: table loading and shared scratch locations."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared file system (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh folder of its
    own, which is then also registered as the checkpoint directory.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write intermediate "
            "tables need a folder shared by every executor"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unused path below the shared folder for one run of a job."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex}"


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps then start from the stored rows: they are neither computed
    again per branch nor lost with an executor.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def default_parallelism(spark: SparkSession) -> int:
    """Number of shuffle partitions the session is configured with."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def cluster_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for running these jobs over ``input_bytes`` on ``cores`` cores.

    Meant for building a session (``SparkSession.builder.config(map=...)``);
    the jobs themselves never change session settings.

    * Shuffle partitions: enough for ``target_partition_bytes`` per partition
      of the input, at least two waves of the cores; adaptive execution then
      coalesces small partitions and splits skewed ones at run time.
    * File splits of the same size, so scan tasks and shuffle tasks match.
    * Skew-join splitting on, for hot keys that survive partial aggregation.
    * RocksDB state store for the streaming jobs, whose state (every event id
      seen, per-login counts) outgrows executor memory at archive scale.
    """
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
