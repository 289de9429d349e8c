"""Where jobs keep their state: table versions, manifests, quarantines and stream progress.

Everything a job writes goes under the shared folder the session names in
``spark.checkpoint.dir`` (readable by every executor on a cluster). A local-mode session with no
such setting gets a fresh temporary folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local folder only in local mode."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for job state on a cluster"
            )
        base = tempfile.mkdtemp(prefix="pagewise-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/pagewise/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    The planner then knows its size: a short list of paths is broadcast, and the records it is joined to are not shuffled.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Session settings for running the jobs over ``input_bytes`` of landed data on a cluster.

    Shuffles start with enough partitions for about ``target_partition_bytes`` each (adaptive
    execution coalesces them when they turn out smaller), skewed join partitions are split, and
    file splits match the partition size. Pass the result to ``SparkSession.builder.config``.
    """
    partitions = max(200, min(100_000, -(-input_bytes // target_partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }
