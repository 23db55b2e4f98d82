"""Session settings the jobs are designed for.

Jobs never change the settings of a session they are given; this helper is
for callers that build their own session.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Target bytes per shuffle partition after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int | None = None, cores: int = 8) -> dict[str, str]:
    """Settings for the warehouse jobs.

    Adaptive execution re-plans joins from measured sizes, coalesces small
    shuffle partitions and splits skewed ones; the initial shuffle partition
    count is sized so partitions start near the advisory size for
    ``input_bytes`` of input.
    """
    partitions = max(cores * 2, (input_bytes or 0) // ADVISORY_PARTITION_BYTES)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.shuffle.partitions": str(int(partitions)),
        "spark.sql.files.maxPartitionBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }


def build_session(app: str = "orderwell", master: str | None = None, input_bytes: int | None = None,
                  cores: int = 8) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in recommended_conf(input_bytes, cores).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def use_shared_folder(spark: SparkSession) -> str:
    """Make sure the session has a checkpoint folder, and return it.

    A folder set in ``spark.checkpoint.dir`` or on the context is used as it is.
    Only a local master gets a temporary folder; on a cluster, where executors
    would not see each other's files there, a missing setting is an error.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="orderwell-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder
