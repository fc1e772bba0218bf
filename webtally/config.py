"""Session settings for running the jobs on a large cluster.

The jobs set these only where the submitter has not: shuffles start with
enough partitions for the input and adaptive execution coalesces the small
ones and splits skewed joins at run time.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition before adaptive coalescing.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
MIN_SHUFFLE_PARTITIONS = 200


def shuffle_partitions(input_bytes: int) -> int:
    """Initial shuffle partitions for ``input_bytes`` of input (AQE coalesces the rest)."""
    wanted = input_bytes // TARGET_PARTITION_BYTES
    return int(max(MIN_SHUFFLE_PARTITIONS, wanted))


def cluster_settings(input_bytes: int | None = None) -> dict[str, str]:
    """Recommended runtime SQL settings; with ``input_bytes`` also the shuffle width."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
    }
    if input_bytes:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions(input_bytes))
    return settings


def apply_cluster_settings(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Set each recommended setting that the session's configuration does not already name."""
    submitted = spark.sparkContext.getConf()
    for key, value in cluster_settings(input_bytes).items():
        if not submitted.contains(key):
            spark.conf.set(key, value)
