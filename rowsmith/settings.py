"""Session settings sized for the input, for whoever builds the session.

The jobs never change the session they are given; these helpers state the
settings they are designed for, so a deployment can apply them explicitly.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MiB = 1024 * 1024
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def scale_settings(
    input_bytes: int,
    total_cores: int,
    partition_bytes: int = 256 * MiB,
    max_shuffle_partitions: int = 100_000,
) -> dict[str, str]:
    """Settings for a job reading ``input_bytes`` on ``total_cores`` cores.

    * Scan splits of ``partition_bytes`` keep each task's input bounded.
    * The initial shuffle width covers the input at ``partition_bytes`` per
      partition (at least two waves of tasks, at most ``max_shuffle_partitions``
      to bound the map-output bookkeeping); adaptive execution then coalesces
      small partitions and splits skewed join partitions.
    * Broadcasts stay small enough to ship to every executor.
    * Streaming state goes to RocksDB so deduplication state can exceed memory.
    """
    shuffle = min(max_shuffle_partitions, max(2 * total_cores, math.ceil(input_bytes / partition_bytes)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MiB),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_STATE_STORE,
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Set runtime SQL settings on ``spark`` (before the first stream of a checkpoint)."""
    for key, value in settings.items():
        spark.conf.set(key, value)
