"""Session settings sized to the input, for clusters and for local runs.

The jobs never change the caller's session by themselves; a launcher calls
:func:`scale_settings` with the total input size and the cluster's cores and
applies the result (``SparkSession.builder.config(map=...)`` or
``spark.conf.set``).
"""

from __future__ import annotations

MB = 1024 * 1024
TARGET_PARTITION_BYTES = 256 * MB


def scale_settings(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings that keep shuffle partitions near 256 MB and tasks busy.

    * adaptive execution re-plans joins at run time (broadcast when a side
      turns out small, split skewed partitions) and coalesces small shuffle
      partitions, so the initial partition count can be generous: at least
      the input size over 256 MB and three times the cores;
    * file splits of 256 MB give scans the same task size;
    * streaming state lives in RocksDB so deduplication state can exceed
      executor memory.
    """
    partitions = max(3 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
