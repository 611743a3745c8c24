"""Spark settings for running the jobs on large inputs.

The jobs themselves set nothing on the session; these values are what a
cluster session for them should carry. The initial shuffle partition count
follows the size of the input so a shuffle starts near the target bytes per
task; adaptive execution then merges small partitions and splits skewed ones
at run time.
"""

from __future__ import annotations

MIB = 1 << 20

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(256 * MIB),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def recommended_settings(
    input_bytes: int,
    target_partition_bytes: int = 256 * MIB,
    min_partitions: int = 200,
) -> dict[str, str]:
    """Session settings for jobs reading about `input_bytes` of Parquet.

    The shuffle starts with input / target partitions (at least `min_partitions`);
    the same target is the advisory size adaptive execution coalesces to and
    the threshold above which it splits a skewed partition.
    """
    if input_bytes < 0 or target_partition_bytes <= 0:
        raise ValueError("sizes must be positive")
    partitions = max(min_partitions, -(-input_bytes // target_partition_bytes))
    return {
        **RECOMMENDED,
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }
