"""Session settings the jobs are written for.

The jobs leave partition counts and join strategies to Spark's adaptive execution:
shuffles start with enough partitions for the input and are coalesced at run time to
the advisory size; skewed join partitions (one agent or terminal holding a large share
of all rows) are split; a side is broadcast by the planner only under the byte limit,
and by the lookup joins only under their own checked row count.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 128 * 1024 * 1024


def recommended_conf(input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a job reading about ``input_bytes`` of Parquet (None: unknown)."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        # Partial aggregation must stay on: hot keys collapse before the shuffle.
        "spark.sql.execution.useObjectHashAggregateExec": "true",
        # Streams that remember every key keep them on disk, not in executor memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions_for(input_bytes))
    return conf


def shuffle_partitions_for(input_bytes: int, per_partition: int = PARTITION_BYTES) -> int:
    """Initial shuffle partitions: one per ``per_partition`` bytes of input, at least 8.
    Adaptive execution merges the ones that turn out small."""
    return max(8, -(-input_bytes // per_partition))


def configure(spark: SparkSession, input_bytes: int | None = None) -> SparkSession:
    """Apply the runtime-settable recommended settings to a running session."""
    for key, value in recommended_conf(input_bytes).items():
        spark.conf.set(key, value)
    return spark
