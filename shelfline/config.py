"""Session settings the jobs are designed for.

The jobs never set session options themselves; a deployment applies these once
when it builds its session. Values are for a large cluster and can be overridden.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at run time: merge small shuffle partitions, split skewed ones, and
    # turn a sort-merge join into a broadcast only once the measured side is small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    # Broadcast only below a size Spark has measured; larger sides stay shuffled.
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Scan splits of about 256 MB keep tasks in the seconds range.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Calendar days and timestamps are UTC everywhere.
    "spark.sql.session.timeZone": "UTC",
    # Streaming state on local disk with changelog checkpoints to the shared folder.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No job emits rows on watermark progress alone; expired repeat state is simply
    # evicted with the next batch that has data, so skip the extra empty batches.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def apply(builder: SparkSession.Builder, shuffle_partitions: int | None = None) -> SparkSession.Builder:
    """Add the recommended settings to a session builder.

    ``shuffle_partitions`` is the starting shuffle width before adaptive
    coalescing; on a cluster, about total shuffle bytes / 200 MB.
    """
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder
