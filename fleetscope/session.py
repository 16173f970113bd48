"""A SparkSession configured for the inventory jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "fleetscope", master: str | None = None, **conf: str) -> SparkSession:
    """Create or reuse a session with adaptive execution and UTC time.

    Adaptive execution re-plans joins from measured sizes (broadcasting a
    side only when it is measured under the threshold), coalesces small
    shuffle partitions and splits skewed join partitions. Streaming state
    uses RocksDB so that large keyed state spills to disk. Any setting can be
    overridden through ``conf``; set ``spark.sql.shuffle.partitions`` for the
    data size (see the README).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A join side is broadcast only when its measured size is under this.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "64MB",
        # Raw snapshot JSON grows a few times when parsed: smaller scan splits
        # keep parse tasks in memory; shuffles coalesce towards 128 MB.
        "spark.sql.files.maxPartitionBytes": "64MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128MB",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
    defaults.update(conf)
    for k, v in defaults.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
