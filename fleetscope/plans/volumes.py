"""Volume snapshot jobs: split into schemaless volume records, latest volume per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.operators.latest import RECORD_ORDER, latest_by
from fleetscope.operators.snapshots import ENTITY
from fleetscope.plans.common import VOLUME_SNAPSHOTS, e_string, e_text, entities
from fleetscope.sources.topics import dedupe

ID = ["topic", "partition", "offset"]


def volume_rows(obs: DataFrame) -> DataFrame:
    """One row per volume: the key as sent (no host is stamped) and the volume JSON."""
    return obs.select(
        *ID,
        "pos",
        "key",
        e_text("name").alias("name"),
        J.to_json_text(F.col(ENTITY)).alias("volume"),
    )


def volume_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every volume snapshot into one record per volume."""
    rows = dedupe(volume_rows(entities(spark, source_dir, VOLUME_SNAPSHOTS)))
    return rows.drop("topic")


def latest_volumes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest reported volume per snapshot key and volume name."""
    obs = entities(spark, source_dir, VOLUME_SNAPSHOTS)
    rows = obs.select(
        *ID,
        "pos",
        "timestamp",
        "key",
        e_string("name").alias("name"),
        e_string("driver").alias("driver"),
        e_string("mountpoint").alias("mountpoint"),
        F.col("timestamp").alias("observed_at"),
    ).where("key IS NOT NULL AND name IS NOT NULL")
    return latest_by(
        rows, ["key", "name"], RECORD_ORDER + ["pos"], ["driver", "mountpoint", "observed_at"]
    )
