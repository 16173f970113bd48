"""Building small topic dumps for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from fleetscope.schemas import ENVELOPE

T0 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def dump(spark: SparkSession, folder: str, name: str, rows: list[tuple], topic: str = "t") -> None:
    """Write ``rows`` of (partition, offset, key, value[, seconds]) as dump ``name`` in ``folder``."""
    write_records(spark, f"{folder}/{name}.parquet", rows, topic)


def write_records(spark: SparkSession, path: str, rows: list[tuple], topic: str = "t") -> None:
    """Write ``rows`` of (partition, offset, key, value[, seconds]) as envelope records at ``path``."""
    full = []
    for r in rows:
        part, off, key, value = r[:4]
        secs = r[4] if len(r) > 4 else off
        full.append((topic, part, off, T0 + dt.timedelta(seconds=secs), key, value))
    spark.createDataFrame(full, ENVELOPE).coalesce(1).write.mode("overwrite").parquet(path)


def empty_dumps(spark: SparkSession, folder: str, except_: tuple[str, ...] = ()) -> None:
    for name in ["container_snapshots", "network_snapshots", "volume_snapshots", "container_records", "image_events"]:
        if name not in except_:
            dump(spark, folder, name, [])
