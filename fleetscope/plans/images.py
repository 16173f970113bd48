"""Jobs over image observations (plain-text image names keyed by host_container)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.keys import long_to_be_bytes, split_wire_key
from fleetscope.operators.counting import (
    approx_distinct_by,
    count_by,
    count_changelog,
    top_k,
)
from fleetscope.plans.common import IMAGE_EVENTS, read_dump
from fleetscope.sources.topics import dedupe

ID = ["topic", "partition", "offset"]


def image_observations(events: DataFrame, *extra: str) -> DataFrame:
    """One row per image observation record, copies removed; the value is the image.

    Only the record id, the image and ``extra`` envelope columns are kept, so
    the dedupe shuffles nothing a caller does not use.
    """
    return dedupe(events.select(*ID, *extra, F.col("value").alias("image")))


def count_images(events: DataFrame) -> DataFrame:
    """All-time count of records per image string; NULL values are skipped."""
    return count_by(image_observations(events).select("image"), ["image"])


def count_by_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every image string ever observed, how many observation records carried it."""
    return count_images(read_dump(spark, source_dir, IMAGE_EVENTS))


def publish_image_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time counts as topic pairs: image text and an 8-byte big-endian count."""
    counts = count_by_image(spark, source_dir)
    return counts.select(F.col("image").alias("key"), long_to_be_bytes(F.col("count")).alias("value"))


def image_count_changelog(spark: SparkSession, source_dir: str) -> DataFrame:
    """The image count table replayed as its changelog: the new total after each record."""
    obs = image_observations(read_dump(spark, source_dir, IMAGE_EVENTS), "timestamp")
    log = count_changelog(obs, "image", ["timestamp", "partition", "offset"])
    return log.select("partition", "offset", "image", "count")


def top_images(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The ten most observed image strings, ranked 1..10, ties by image ascending."""
    return top_k(count_by_image(spark, source_dir), "image", "count", k)


def split_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Composite host_container keys split back into host and container id."""
    events = read_dump(spark, source_dir, IMAGE_EVENTS)
    host, cid = split_wire_key(F.col("key"))
    rows = events.select(
        *ID,
        host.alias("macaddress"),
        cid.alias("container_id"),
        F.col("value").alias("image"),
    )
    return dedupe(rows).drop("topic")


def approx_hosts_per_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct hosts per image, in one pass with one small sketch per image.

    Duplicate deliveries cannot change a distinct estimate, so the records are
    not deduplicated first.
    """
    events = read_dump(spark, source_dir, IMAGE_EVENTS).where(
        F.col("key").isNotNull() & F.col("value").isNotNull()
    )
    # The sketch ignores empty text, so every host gets a character in front.
    host = F.concat(F.lit("_"), split_wire_key(F.col("key"))[0])
    obs = events.select(F.col("value").alias("image"), host.alias("host"))
    return approx_distinct_by(obs, "image", "host", "hosts")
