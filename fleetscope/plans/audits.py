"""Checks on the data itself: topic partitions, and networks against containers."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.functions.keys import split_wire_key
from fleetscope.operators.latest import latest_snapshots
from fleetscope.operators.snapshots import ENTITY
from fleetscope.operators.storage import stored
from fleetscope.plans.common import (
    ALL_DUMPS,
    CONTAINER_RECORDS,
    CONTAINER_SNAPSHOTS,
    IMAGE_EVENTS,
    NETWORK_SNAPSHOTS,
    VOLUME_SNAPSHOTS,
    e_text,
    entities,
    read_dump,
    records,
)
from fleetscope.schemas import RECORD_ID
from fleetscope.sources.topics import dedupe

#: Offsets that are put in order together. It bounds the rows of one group, whatever a partition holds.
OFFSETS = 100_000


def audited_partitions(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, copies, missing offsets, late records, nulls and the time span.

    A record is late if one with a lower offset has a later timestamp. The latest
    time before it is found within its range of offsets and, for all earlier
    ranges, in one row per range.
    """
    nulls = [F.col(c).isNull().cast("int").alias(f"null_{c}") for c in ("key", "value")]
    distinct = records.select(*RECORD_ID, "timestamp", *nulls)
    distinct = distinct.groupBy(*distinct.columns).agg(F.count(F.lit(1)).alias("delivered"))
    distinct = distinct.withColumn("range", F.floor(F.col("offset") / OFFSETS))

    place = ["topic", "partition", "range"]
    so_far = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = distinct.groupBy(*place).agg(F.max("timestamp").alias("newest"))
    earlier = F.max("newest").over(so_far.partitionBy("topic", "partition").orderBy("range"))
    ranges = ranges.select(*place, earlier.alias("earlier"))
    before = F.greatest("earlier", F.max("timestamp").over(so_far.partitionBy(*place).orderBy("offset")))

    checked = distinct.join(ranges, place).withColumn("late", F.coalesce(F.col("timestamp") < before, F.lit(False)).cast("int"))
    return checked.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        (F.sum("delivered") - F.count(F.lit(1))).alias("copies"),
        (F.max("offset") - F.min("offset") + 1 - F.count(F.lit(1))).alias("missing"),
        F.sum("late").alias("late"),
        F.sum("null_key").alias("null_keys"),
        F.sum("null_value").alias("null_values"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def topic_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lost, repeated, late and empty records of every partition of the five topics."""
    return audited_partitions(reduce(DataFrame.unionByName, (read_dump(spark, source_dir, name) for name in ALL_DUMPS)))


def network_endpoint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Endpoints that only one side reports: the host's networks or its containers.

    Compares the latest valid snapshots of hosts that have both. A network that
    still lists a container which no longer knows it can't be removed.
    """

    def attached(entity: Column) -> Column:
        return F.struct(J.text_of(entity, "id").alias("network_id"), F.map_keys(J.as_object(J.field(entity, "containers"))).alias("others"))

    def joined(entity: Column) -> Column:
        networks = F.map_values(J.as_object(J.field(J.field(entity, "networkSettings"), "networks")))
        ids = F.transform(F.filter(networks, J.is_object), lambda n: J.text_of(n, "networkID"))
        return F.struct(J.text_of(entity, "id").alias("container_id"), ids.alias("others"))

    def reported(dump: str, fields: Callable[[Column], Column], own: str, other: str, side: str) -> DataFrame:
        """The (network, container) pairs of each host's latest snapshot; a host without any has one row of NULLs."""
        hosts = latest_snapshots(read_dump(spark, source_dir, dump), fields)
        seen = hosts.select(F.col("key").alias("macaddress"), F.explode_outer("listed.entity").alias("one"))
        return seen.select("macaddress", F.col(f"one.{own}").alias(own), F.explode_outer("one.others").alias(other), F.lit(side).alias("side"))

    pairs = reported(NETWORK_SNAPSHOTS, attached, "network_id", "container_id", "network").unionByName(
        reported(CONTAINER_SNAPSHOTS, joined, "container_id", "network_id", "container")
    )
    sides = pairs.groupBy("macaddress", "network_id", "container_id").agg(F.min("side").alias("reported_by"), F.max("side").alias("other"))
    both = sides.groupBy("macaddress").agg(F.min("reported_by").alias("one"), F.max("other").alias("two")).where("one != two")
    return (
        sides.where("reported_by = other AND network_id IS NOT NULL AND container_id IS NOT NULL")
        .drop("other")
        .join(both, "macaddress", "left_semi")
    )


def feed_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Containers that some feeds report and others don't, with how many records of each feed name them.

    Feeds name a container by host and id: snapshots and container records in their fields, image
    events in their key. Records that name no host or no id are left out.
    """
    host, container = split_wire_key(F.col("key"))
    feeds = {
        "snapshots": entities(spark, source_dir, CONTAINER_SNAPSHOTS).select(*RECORD_ID, F.col("key").alias("macaddress"), e_text("id").alias("id")),
        "records": records(spark, source_dir, CONTAINER_RECORDS).select(*RECORD_ID, F.col("key").alias("macaddress"), e_text("id").alias("id")),
        # Keys write a missing part as the text null.
        "image_events": read_dump(spark, source_dir, IMAGE_EVENTS).select(
            *RECORD_ID, F.nullif(host, F.lit("null")).alias("macaddress"), F.nullif(container, F.lit("null")).alias("id")
        ),
    }
    named = reduce(DataFrame.unionByName, (rows.withColumn("feed", F.lit(feed)) for feed, rows in feeds.items()))
    named = named.where("macaddress IS NOT NULL AND id IS NOT NULL").distinct()
    counts = named.groupBy("macaddress", "id").agg(*[F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds])
    return counts.where(F.least(*feeds) == 0)


def field_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which top-level fields the entities of each topic hold, of which JSON types, how often and when.

    An entity is reduced to its shape, the names and types of its fields. There are few shapes,
    so the fields are only taken apart after equal shapes have been counted.
    """

    def shape(entity: Column) -> Column:
        named = F.map_entries(J.as_object(entity))
        return F.transform(named, lambda one: F.struct(one["key"].alias("field"), J.type_name(one["value"]).alias("json_type")))

    sources = [entities(spark, source_dir, name) for name in (CONTAINER_SNAPSHOTS, NETWORK_SNAPSHOTS, VOLUME_SNAPSHOTS)]
    sources.append(records(spark, source_dir, CONTAINER_RECORDS).withColumn("pos", F.lit(0)))
    shapes = [dedupe(rows.select(*RECORD_ID, "pos", "timestamp", shape(F.col(ENTITY)).alias("shape"))) for rows in sources]
    span = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    counted = (
        reduce(DataFrame.unionByName, shapes)
        .groupBy("topic", "shape")
        .agg(F.count("*").alias("entities"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    )
    # A part without a name stands for the entity itself, and so counts the topic's total.
    entity = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type")))
    parts = counted.select("topic", F.explode(F.concat("shape", entity)).alias("part"), "entities", "first_ts", "last_ts")
    found = stored(parts.groupBy("topic", "part").agg(F.sum("entities").alias("entities"), *span).select("topic", "part.*", "entities", "first_ts", "last_ts"))
    totals = found.where("field IS NULL").select("topic", F.col("entities").alias("total"))
    return found.where("field IS NOT NULL").join(totals, "topic").select("topic", "field", "json_type", "entities", "total", "first_ts", "last_ts")
