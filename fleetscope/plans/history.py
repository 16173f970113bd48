"""What each container was over time: periods of unchanged image and state, and running hours.

A snapshot holds from its own time until the host's next valid snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.functions.keys import split_wire_key
from fleetscope.operators.counting import count_changelog, last_known
from fleetscope.operators.latest import RECORD_ORDER, latest_snapshots, snapshot_lists
from fleetscope.operators.storage import stored
from fleetscope.plans.common import CONTAINER_SNAPSHOTS, IMAGE_EVENTS, e_text, entities, read_dump
from fleetscope.plans.images import image_observations
from fleetscope.schemas import RECORD_ID
from fleetscope.sources.topics import dedupe

DAY = 86_400_000_000  # microseconds


def numbered_snapshots(records: DataFrame) -> DataFrame:
    """Each host's valid snapshots numbered from 1 in arrival order, with the time of the next one (``until``).

    Only record ids and times are shuffled. A snapshot meets the next one under
    their shared number, so no task holds all snapshots of a busy host.
    """
    valid = records.where(F.col("key").isNotNull() & J.parse_array("value").isNotNull())
    valid = dedupe(valid.select(*RECORD_ID, "timestamp", "key"))
    numbered = count_changelog(valid, "key", RECORD_ORDER, "n")
    record = F.struct(*RECORD_ID, "timestamp")
    own = F.struct(F.col("n"), record.alias("record"), F.lit(None).cast("timestamp").alias("until"))
    before = F.struct((F.col("n") - 1).alias("n"), F.lit(None).alias("record"), F.col("timestamp").alias("until"))
    return (
        numbered.select("key", F.explode(F.array(own, before)).alias("at"))
        .groupBy("key", "at.n")
        .agg(F.max("at.record").alias("record"), F.max("at.until").alias("until"))
        .where("record IS NOT NULL")
        .select("n", "until", "record.*")
    )


def listed_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot and container id: image and state, the snapshot's number, and when it began and ceased to hold.

    If a snapshot repeats an id, its last element counts.
    """
    listed = (
        entities(spark, source_dir, CONTAINER_SNAPSHOTS)
        .select(
            *RECORD_ID,
            F.col("key").alias("macaddress"),
            e_text("id").alias("id"),
            "pos",
            F.struct(e_text("image").alias("image"), e_text("state").alias("state")).alias("seen"),
        )
        .where("macaddress IS NOT NULL AND id IS NOT NULL")
        .groupBy(*RECORD_ID, "macaddress", "id")
        .agg(F.max_by("seen", "pos").alias("seen"))
    )
    snapshots = numbered_snapshots(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS))
    return listed.join(snapshots, RECORD_ID).select("macaddress", "id", "seen.*", "n", "timestamp", "until")


def container_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of every container as periods of unchanged image and state.

    A period is a longest run of the host's consecutive snapshots that list the
    container alike. Every listing also announces itself to the next snapshot's
    number: a listing that nothing announced begins a period, and an announcement
    that no listing answers ends one. Only these ends meet in a window per container.
    """
    listed = listed_containers(spark, source_dir)
    here = F.struct(F.col("n"), F.lit(True).alias("here"), F.col("timestamp").alias("time"))
    announced = F.struct((F.col("n") + 1).alias("n"), F.lit(False).alias("here"), F.col("until").alias("time"))
    ends = (
        listed.select("macaddress", "id", "image", "state", F.explode(F.array(here, announced)).alias("at"))
        .groupBy("macaddress", "id", "image", "state", "at.n")
        .agg(F.count(F.lit(1)).alias("met"), F.max("at.here").alias("begins"), F.max("at.time").alias("time"))
        .where("met = 1")
    )
    # Where one period ends as the next begins, the end comes first.
    in_order = Window.partitionBy("macaddress", "id").orderBy("n", "begins")
    return (
        ends.withColumns(
            {
                "period": ((F.row_number().over(in_order) + 1) / 2).cast("int"),
                "valid_to": F.lead("time").over(in_order),
                "snapshots": F.lead("n").over(in_order) - F.col("n"),
            }
        )
        .where("begins")
        .select("macaddress", "id", "period", "image", "state", F.col("time").alias("valid_from"), "valid_to", "snapshots")
    )


def image_running_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Container-hours that each image ran on each UTC day, over the whole fleet.

    A container runs while a snapshot holds that lists it as ``running``. Time is
    added up in whole microseconds, so the order of the rows can't change a sum.
    """
    running = listed_containers(spark, source_dir).where("state = 'running' AND image IS NOT NULL AND until > timestamp")
    spans = running.select("image", F.unix_micros("timestamp").alias("begin"), F.unix_micros("until").alias("end"))
    days = F.sequence(F.floor(F.col("begin") / DAY), F.floor((F.col("end") - 1) / DAY))
    within = F.least("end", (F.col("number") + 1) * DAY) - F.greatest("begin", F.col("number") * DAY)
    return (
        spans.select("*", F.explode(days).alias("number"))
        .groupBy("image", "number")
        .agg(F.sum(within).alias("micros"))
        .select("image", F.date_from_unix_date(F.col("number").cast("int")).alias("day"), (F.col("micros") / 3.6e9).alias("hours"))
    )


def _image_and_state(entity: Column) -> Column:
    return F.struct(*[J.text_of(entity, name).alias(name) for name in ("id", "image", "state")])


def fleet_size_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosts, containers, running containers and images in use at the end of every UTC day.

    A host that has fallen silent counts with its last valid snapshot. Each host's last snapshot
    of a day is turned into changes against its one before; running totals of the changes then
    give every day's numbers, so a host without news costs nothing.
    """
    records = read_dump(spark, source_dir, CONTAINER_SNAPSHOTS)
    records = records.withColumn("day", F.floor(F.unix_micros("timestamp") / DAY))
    last = latest_snapshots(records, _image_and_state, "day")
    listed = F.filter("listed", lambda one: one.isNotNull())
    last = last.select("key", "day", F.transform(listed, lambda one: one["entity"]).alias("listed"))
    last = last.withColumn("running", F.filter("listed", lambda one: F.coalesce(one["state"] == "running", F.lit(False))))
    images = F.array_distinct(F.filter("running.image", lambda image: image.isNotNull()))
    sizes = last.select("key", "day", F.size("listed").alias("containers"), F.size("running").alias("running"), images.alias("images"))

    days_of_host = Window.partitionBy("key").orderBy("day")
    before = F.lag(F.struct("containers", "running", "images")).over(days_of_host)
    none = F.lit(0)

    def change(image: Column, users: Column, hosts: Column = none, containers: Column = none, running: Column = none) -> Column:
        named = {"image": image, "users": users, "hosts": hosts, "containers": containers, "running": running}
        return F.struct(*[column.alias(name) for name, column in named.items()])

    had = F.coalesce("before.images", F.array().cast("array<string>"))
    grown = [F.col(name) - F.coalesce(f"before.{name}", none) for name in ("containers", "running")]
    changes = F.concat(
        F.array(change(F.lit(None).cast("string"), none, F.col("before").isNull().cast("int"), *grown)),
        F.transform(F.array_except("images", had), lambda image: change(image, F.lit(1))),
        F.transform(F.array_except(had, "images"), lambda image: change(image, F.lit(-1))),
    )
    totals = ("hosts", "containers", "running")
    by_image = (
        sizes.withColumn("before", before)
        .select("day", F.explode(changes).alias("change"))
        .groupBy("day", "change.image")
        .agg(*[F.sum(f"change.{name}").alias(name) for name in ("users", *totals)])
    )
    # An image comes into use with its first host and goes out of use with its last one.
    users = F.sum("users").over(Window.partitionBy("image").orderBy("day"))
    used = (users > 0).cast("int") - (users - F.col("users") > 0).cast("int")
    by_day = by_image.withColumn("images", used).groupBy("day").agg(*[F.sum(name).alias(name) for name in (*totals, "images")])

    # One row per day is left, so a single window over all of them is small.
    in_order = Window.orderBy("day")
    numbers = by_day.select("day", F.lead("day", 1).over(in_order).alias("next"), *[F.sum(name).over(in_order).alias(name) for name in (*totals, "images")])
    days = F.explode(F.sequence("day", F.coalesce(F.col("next") - 1, "day")))
    return numbers.select(days.alias("number"), *totals, "images").select(
        F.date_from_unix_date(F.col("number").cast("int")).alias("day"), *totals, "images"
    )


def image_event_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every image observation with what its host's container snapshot said about that container at the time.

    The host's last valid snapshot that is not later than the observation applies. If it
    lists the container several times, the last element counts.
    """
    snapshots = snapshot_lists(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS), _image_and_state, *RECORD_ID, "timestamp", "key")
    snapshots = stored(dedupe(snapshots)).where("key IS NOT NULL AND listed IS NOT NULL")
    snapshots = snapshots.withColumn("record", F.struct(*RECORD_ID))

    host, container = split_wire_key(F.col("key"))
    events = image_observations(read_dump(spark, source_dir, IMAGE_EVENTS), "timestamp", "key")
    events = events.select(
        "partition", "offset", "timestamp", host.alias("macaddress"), container.alias("container_id"), "image", F.lit(1).alias("event")
    )
    applying = F.struct("record", F.col("timestamp").alias("snapshot_ts")).alias("snapshot")
    both = events.unionByName(
        snapshots.select("partition", "offset", "timestamp", F.col("key").alias("macaddress"), F.lit(0).alias("event"), applying), allowMissingColumns=True
    )
    placed = last_known(both, "macaddress", ["timestamp", "event", "partition", "offset"], "snapshot", "applies").where("event = 1")

    listed = (
        snapshots.select("record", F.explode("listed").alias("one"))
        .where("one.entity.id IS NOT NULL")
        .groupBy("record", F.col("one.entity.id").alias("container_id"))
        .agg(F.max_by("one.entity", "one.pos").alias("found"))
    )
    return (
        placed.withColumn("record", F.col("applies.record"))
        .join(listed, ["record", "container_id"], "left")
        .select(
            "partition",
            "offset",
            "macaddress",
            "container_id",
            "image",
            "applies.snapshot_ts",
            F.when(F.col("applies").isNotNull(), F.col("found").isNotNull()).alias("listed"),
            F.col("found.image").alias("snapshot_image"),
            "found.state",
        )
    )
