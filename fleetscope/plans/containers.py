"""Container snapshot jobs: split, wire records, children, history and latest state.

Each query function takes ``(spark, source_dir)``, where ``source_dir`` holds
the topic dumps, and returns a DataFrame. The ``*_rows`` functions hold the
logic and take the DataFrame of exploded container observations, so the
same code serves batch and streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.functions.decode import decode_container
from fleetscope.functions.keys import stable_uuid
from fleetscope.operators.counting import approx_distinct_by, count_by
from fleetscope.operators.latest import (
    RECORD_ORDER,
    latest_by,
    latest_listed,
)
from fleetscope.operators.snapshots import (
    ENTITY,
    explode_children,
    explode_snapshot,
    explode_object_field,
    stamp_host,
)
from fleetscope.plans.common import (
    CONTAINER_SNAPSHOTS,
    e_double,
    e_text,
    entities,
    read_dump,
)
from fleetscope.sources.topics import dedupe

ID = ["topic", "partition", "offset"]
ENTITY_ORDER = RECORD_ORDER + ["pos"]


def _containers(spark: SparkSession, source_dir: str) -> DataFrame:
    return entities(spark, source_dir, CONTAINER_SNAPSHOTS)


# ---------------------------------------------------------------- split


def container_detail_rows(obs: DataFrame) -> DataFrame:
    """One typed row per container observation, stamped with the reporting host.

    The fields come from the declared container decode; only the ones
    returned are ever computed.
    """
    c = decode_container(F.col(ENTITY), F.col("key"))
    return obs.select(
        "topic",
        "partition",
        "offset",
        "pos",
        c["macaddress"].alias("macaddress"),
        c["id"].alias("id"),
        c["image"].alias("image"),
        c["imageId"].alias("image_id"),
        c["state"].alias("state"),
        c["created"].alias("created"),
    )


def container_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split every container snapshot into one record per container."""
    rows = dedupe(container_detail_rows(_containers(spark, source_dir)))
    return rows.drop("topic")


def container_wire_rows(obs: DataFrame) -> DataFrame:
    """Each container as keyed JSON text with ``macaddress`` set to the key."""
    return obs.select(
        "topic",
        "partition",
        "offset",
        "pos",
        "key",
        stamp_host(F.col(ENTITY), F.col("key")).alias("value"),
    )


def container_details_wire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishable container records: all fields kept, unknown ones included."""
    return dedupe(container_wire_rows(_containers(spark, source_dir))).drop("topic")


# ---------------------------------------------------------------- children


MOUNT_FIELDS = ["source", "destination", "name", "driver", "mode", "propagation"]


def mount_rows(obs: DataFrame, positions: list[str]) -> DataFrame:
    """One row per object element of each container's ``mounts`` array.

    ``positions`` are the columns that place the container in its topic
    (record id, plus ``pos`` for snapshots); with ``mount_pos`` they seed the
    stable ``uid``, so re-runs and replays give the same ids.
    """
    m = explode_children(obs, ENTITY, "mounts", "mount_pos", "mount")
    mc = F.col("mount")
    return m.select(
        *positions,
        "mount_pos",
        F.col("key").alias("macaddress"),
        e_text("id").alias("container_id"),
        *[J.string_of(mc, f).alias(f) for f in MOUNT_FIELDS],
        J.bool_of(mc, "rw").alias("rw"),
        stable_uuid(*[F.col(c) for c in positions], F.col("mount_pos")).alias("uid"),
    )


MOUNT_COLUMNS = [
    "partition",
    "offset",
    "pos",
    "mount_pos",
    "macaddress",
    "container_id",
    "source",
    "destination",
    "name",
    "driver",
    "mode",
    "rw",
    "propagation",
    "uid",
]


def container_mounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per mount of every reported container, with a stable unique uid."""
    rows = mount_rows(_containers(spark, source_dir), ID + ["pos"])
    return dedupe(rows).select(*MOUNT_COLUMNS)


def container_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every published or exposed port of every container observation."""
    p = explode_children(_containers(spark, source_dir), ENTITY, "ports", "port_pos", "port")
    pc = F.col("port")
    rows = p.select(
        *ID,
        "pos",
        "port_pos",
        F.col("key").alias("macaddress"),
        e_text("id").alias("container_id"),
        J.string_of(pc, "ip").alias("ip"),
        J.double_of(pc, "privatePort").alias("private_port"),
        J.double_of(pc, "publicPort").alias("public_port"),
        J.string_of(pc, "type").alias("type"),
    )
    return dedupe(rows).drop("topic")


def container_networks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every network endpoint of every container observation, from its settings."""
    obs = _containers(spark, source_dir)
    nets = J.field(J.field(F.col(ENTITY), "networkSettings"), "networks")
    n = explode_object_field(obs, nets, "network", "ep").where(J.is_object("ep"))
    ep = F.col("ep")
    rows = n.select(
        *ID,
        "pos",
        "network",
        F.col("key").alias("macaddress"),
        e_text("id").alias("container_id"),
        J.string_of(ep, "networkID").alias("network_id"),
        J.string_of(ep, "endpointId").alias("endpoint_id"),
        J.string_of(ep, "ipAddress").alias("ip_address"),
        J.string_of(ep, "gateway").alias("gateway"),
        J.string_of(ep, "macAddress").alias("mac_address"),
        J.double_of(ep, "ipPrefixLen").alias("ip_prefix_len"),
    )
    return dedupe(rows).drop("topic")


def container_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every label of every container observation, names and values kept whole."""
    obs = _containers(spark, source_dir)
    lab = explode_object_field(obs, J.field(F.col(ENTITY), "labels"), "label", "lv")
    rows = lab.select(
        *ID,
        "pos",
        "label",
        F.col("key").alias("macaddress"),
        e_text("id").alias("container_id"),
        J.as_text("lv").alias("label_value"),
    )
    return dedupe(rows).drop("topic")


# ---------------------------------------------------------------- image pairs and counts


def image_name_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many times each image name was seen across all container snapshots."""
    obs = dedupe(_containers(spark, source_dir).select(*ID, "pos", e_text("image").alias("image")))
    return count_by(obs, ["image"])


def image_id_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many times each image id was seen across all container snapshots."""
    obs = dedupe(_containers(spark, source_dir).select(*ID, "pos", e_text("imageId").alias("image_id")))
    return count_by(obs, ["image_id"])


def image_id_name_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which image names were reported under which image ids, and how often."""
    obs = dedupe(
        _containers(spark, source_dir).select(
            *ID, "pos", e_text("imageId").alias("image_id"), e_text("image").alias("image")
        )
    )
    return count_by(obs, ["image_id", "image"], "observations")


def images_per_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Container observations per host and image name."""
    obs = dedupe(
        _containers(spark, source_dir).select(
            *ID, "pos", F.col("key").alias("macaddress"), e_text("image").alias("image")
        )
    )
    return count_by(obs, ["macaddress", "image"])


def hosts_per_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """On how many distinct hosts each image name was ever reported.

    Repeated deliveries cannot change a distinct count, so no dedupe step:
    distinct (image, host) pairs are built with a partial aggregate and then
    counted per image.
    """
    pairs = (
        _containers(spark, source_dir)
        .select(e_text("image").alias("image"), F.col("key").alias("host"))
        .where("image IS NOT NULL AND host IS NOT NULL")
        .distinct()
    )
    return pairs.groupBy("image").agg(F.count(F.lit(1)).alias("hosts"))


def approx_containers_per_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct (host, container id) pairs per image name, one sketch per image."""
    obs = (
        _containers(spark, source_dir)
        .select(
            e_text("image").alias("image"),
            F.col("key").alias("macaddress"),
            e_text("id").alias("id"),
        )
        .where("image IS NOT NULL AND macaddress IS NOT NULL AND id IS NOT NULL")
        # A pair is sketched as one text value: the host's length, a colon, the
        # host and the id. The length prefix keeps any two different pairs apart.
        .withColumn(
            "container",
            F.concat(F.length("macaddress").cast("string"), F.lit(":"), "macaddress", "id"),
        )
    )
    return approx_distinct_by(obs, "image", "container", "containers")


# ---------------------------------------------------------------- history and latest state


def container_sightings(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last sighting of every (host, container id), and how often it was reported."""
    obs = dedupe(
        _containers(spark, source_dir)
        .select(*ID, "pos", "timestamp", F.col("key").alias("macaddress"), e_text("id").alias("id"))
        .where("macaddress IS NOT NULL AND id IS NOT NULL")
    )
    per_record = obs.groupBy("macaddress", "id", *ID, "timestamp").agg(F.count(F.lit(1)).alias("n"))
    return per_record.groupBy("macaddress", "id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.sum("n").alias("observations"),
        F.count(F.lit(1)).alias("snapshots"),
    )


LATEST_CONTAINER_COLUMNS = ["image", "image_id", "state", "created", "observed_at"]


def latest_container_rows(obs: DataFrame) -> DataFrame:
    """The latest observed row per (host, container id), by timestamp, partition, offset, pos."""
    rows = obs.select(
        *ID,
        "pos",
        "timestamp",
        F.col("key").alias("macaddress"),
        e_text("id").alias("id"),
        e_text("image").alias("image"),
        e_text("imageId").alias("image_id"),
        e_text("state").alias("state"),
        e_double("created").alias("created"),
        F.col("timestamp").alias("observed_at"),
    ).where("macaddress IS NOT NULL AND id IS NOT NULL")
    return latest_by(rows, ["macaddress", "id"], ENTITY_ORDER, LATEST_CONTAINER_COLUMNS)


def latest_container_states(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known containers per state, by each container's latest reported row."""
    latest = latest_container_rows(_containers(spark, source_dir))
    return latest.groupBy("state").agg(F.count(F.lit(1)).alias("containers"))


def latest_containers_per_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known containers per image, by each container's latest reported row."""
    latest = latest_container_rows(_containers(spark, source_dir))
    return count_by(latest, ["image"], "containers")


# ---------------------------------------------------------------- now: latest snapshot per host


def current_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The containers of each host's latest valid container snapshot."""

    def fields(entity: Column) -> Column:
        return F.struct(
            J.text_of(entity, "id").alias("id"), J.text_of(entity, "image").alias("image"), J.text_of(entity, "state").alias("state")
        )

    listed = latest_listed(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS), fields)
    return listed.select("macaddress", "pos", "id", "image", "state", "observed_at")


def current_mounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mounts of the containers in each host's latest valid snapshot."""

    def mount(element: Column, pos: Column) -> Column:
        texts = [J.string_of(element, name).alias(name) for name in ("source", "destination", "name")]
        return F.when(J.is_object(element), F.struct(pos.alias("mount_pos"), *texts, J.bool_of(element, "rw").alias("rw")))

    def fields(entity: Column) -> Column:
        mounts = F.transform(J.as_array(J.field(entity, "mounts")), mount)
        return F.struct(J.text_of(entity, "id").alias("container_id"), mounts.alias("mounts"))

    listed = latest_listed(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS), fields)
    mounts = listed.select("macaddress", "pos", "container_id", F.explode("mounts").alias("mount")).where("mount IS NOT NULL")
    return mounts.select(
        "macaddress", "pos", "mount.mount_pos", "container_id", "mount.source", "mount.destination", "mount.name", "mount.rw"
    )


def removed_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Containers still in the latest-row table that their host's latest snapshot no longer lists.

    A container is in its host's latest valid snapshot exactly when the
    newest record holding it is that snapshot, because the latest snapshot
    is the newest valid record of the host. One pass finds the newest record
    per (host, container id), with a NULL id for snapshots that name none; the
    host's latest snapshot is the newest of these few rows.
    """
    recs = read_dump(spark, source_dir, CONTAINER_SNAPSHOTS).where(F.col("key").isNotNull())
    parsed = recs.select(*RECORD_ORDER, F.col("key").alias("macaddress"), J.parse_array("value").alias("elements"))
    record = F.when(F.col("elements").isNotNull(), F.struct(*RECORD_ORDER)).alias("record")
    seen = (
        parsed.select("macaddress", record, F.posexplode_outer("elements").alias("pos", ENTITY))
        .select("macaddress", F.when(J.is_object(ENTITY), e_text("id")).alias("id"), "record")
        .groupBy("macaddress", "id")
        .agg(F.max("record").alias("last_record"))
    )
    # Both sides of the join must stay the same plan, so that it runs once: nothing is filtered before.
    hosts = seen.groupBy("macaddress").agg(F.max("last_record").alias("host_latest"))
    gone = F.when(F.col("last_record") != F.col("host_latest"), F.col("id"))
    return seen.join(hosts, "macaddress").select(
        "macaddress", gone.alias("id"), F.col("last_record.timestamp").alias("last_seen"), F.col("host_latest.timestamp").alias("latest_snapshot")
    ).where("id IS NOT NULL")


def snapshots_per_host(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host key: snapshots sent, how many were unusable or empty, first and last report."""
    recs = read_dump(spark, source_dir, CONTAINER_SNAPSHOTS).where(F.col("key").isNotNull())
    arr = J.parse_array("value")
    per_record = dedupe(
        recs.select(
            *ID,
            "key",
            "timestamp",
            arr.isNull().alias("bad"),
            (F.coalesce(F.size(arr), F.lit(-1)) == 0).alias("empty"),
        )
    )
    return per_record.groupBy("key").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("bad").cast("bigint")).alias("bad"),
        F.sum(F.col("empty").cast("bigint")).alias("empty"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
