"""Inventory questions that combine dumps: volumes in use, image changes, port clashes, reachable containers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.operators.counting import in_ranges, previous_in_order
from fleetscope.operators.graph import components, ties_by_shared
from fleetscope.operators.joins import join_groups
from fleetscope.operators.latest import RECORD_ORDER, latest_listed, latest_snapshots
from fleetscope.operators.storage import stored
from fleetscope.plans.common import (
    CONTAINER_SNAPSHOTS,
    VOLUME_SNAPSHOTS,
    e_text,
    entities,
    read_dump,
)
from fleetscope.sources.topics import dedupe

ID = ["topic", "partition", "offset"]


def _container(entity: Column) -> Column:
    """The container's id; one without is told apart by its place in the list."""
    return J.text_of(entity, "id").alias("id")


def _told_apart() -> Column:
    return F.coalesce("id", F.concat(F.lit("at "), F.col("pos").cast("string"))).alias("container")


def volumes_in_use(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host, each volume of its latest volume snapshot and how many current containers mount it.

    A volume is mounted when a container of the host's latest container
    snapshot has a mount whose ``name`` equals the volume's name. Volumes
    with ``mounted_by`` 0 are candidates for clean-up; it is NULL where the
    host has no valid container snapshot, as nothing is known there.
    """

    def volume(entity: Column) -> Column:
        return F.struct(J.string_of(entity, "name").alias("name"), J.string_of(entity, "driver").alias("driver"))

    def mounted(entity: Column) -> Column:
        mounts = F.filter(J.as_array(J.field(entity, "mounts")), J.is_object)
        return F.struct(_container(entity), F.transform(mounts, lambda m: J.string_of(m, "name")).alias("names"))

    vols = latest_listed(read_dump(spark, source_dir, VOLUME_SNAPSHOTS), volume)
    vols = vols.select("macaddress", "name", "driver").where("name IS NOT NULL").distinct()
    # One row for each host, with all of its containers: hosts without containers count as well.
    hosts = latest_snapshots(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS), mounted).select(F.col("key").alias("macaddress"), "listed")
    seen = hosts.select("macaddress", F.explode_outer("listed").alias("one")).select("macaddress", "one.pos", "one.entity.*")
    used = (
        seen.select("macaddress", _told_apart(), F.explode_outer("names").alias("name"))
        .groupBy("macaddress", "name")
        .agg(F.count_distinct("container").alias("mounted_by"))
    )
    reporting = used.select("macaddress", F.lit(0).alias("none")).distinct()
    return (
        vols.join(used, ["macaddress", "name"], "left")
        .join(reporting, "macaddress", "left")
        .select("macaddress", "name", "driver", F.coalesce("mounted_by", "none").cast("bigint").alias("mounted_by"))
    )


def container_image_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (host, container id): how many distinct images it reported, its first and latest image.

    First and latest follow the arrival order (timestamp, partition, offset,
    pos) and skip observations without an image. All parts are partial
    aggregates, so a long-lived container with very many observations is
    reduced inside each task.
    """
    obs = (
        entities(spark, source_dir, CONTAINER_SNAPSHOTS)
        .select(
            *RECORD_ORDER,
            "pos",
            F.col("key").alias("macaddress"),
            e_text("id").alias("id"),
            e_text("image").alias("image"),
        )
        .where("macaddress IS NOT NULL AND id IS NOT NULL AND image IS NOT NULL")
    )
    order = F.struct(*[F.col(c) for c in RECORD_ORDER], F.col("pos"))
    return obs.groupBy("macaddress", "id").agg(
        F.count_distinct("image").alias("images"),
        F.min_by("image", order).alias("first_image"),
        F.max_by("image", order).alias("latest_image"),
        F.max("timestamp").alias("last_seen"),
    )


def exposed_ports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host, public port and protocol: how many containers of its latest snapshot publish it.

    A count above one marks a clash. ``bindings`` counts each container's
    address and private port once, also when the snapshot repeats the
    container. Port numbers written as text count as numbers; ports without
    a public port are not published and are left out.
    """

    def number(port: Column, name: str) -> Column:
        return J.text_of(port, name).try_cast("double")

    def published(entity: Column) -> Column:
        ports = F.transform(
            F.filter(J.as_array(J.field(entity, "ports")), J.is_object),
            lambda p: F.struct(
                number(p, "publicPort").alias("public_port"),
                number(p, "privatePort").alias("private_port"),
                J.string_of(p, "ip").alias("ip"),
                J.string_of(p, "type").alias("type"),
            ),
        )
        return F.struct(_container(entity), ports.alias("ports"))

    listed = latest_listed(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS), published)
    ports = listed.select("macaddress", _told_apart(), F.explode("ports").alias("port")).select("macaddress", "container", "port.*")
    bindings = ports.where("public_port IS NOT NULL").distinct()
    return bindings.groupBy("macaddress", "public_port", "type").agg(
        F.count_distinct("container").alias("containers"),
        F.count(F.lit(1)).alias("bindings"),
    )


def container_state_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (host, container id): observations, state changes between consecutive ones, restarts.

    Observations are ordered by timestamp, partition, offset and pos.
    ``state_changes`` counts consecutive pairs whose states differ (a NULL
    state differs from any text); ``restarts`` counts pairs going from
    ``exited`` to ``running``; ``last_state`` is the newest observation's
    state. The previous observation is found without a window over the
    whole container (``previous_in_order``), so a container with most of the
    observations still spreads over many tasks.
    """
    obs = dedupe(
        entities(spark, source_dir, CONTAINER_SNAPSHOTS)
        .select(
            *ID,
            "pos",
            "timestamp",
            F.col("key").alias("macaddress"),
            e_text("id").alias("id"),
            e_text("state").alias("state"),
        )
        .where("macaddress IS NOT NULL AND id IS NOT NULL")
    ).withColumns({"container": F.struct("macaddress", "id"), "observed": F.struct("state")})
    order = ["timestamp", "partition", "offset", "pos"]
    # The previous observation as a struct: NULL when there is none, so a
    # first observation is told apart from one whose predecessor had no state.
    paired = previous_in_order(obs, "container", order, "observed", "prev")
    has_prev = F.col("prev").isNotNull()
    prev_state = F.col("prev.state")
    return paired.groupBy("macaddress", "id").agg(
        F.count(F.lit(1)).alias("observations"),
        F.sum((has_prev & ~F.col("state").eqNullSafe(prev_state)).cast("bigint")).alias("state_changes"),
        F.sum(
            F.coalesce((prev_state == "exited") & (F.col("state") == "running"), F.lit(False)).cast("bigint")
        ).alias("restarts"),
        F.max_by("state", F.struct(*[F.col(c) for c in order])).alias("last_state"),
    )


def reachable_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of containers joined through common networks or, on one host, common storage, directly or through others.

    Looks at each host's latest valid snapshot. A group is named by its lowest container, and
    its size says how far an intrusion into any of its containers could spread.
    """

    def named(text: Column) -> Column:
        return F.filter(text, lambda one: one.isNotNull() & (one != ""))

    def links(entity: Column) -> Column:
        networks = J.as_object(J.field(J.field(entity, "networkSettings"), "networks"))
        joined = F.map_values(F.map_filter(networks, lambda name, network: (name != "none") & J.is_object(network)))
        mounted = F.filter(J.as_array(J.field(entity, "mounts")), J.is_object)
        return F.struct(
            J.text_of(entity, "id").alias("id"),
            named(F.transform(joined, lambda network: J.string_of(network, "networkID"))).alias("networks"),
            named(F.transform(mounted, lambda mount: J.string_of(mount, "source"))).alias("sources"),
        )

    name = ["macaddress", "id"]
    listed = stored(latest_listed(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS), links).where("id IS NOT NULL"))
    # Sorted ranges number the containers in the order of their names, so the least number is the lowest name.
    nodes = in_ranges(listed.select(*name).distinct(), name).select(*name, F.col("_at").alias("node"))

    def shared(values: str, kind: str, host: Column) -> Column:
        place = F.transform(values, lambda one: F.struct(F.lit(kind).alias("kind"), host.alias("host"), one.alias("name")))
        return F.coalesce(place, F.array())

    # Networks reach across hosts; storage is shared within one.
    places = F.concat(shared("networks", "network", F.lit("")), shared("sources", "storage", F.col("macaddress")))
    members = listed.select(*name, F.explode(places).alias("place")).join(nodes, name).select("place", "node")
    found = nodes.join(components(ties_by_shared(members, "place", "node")), "node", "left")
    found = stored(found.select(*name, F.coalesce("component", "node").alias("group")))
    lowest = F.min(F.struct(*name))
    groups = found.groupBy("group").agg(F.count("*").alias("group_size"), lowest.alias("lowest"))
    groups = stored(groups.select("group", "group_size", F.col("lowest.macaddress").alias("group_macaddress"), F.col("lowest.id").alias("group_id")))
    return join_groups(found, groups, "group", "group_size").select(*name, "group_macaddress", "group_id", "group_size")
