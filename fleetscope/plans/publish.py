"""Inventory data as keyed records, for a folder or a topic that others subscribe to."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.functions.decode import decode_container
from fleetscope.operators.latest import RECORD_ORDER, latest_by
from fleetscope.operators.snapshots import ENTITY
from fleetscope.plans.common import CONTAINER_SNAPSHOTS, e_text, entities
from fleetscope.plans.containers import container_details_wire
from fleetscope.plans.records import container_image, container_mounts_wire
from fleetscope.sources.sinks import keyed_text, write_topic


def _filled(values: Column) -> Column:
    return F.map_filter(values, lambda _k, v: v.isNotNull())


def _objects(entity: Column, name: str, typed: Column) -> Column:
    """The elements of the decoded list ``typed`` that were JSON objects."""
    sent = J.as_array(J.field(entity, name))
    return F.filter(typed, lambda _x, i: J.is_object(F.get(sent, i)))


def declared_text(entity: Column, host: Column) -> Column:
    """A container as JSON text of its declared fields; what is null or doesn't fit is left out."""
    c = decode_container(entity, host)
    sent = J.as_object(J.field(entity, "networkSettings"))

    def endpoints(group: Column, nets: Column) -> Column:
        return F.map_filter(nets, lambda name, _e: J.is_object(F.element_at(J.as_object(F.element_at(sent, group)), name)))

    whole = {
        "names": F.filter(c["names"], lambda x: x.isNotNull()),
        "ports": _objects(entity, "ports", c["ports"]),
        "mounts": _objects(entity, "mounts", c["mounts"]),
        "labels": _filled(c["labels"]),
        "hostConfig": _filled(c["hostConfig"]),
        "networkSettings": F.transform_values(_filled(c["networkSettings"]), endpoints),
    }
    plain = ["macaddress", "command", "id", "image", "imageId", "status", "state", "created"]
    return F.to_json(F.struct(*[c[name].alias(name) for name in plain], *[v.alias(name) for name, v in whole.items()]))


def container_table_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest row of every container as one JSON record, nested fields included.

    Containers are decoded only after the newest observation of each has been picked.
    """
    rows = entities(spark, source_dir, CONTAINER_SNAPSHOTS).select(
        *RECORD_ORDER, "pos", F.col("key").alias("macaddress"), e_text("id").alias("id"), ENTITY
    )
    rows = rows.where("macaddress IS NOT NULL AND id IS NOT NULL")
    latest = latest_by(rows, ["macaddress", "id"], [*RECORD_ORDER, "pos"], [ENTITY])
    return latest.select("macaddress", "id", declared_text(F.col(ENTITY), F.col("macaddress")).alias("value"))


def mount_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """(host, mount with its uid) of each mount of the container records."""
    mounts = container_mounts_wire(spark, source_dir)
    return mounts.select("key", J.with_field(F.parse_json("mount"), "uid", F.col("uid")).alias("value"))


#: What can be published, each as (key, value) pairs.
PUBLISHED = {
    "containers": lambda spark, source: keyed_text(container_details_wire(spark, source), "key", "value"),
    "latest_containers": lambda spark, source: keyed_text(container_table_publish(spark, source), "macaddress", "value"),
    "mounts": mount_pairs,
    "image_pairs": lambda spark, source: keyed_text(container_image(spark, source), "key_id", "image"),
}


def publish(spark: SparkSession, name: str, source_dir: str, target: str, topic: str | None = None) -> None:
    """Append the pairs ``name`` to the folder ``target``, or to a Kafka ``topic`` of the servers ``target``."""
    write_topic(PUBLISHED[name](spark, source_dir), target, topic)
