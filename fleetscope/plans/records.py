"""Jobs over single container records: image pairs, mounts, typed decode, rejects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.functions.decode import bad_container_fields, decode_container
from fleetscope.functions.keys import compose_key, stable_uuid
from fleetscope.operators.counting import count_by
from fleetscope.operators.snapshots import ENTITY, explode_children
from fleetscope.plans.common import CONTAINER_RECORDS, e_text, read_dump, records
from fleetscope.plans.containers import mount_rows
from fleetscope.sources.topics import dedupe

ID = ["topic", "partition", "offset"]


def _records(spark: SparkSession, source_dir: str) -> DataFrame:
    return records(spark, source_dir, CONTAINER_RECORDS)


def image_pair_rows(rec: DataFrame) -> DataFrame:
    """(``<host>_<id>``, image name) per container record.

    A NULL part is written ``null``, and an id that is an object or array as its JSON text.
    """
    container_id = F.coalesce(e_text("id"), J.to_json_text(J.field(F.col(ENTITY), "id")))
    return rec.select(
        *ID,
        compose_key(F.col("key"), container_id).alias("key_id"),
        e_text("image").alias("image"),
    )


def container_image(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pair every container record with its image name under the wire key host_id."""
    return dedupe(image_pair_rows(_records(spark, source_dir))).drop("topic")


def image_id_rows(rec: DataFrame) -> DataFrame:
    """(record key, image id) per container record; the container id is not used."""
    return rec.select(*ID, "key", e_text("imageId").alias("image_id"))


def container_image_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project every container record to its image id, keeping the record key."""
    return dedupe(image_id_rows(_records(spark, source_dir))).drop("topic")


def record_image_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Image name counts over container records, through the host_id pairs.

    The count needs only the image of each pair, so the wire key is pruned
    before copies are removed.
    """
    pairs = image_pair_rows(_records(spark, source_dir))
    return count_by(dedupe(pairs.select(*ID, "image")), ["image"])


def record_image_id_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Image id counts over container records, through the key-to-image-id pairs."""
    pairs = image_id_rows(_records(spark, source_dir))
    return count_by(dedupe(pairs.select(*ID, "image_id")), ["image_id"])


RECORD_MOUNT_COLUMNS = [
    "partition",
    "offset",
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


def record_mounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per mount of each container record, with a stable unique uid."""
    rows = mount_rows(_records(spark, source_dir), ID)
    return dedupe(rows).select(*RECORD_MOUNT_COLUMNS)


def container_mounts_wire(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publishable mounts of the container records: JSON text with host and container id, unknown fields kept.

    The ``uid`` stands beside the text, and replaces any that the mount came with.
    """
    mounts = explode_children(_records(spark, source_dir), ENTITY, "mounts", "mount_pos", "mount")
    owner = {"macaddress": F.col("key"), "container_id": e_text("id"), "uid": F.lit(None).cast("string")}
    rows = mounts.select(
        *ID,
        "mount_pos",
        "key",
        J.with_fields("mount", owner).alias("mount"),
        stable_uuid(*[F.col(c) for c in ID], F.col("mount_pos")).alias("uid"),
    )
    return dedupe(rows).drop("topic")


def record_reject_rows(records: DataFrame) -> DataFrame:
    """Records that are not one JSON object (kind ``value``) and non-object mount elements (kind ``mount``).

    ``raw`` is what was rejected: the value text as sent, or the mount element as JSON text.
    """
    parsed = records.select(*ID, "value", J.parse_value("value").alias(ENTITY))
    is_value = (~J.is_object(ENTITY)).alias("is_value")
    mounts = J.as_array(J.field(F.col(ENTITY), "mounts"))
    rows = parsed.select(*ID, "value", is_value, F.posexplode_outer(mounts).alias("mount_pos", "mount"))
    return rows.where("is_value OR mount_pos IS NOT NULL").where(~J.is_object("mount")).select(
        *ID,
        "mount_pos",
        F.when(F.col("is_value"), "value").otherwise("mount").alias("kind"),
        F.when(F.col("is_value"), F.col("value")).otherwise(J.to_json_text("mount")).alias("raw"),
    )


def quarantine_records(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Write the rejects of the container records, with their raw values, to ``target_dir``."""
    rows = record_reject_rows(read_dump(spark, source_dir, CONTAINER_RECORDS))
    dedupe(rows).write.parquet(target_dir)


def record_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Container records that are not one JSON object, and mount elements that are not objects."""
    rows = record_reject_rows(read_dump(spark, source_dir, CONTAINER_RECORDS)).drop("raw")
    return dedupe(rows).drop("topic")


# ---------------------------------------------------------------- typed decode


def decoded_records(rec: DataFrame) -> DataFrame:
    """Container records decoded to the full declared nested schema, with the fields that did not fit."""
    e = F.col(ENTITY)
    return rec.select(*ID, "timestamp", "key", decode_container(e, F.col("key")).alias("container"), bad_container_fields(e).alias("bad_fields"))


def decode_containers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed container records with the fields that do not fit their declared type.

    Of the full decode, only what is returned is worked out. Records that are not one JSON
    object are left to ``record_rejects``.
    """
    rows = decoded_records(_records(spark, source_dir)).select(
        *ID,
        "container.id",
        "container.created",
        F.size("container.ports").alias("port_count"),
        F.size("container.mounts").alias("mount_count"),
        "bad_fields",
    )
    return dedupe(rows).drop("topic")
