"""Continuous publishing of keyed records, for topics that other jobs subscribe to.

A published record has a ``key`` and a ``value``, as a topic carries them, and the position in
the source topic that it comes from. Values that can't be split go to a topic of rejects, so
one pass over the source serves both. Folders are written by Spark's exactly-once file sink, one
sub-folder per topic, and can be subscribed to in turn: the mount split reads what the container
split has published. To Kafka, records are sent at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions import json as J
from fleetscope.functions.keys import stable_uuid
from fleetscope.operators.snapshots import ENTITY, parse_records, stamp_host
from fleetscope.plans.common import e_text
from fleetscope.plans.records import image_id_rows, image_pair_rows
from fleetscope.streaming.jobs import dedupe_stream

CONTAINERS, NETWORKS, VOLUMES, MOUNTS = "container_details", "network_details", "volume_details", "container_to_mount"
IMAGES = "containerid_to_imageid"

#: What is added to a topic's name for the records that could not be split.
REJECTS = "_rejects"

#: A published record. ``source``, ``partition`` and ``offset`` name the source record, ``pos`` and ``mount_pos`` the element.
PUBLISHED = (
    "source string, partition int, offset bigint, timestamp timestamp, pos int, mount_pos int, "
    "key string, value string, uid string, topic string"
)
COLUMNS = [field.split()[0] for field in PUBLISHED.split(", ")]


def _records(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` in the columns of a published record; those that are missing are NULL."""
    rows = rows.withColumns(columns)
    return rows.select(*[F.col(c) if c in rows.columns else F.lit(None).alias(c) for c in COLUMNS]).to(
        rows.sparkSession.createDataFrame([], PUBLISHED).schema
    )


def _sorted_out(topic: str, accepted: Column) -> Column:
    return F.when(accepted, topic).otherwise(topic + REJECTS)


def entity_records(records: DataFrame, topic: str, stamp: bool = True) -> DataFrame:
    """Each object of every snapshot array as a record for ``topic``, keyed by host.

    With ``stamp`` the key is also written into the entity as ``macaddress``. Values that are not
    one JSON array, and elements that are no objects, are rejects with their text as it came.
    """
    keep = [c for c in records.columns if c not in ("topic", "value")]
    parsed = records.select(*keep, F.col("topic").alias("source"), "value", J.parse_array("value").alias("elements"))
    rows = parsed.select(*keep, "source", "value", F.col("elements").isNull().alias("unusable"), F.posexplode_outer("elements").alias("pos", ENTITY))
    rows = rows.where("unusable OR pos IS NOT NULL")
    entity = stamp_host(F.col(ENTITY), F.col("key")) if stamp else J.to_json_text(ENTITY)
    text = F.when(F.col("unusable"), F.col("value")).when(J.is_object(ENTITY), entity).otherwise(J.to_json_text(ENTITY))
    return _records(rows, value=text, topic=_sorted_out(topic, J.is_object(ENTITY)))


def mount_records(published: DataFrame, topic: str = MOUNTS) -> DataFrame:
    """Each mount of published containers as a record keyed by host, with its host, container id and ``uid``.

    The ``uid`` follows from the container's source position, so it is the same as in the batch
    tables. Mounts that are no objects are rejects.
    """
    containers = published.where(F.col("topic") == CONTAINERS).withColumn(ENTITY, J.parse_value("value"))
    mounts = J.as_array(J.field(F.col(ENTITY), "mounts"))
    rows = containers.drop("mount_pos", "uid").select("*", F.posexplode_outer(mounts).alias("mount_pos", "mount")).where("mount_pos IS NOT NULL")
    uid = stable_uuid(*[F.col(c) for c in ("source", "partition", "offset", "pos", "mount_pos")])
    owned = J.with_fields("mount", {"macaddress": F.col("key"), "container_id": e_text("id"), "uid": uid})
    is_mount = J.is_object("mount")
    return _records(
        rows,
        value=F.when(is_mount, owned).otherwise(J.to_json_text("mount")),
        uid=F.when(is_mount, uid),
        topic=_sorted_out(topic, is_mount),
    )


def image_records(records: DataFrame, by_id: bool = False, topic: str = IMAGES) -> DataFrame:
    """Container records as (``<host>_<container id>``, image name), or as (key, image id) with ``by_id``."""
    rows = parse_records(records)
    pairs = image_id_rows(rows) if by_id else image_pair_rows(rows).withColumnRenamed("key_id", "key")
    return _records(pairs.withColumnRenamed("topic", "source"), value=F.col("image_id" if by_id else "image"), topic=F.lit(topic))


def start_publishing(
    rows: DataFrame, target: str, checkpoint_dir: str, trigger: dict | None = None, name: str | None = None, kafka: bool = False
) -> StreamingQuery:
    """Publish a stream of records to the folder ``target``, or with ``kafka`` to the topics of those servers."""
    if kafka:
        writer = rows.select("topic", "key", "value").writeStream.format("kafka").option("kafka.bootstrap.servers", target)
    else:
        writer = rows.writeStream.format("parquet").option("path", target).partitionBy("topic")
    writer = writer.queryName(name) if name else writer
    return writer.option("checkpointLocation", checkpoint_dir).outputMode("append").trigger(**(trigger or {"availableNow": True})).start()


def _starter(build: Callable[..., DataFrame], *options) -> Callable[..., StreamingQuery]:
    def start(records: DataFrame, target: str, checkpoint_dir: str, **kw) -> StreamingQuery:
        return start_publishing(build(dedupe_stream(records), *options), target, checkpoint_dir, **kw)

    return start


publish_containers = _starter(entity_records, CONTAINERS)
publish_networks = _starter(entity_records, NETWORKS)
publish_volumes = _starter(entity_records, VOLUMES, False)
publish_images = _starter(image_records)
publish_image_ids = _starter(image_records, True)


def publish_mounts(published: DataFrame, target: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Publish the mounts of containers that another stream publishes (see ``subscribe``)."""
    return start_publishing(mount_records(published), target, checkpoint_dir, **kw)


def subscribe(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the records that another query publishes to ``folder``; its log says which files count."""
    reader = spark.readStream.schema(PUBLISHED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_published(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    """All records published to ``folder`` so far for ``topic``, each once."""
    return spark.read.schema(PUBLISHED).parquet(folder).where(F.col("topic") == topic)
