"""Typed, keyed inventory tables: containers, networks and the mount history.

A table is a folder of Parquet files:

* ``_definition/`` holds an empty Parquet file whose schema is the table's
  declared schema, with the primary key recorded in column metadata. It is
  written once by ``create_table`` and never changes.
* ``batch_id=<n>/attempt=<id>/`` holds the rows written by one attempt at
  batch ``n``. Nothing is ever replaced or deleted: a retried batch writes a
  new attempt with the same rows, and readers fold attempts together, so a
  retry leaves the table's content as it was.

Latest-row tables (containers, networks) keep their ordering columns, so
reading the table folds all batches with the same ``max_by`` as the batch
job: the newest observation per key wins, whichever batch brought it, and
replaying any batch changes nothing. The mount history table is keyed by a
uid derived from the observation's position, so a replayed observation lands
on the row it already has and reading keeps one row per uid.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.functions import json as J
from fleetscope.operators.latest import latest_by
from fleetscope.operators.snapshots import ENTITY, explode_children, explode_snapshot
from fleetscope.plans.common import (
    CONTAINER_SNAPSHOTS,
    NETWORK_SNAPSHOTS,
    e_bool,
    e_double,
    e_text,
    entities,
    read_dump,
)
from fleetscope.plans.containers import MOUNT_COLUMNS, mount_rows
from fleetscope.functions.decode import decode_container, decode_network
from fleetscope.schemas import CONTAINER, NETWORK, RECORD_ID
from fleetscope.sources.topics import dedupe

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
ORDER = ["observed_at", "source_partition", "source_offset", "source_pos"]


@dataclass(frozen=True)
class TableSpec:
    """A declared table: its name, typed schema, primary key and merge rule."""

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...]
    # Columns whose greatest value marks the newest row of a key; empty for
    # history tables, where every key is written once.
    order: tuple[str, ...] = ()
    # Builds the nested columns from the raw ``entity`` of the rows that won,
    # so losing observations are never decoded.
    decode: Callable[[DataFrame], DataFrame] | None = None

    def definition(self) -> T.StructType:
        """The schema with key columns marked in their metadata."""
        fields = []
        for f in self.schema.fields:
            meta = dict(f.metadata or {})
            if f.name in self.primary_key:
                meta["primary_key_position"] = self.primary_key.index(f.name)
            fields.append(T.StructField(f.name, f.dataType, f.nullable, meta))
        return T.StructType(fields)


def _observation_fields() -> list[T.StructField]:
    return [
        T.StructField("observed_at", T.TimestampType()),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
        T.StructField("source_pos", T.IntegerType()),
    ]


def _container_table_schema() -> T.StructType:
    nested = {f.name: f for f in CONTAINER.fields}
    fields = [
        T.StructField("macaddress", T.StringType(), False),
        T.StructField("id", T.StringType(), False),
        T.StructField("image", T.StringType()),
        T.StructField("image_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("created", T.DoubleType()),
        T.StructField("command", T.StringType()),
        T.StructField("status", T.StringType()),
        nested["names"],
        nested["ports"],
        nested["labels"],
        nested["hostConfig"],
        nested["networkSettings"],
        nested["mounts"],
    ]
    return T.StructType(fields + _observation_fields())


def _network_table_schema() -> T.StructType:
    nested = {f.name: f for f in NETWORK.fields}
    fields = [
        T.StructField("macaddress", T.StringType(), False),
        T.StructField("id", T.StringType(), False),
        T.StructField("name", T.StringType()),
        T.StructField("driver", T.StringType()),
        T.StructField("scope", T.StringType()),
        T.StructField("internal", T.BooleanType()),
        T.StructField("attachable", T.BooleanType()),
        T.StructField("enable_ipv6", T.BooleanType()),
        T.StructField("attached", T.IntegerType()),
        nested["labels"],
        nested["ipam"],
        nested["containers"],
        nested["options"],
    ]
    return T.StructType(fields + _observation_fields())


def _mount_table_schema() -> T.StructType:
    types = {
        "partition": T.IntegerType(),
        "offset": T.LongType(),
        "pos": T.IntegerType(),
        "mount_pos": T.IntegerType(),
        "rw": T.BooleanType(),
    }
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c in MOUNT_COLUMNS])


# ---------------------------------------------------------------- rows of each table


def _position_columns() -> list:
    return [
        F.col("timestamp").alias("observed_at"),
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("pos").alias("source_pos"),
    ]


def container_table_rows(obs: DataFrame) -> DataFrame:
    """Container table candidates: scalar columns, arrival position and the raw ``entity``."""
    e = F.col(ENTITY)
    return obs.select(
        F.col("key").alias("macaddress"),
        e_text("id").alias("id"),
        e_text("image").alias("image"),
        e_text("imageId").alias("image_id"),
        e_text("state").alias("state"),
        e_double("created").alias("created"),
        J.text_of(e, "command").alias("command"),
        J.text_of(e, "status").alias("status"),
        *_position_columns(),
        e,
    ).where("macaddress IS NOT NULL AND id IS NOT NULL")


def decode_container_rows(rows: DataFrame) -> DataFrame:
    """Replace ``entity`` by the container's nested fields in their declared types."""
    typed = decode_container(F.col(ENTITY), F.col("macaddress"))
    nested = ["names", "ports", "labels", "hostConfig", "networkSettings", "mounts"]
    return rows.select("*", *[typed[n].alias(n) for n in nested]).drop(ENTITY)


def network_table_rows(obs: DataFrame) -> DataFrame:
    """Network table candidates: scalar columns, arrival position and the raw ``entity``."""
    e = F.col(ENTITY)
    return obs.select(
        F.col("key").alias("macaddress"),
        e_text("id").alias("id"),
        e_text("name").alias("name"),
        e_text("driver").alias("driver"),
        e_text("scope").alias("scope"),
        e_bool("internal").alias("internal"),
        e_bool("attachable").alias("attachable"),
        e_bool("enableIPv6").alias("enable_ipv6"),
        J.object_size(J.field(e, "containers")).alias("attached"),
        *_position_columns(),
        e,
    ).where("macaddress IS NOT NULL AND id IS NOT NULL")


def decode_network_rows(rows: DataFrame) -> DataFrame:
    """Replace ``entity`` by the network's nested fields: labels, IPAM, attached containers, options."""
    typed = decode_network(F.col(ENTITY), F.col("macaddress"))
    nested = ["labels", "ipam", "containers", "options"]
    return rows.select("*", *[typed[n].alias(n) for n in nested]).drop(ENTITY)


CONTAINER_TABLE = TableSpec(
    "container_details", _container_table_schema(), ("macaddress", "id"), tuple(ORDER), decode_container_rows
)
NETWORK_TABLE = TableSpec(
    "network_details", _network_table_schema(), ("macaddress", "id"), tuple(ORDER), decode_network_rows
)
MOUNT_TABLE = TableSpec("container_to_mount", _mount_table_schema(), ("macaddress", "container_id", "uid"))

TABLES = [CONTAINER_TABLE, NETWORK_TABLE, MOUNT_TABLE]


# ---------------------------------------------------------------- table folders


def _definition_path(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_definition"


def create_table(spark: SparkSession, spec: TableSpec, table_dir: str) -> None:
    """Write the table's definition and a first batch without rows if they are missing.

    An existing table is left alone.
    """
    empty = spark.createDataFrame([], spec.definition())
    empty.coalesce(1).write.mode("ignore").parquet(_definition_path(table_dir))
    rows = spark.createDataFrame([], spec.schema)
    rows.coalesce(1).write.mode("ignore").parquet(f"{table_dir.rstrip('/')}/{BATCH_COLUMN}=-1/{ATTEMPT_COLUMN}=created")


def _read_batches(spark: SparkSession, spec: TableSpec, table_dir: str) -> DataFrame:
    """The rows of every attempt at every batch."""
    base = table_dir.rstrip("/")
    return spark.read.schema(spec.schema).option("basePath", base).parquet(f"{base}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*")


def table_definition(spark: SparkSession, table_dir: str) -> T.StructType:
    """The declared schema stored with a table, primary key in column metadata."""
    return spark.read.parquet(_definition_path(table_dir)).schema


def write_batch(spec: TableSpec, table_dir: str, rows: DataFrame, batch_id: int) -> None:
    """Write one attempt at batch ``batch_id`` into a new folder of its own."""
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
    rows.select(*cols).write.parquet(attempt_path(table_dir, batch_id))


def attempt_path(folder: str, batch_id: int) -> str:
    """A new, unique folder for one attempt at batch ``batch_id`` under ``folder``."""
    return f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}=a{uuid.uuid4().hex}"


def read_table(spark: SparkSession, spec: TableSpec, table_dir: str) -> DataFrame:
    """The table's current content: one row per primary key."""
    raw = _read_batches(spark, spec, table_dir).select(*spec.schema.fieldNames())
    if spec.order:
        return newest_rows(spec, raw)
    # History rows are keyed by a uid derived from their source position, so a
    # replayed observation or a repeated attempt is an identical row and
    # collapses here.
    return raw.distinct()


def compact_table(spark: SparkSession, spec: TableSpec, table_dir: str, target_dir: str) -> None:
    """Write the table's content as a new table at ``target_dir``, in one batch, so that reads scan only that.

    The old table stays as it is. Streams and batch jobs that write to it should be stopped
    first, and go on with the new folder; as they keep their checkpoints and batches only add
    rows, nothing is lost or counted twice.
    """
    content = read_table(spark, spec, table_dir)
    create_table(spark, spec, target_dir)
    write_batch(spec, target_dir, content, 0)


def save_as_table(spark: SparkSession, spec: TableSpec, table_dir: str, name: str, buckets: int = 64) -> None:
    """Create the catalogue table ``name`` with the present content, if there is none of that name.

    Rows are bucketed by host and by container or network, so counting or joining by these
    needs no shuffle. A table of about 100 GB wants some 1,000 buckets.
    """
    keys = list(spec.primary_key[:2])
    rows = read_table(spark, spec, table_dir).repartition(buckets, *keys)
    rows.write.mode("ignore").bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(name)


def upsert(spark: SparkSession, spec: TableSpec, table_dir: str, rows: DataFrame, batch_id: int) -> None:
    """Create the table if missing and upsert ``rows`` as batch ``batch_id``.

    For latest-row tables ``rows`` are candidates (see ``container_table_rows``):
    only the newest per key is kept and decoded, so a batch folder never holds
    more than one row per key.
    """
    create_table(spark, spec, table_dir)
    if spec.order:
        rows = newest_candidates(spec, rows)
    write_batch(spec, table_dir, rows, batch_id)


def newest_candidates(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """The newest candidate row per primary key, with its nested columns decoded."""
    latest = newest_rows(spec, rows)
    return spec.decode(latest) if spec.decode else latest


def newest_rows(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """The newest of ``rows`` per primary key, in all of their columns."""
    keys = list(spec.primary_key)
    return latest_by(rows, keys, list(spec.order), [c for c in rows.columns if c not in keys])


# ---------------------------------------------------------------- queries


def container_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The container table's scalar columns: latest reported row per (host, container id).

    Candidates and newest-row rule are those of the maintained table. The raw entity is left
    out, as nested fields are not returned.
    """
    rows = container_table_rows(entities(spark, source_dir, CONTAINER_SNAPSHOTS)).drop(ENTITY)
    return newest_rows(CONTAINER_TABLE, rows).select("macaddress", "id", "image", "image_id", "state", "created", "observed_at")


def network_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The network table's scalar columns: latest reported row per (host, network id), as in the maintained table."""
    rows = network_table_rows(entities(spark, source_dir, NETWORK_SNAPSHOTS)).drop(ENTITY)
    return newest_rows(NETWORK_TABLE, rows).select(
        "macaddress", "id", "name", "driver", "scope", "internal", "attachable", "attached", "observed_at"
    )


def mount_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every mount observation of the container snapshots, once, keyed by a stable uid."""
    rows = mount_rows(entities(spark, source_dir, CONTAINER_SNAPSHOTS), ["topic", "partition", "offset", "pos"])
    return dedupe(rows).select(*MOUNT_COLUMNS)


def maintain_tables(spark: SparkSession, source_dir: str, tables_dir: str, batch_id: int) -> None:
    """Upsert the three tables from the snapshot dumps in ``source_dir`` as one batch."""
    base = tables_dir.rstrip("/")
    containers = entities(spark, source_dir, CONTAINER_SNAPSHOTS)
    upsert(spark, CONTAINER_TABLE, f"{base}/{CONTAINER_TABLE.name}", container_table_rows(containers), batch_id)
    networks = entities(spark, source_dir, NETWORK_SNAPSHOTS)
    upsert(spark, NETWORK_TABLE, f"{base}/{NETWORK_TABLE.name}", network_table_rows(networks), batch_id)
    upsert(spark, MOUNT_TABLE, f"{base}/{MOUNT_TABLE.name}", mount_table(spark, source_dir), batch_id)


def table_definitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The declared tables column by column, with how often the dumps fill each column.

    One row per (table, column): declared type, primary key position, and
    ``observed``: how many entities of the source dumps carry that field with
    a non-null value (NULL for derived columns). Computed before any table
    row is written, so a team can check the declarations against the data.
    """
    defs = []
    for spec in TABLES:
        for f in spec.definition().fields:
            pk = f.metadata.get("primary_key_position")
            defs.append((spec.name, f.name, f.dataType.simpleString(), pk))
    defs_df = spark.createDataFrame(defs, "table string, column string, type string, key_position int")

    source_field = {"image_id": "imageId", "enable_ipv6": "enableIPv6"}

    def present_fields(obs: DataFrame, table: str, positions: list[str], *added: Column) -> DataFrame:
        m = J.as_object(F.col(ENTITY))
        keys = F.concat(F.map_keys(F.map_filter(m, lambda _k, v: ~F.is_variant_null(v))), *added)
        fields = dedupe(obs.select(*RECORD_ID, *positions, F.array_sort(keys).alias("fields")))
        return fields.select(F.explode("fields").alias("field")).groupBy("field").agg(
            F.count(F.lit(1)).alias("observed")
        ).withColumn("table", F.lit(table))

    containers = explode_snapshot(read_dump(spark, source_dir, CONTAINER_SNAPSHOTS))
    networks = explode_snapshot(read_dump(spark, source_dir, NETWORK_SNAPSHOTS))
    mounts = explode_children(containers, ENTITY, "mounts", "mount_pos", "mount").select(
        *RECORD_ID, "pos", "mount_pos", e_text("id").isNotNull().alias("owned"), F.col("mount").alias(ENTITY)
    )
    owner = F.when(F.col("owned"), F.array(F.lit("container_id"))).otherwise(F.array().cast("array<string>"))
    seen = (
        present_fields(containers, CONTAINER_TABLE.name, ["pos"])
        .unionByName(present_fields(networks, NETWORK_TABLE.name, ["pos"]))
        .unionByName(present_fields(mounts, MOUNT_TABLE.name, ["pos", "mount_pos"], owner))
    )
    mapping = spark.createDataFrame(
        [(c, f) for c, f in source_field.items()], "column string, field string"
    )
    with_field = defs_df.join(F.broadcast(mapping), "column", "left").withColumn(
        "field", F.coalesce("field", "column")
    )
    return with_field.join(seen, ["table", "field"], "left").select(
        "table", "column", "type", "key_position", "observed"
    )
