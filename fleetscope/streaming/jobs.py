"""Continuous versions of the inventory jobs, on Structured Streaming.

Every job takes a streaming DataFrame of topic records (see
``fleetscope.sources.read_topic_stream`` or ``read_kafka``), applies the same
DataFrame functions as the batch jobs, and writes through a checkpointed
sink, so a stopped job resumes where it left off and no record is lost or
written twice:

* Splits write each micro-batch to a new folder
  ``<output>/batch_id=<n>/attempt=<id>``, and their rejects the same way to a
  folder of their own; a finished attempt is then logged in ``_commits``.
  Nothing is replaced or deleted; if a batch is retried, ``read_batches``
  keeps one committed attempt per query and batch. Pair projections use Spark's
  exactly-once file sink.
* Running counts keep one total per key in the state store and emit, per
  micro-batch, the new total of every key the batch changed.
* Latest-row tables keep the newest row per key in the state store
  (``max_by`` over the arrival order) and upsert the changed keys into the
  table folder as one batch, see ``fleetscope.plans.tables``.

Repeated deliveries are removed with a streaming dedupe on the record id.
The dedupe is exact however late a record arrives, so its state never expires.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.operators.latest import latest_by
from fleetscope.operators.snapshots import explode_snapshot, parse_fields, parse_records
from fleetscope.plans.common import e_text
from fleetscope.plans.containers import container_detail_rows, mount_rows
from fleetscope.plans.ingest import snapshot_reject_rows
from fleetscope.plans.networks import network_detail_rows
from fleetscope.plans.records import image_id_rows, image_pair_rows, record_reject_rows
from fleetscope.plans.tables import (
    ATTEMPT_COLUMN,
    BATCH_COLUMN,
    CONTAINER_TABLE,
    MOUNT_TABLE,
    NETWORK_TABLE,
    TableSpec,
    attempt_path,
    container_table_rows,
    create_table,
    network_table_rows,
    write_batch,
)
from fleetscope.plans.volumes import volume_rows
from fleetscope.schemas import RECORD_ID
from fleetscope.sources.sinks import counts_as_bytes, write_kafka

# Keyword arguments of ``DataStreamWriter.trigger``, such as
# ``{"availableNow": True}`` or ``{"processingTime": "1 minute"}``.
Trigger = dict


def dedupe_stream(records: DataFrame) -> DataFrame:
    """Drop repeated deliveries of a record (same topic, partition, offset)."""
    return records.dropDuplicates(RECORD_ID)


def write_attempt(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one attempt at batch ``batch_id`` and then record it in ``folder/_commits``.

    The commit row is appended only after the data write has finished, so a
    reader that keeps committed attempts never sees a half-written one. A
    crash before the commit row leaves an attempt nobody reads, and the
    stream retries the batch as a new attempt.
    """
    path = attempt_path(folder, batch_id)
    df.write.parquet(path)
    attempt = path.rsplit("=", 1)[1]
    # The id of the streaming query stays the same when it restarts from its checkpoint.
    query = df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    commit = df.sparkSession.createDataFrame([(query, batch_id, attempt)], COMMIT)
    commit.coalesce(1).write.mode("append").parquet(_commits_path(folder))


COMMIT = f"query string, {BATCH_COLUMN} bigint, {ATTEMPT_COLUMN} string"


def _commits_path(folder: str) -> str:
    return f"{folder.rstrip('/')}/_commits"


def _start(df: DataFrame, sink, checkpoint_dir: str, trigger: Trigger | None, name: str | None) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint_dir)
    writer = sink(writer)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def _read_attempts(spark: SparkSession, folder: str, schema) -> DataFrame:
    base = folder.rstrip("/")
    return (
        spark.read.schema(schema)
        .option("basePath", base)
        .parquet(f"{base}/{BATCH_COLUMN}=*/{ATTEMPT_COLUMN}=*")
    )


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Everything a batch-folder sink has committed so far, one attempt per query and batch.

    A batch is retried with the same input, so any one committed attempt is
    its output; the first by name is kept. Queries with checkpoints of their
    own number their batches alike, so they are told apart. Choosing reads
    only the small commit log.
    """
    raw = _read_attempts(spark, folder, schema)
    commits = spark.read.schema(COMMIT).parquet(_commits_path(folder))
    chosen = commits.groupBy("query", BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return raw.join(chosen, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").select(
        *[f.name for f in schema.fields]
    )


# ---------------------------------------------------------------- splits


def start_split(
    records: DataFrame,
    rows: Callable[[DataFrame], DataFrame],
    output_dir: str,
    rejects_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Split a snapshot stream into entity rows and rejects, each in its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_attempt(rows(explode_snapshot(batch)), output_dir, batch_id)
            write_attempt(snapshot_reject_rows(batch), rejects_dir, batch_id)
        finally:
            batch.unpersist()

    deduped = dedupe_stream(records)
    return _start(deduped, lambda w: w.foreachBatch(write), checkpoint_dir, trigger, name)


def start_container_details(records: DataFrame, output_dir: str, rejects_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous container split: one typed row per container observation."""
    return start_split(records, container_detail_rows, output_dir, rejects_dir, checkpoint_dir, **kw)


def start_network_details(records: DataFrame, output_dir: str, rejects_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous network split: one typed row per network observation."""
    return start_split(records, network_detail_rows, output_dir, rejects_dir, checkpoint_dir, **kw)


def start_volume_details(records: DataFrame, output_dir: str, rejects_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous volume split: the key and the schemaless volume JSON per volume."""
    return start_split(records, volume_rows, output_dir, rejects_dir, checkpoint_dir, **kw)


# ---------------------------------------------------------------- pair projections


def start_pairs(
    records: DataFrame,
    pairs: Callable[[DataFrame], DataFrame],
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Project container records to pairs and append them to a Parquet folder (file sink)."""
    out = pairs(parse_records(dedupe_stream(records)))
    return _start(
        out,
        lambda w: w.format("parquet").option("path", output_dir).outputMode("append"),
        checkpoint_dir,
        trigger,
        name,
    )


def start_container_image(records: DataFrame, output_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous (host_id, image name) pairs from container records."""
    return start_pairs(records, image_pair_rows, output_dir, checkpoint_dir, **kw)


def start_container_image_id(records: DataFrame, output_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous (key, image id) pairs from container records."""
    return start_pairs(records, image_id_rows, output_dir, checkpoint_dir, **kw)


# ---------------------------------------------------------------- running counts


def start_running_counts(
    values: DataFrame,
    key: str,
    output_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    name: str | None = None,
    kafka: tuple[str, str] | None = None,
) -> StreamingQuery:
    """All-time count per ``key`` in the state store; each batch writes the changed totals.

    ``values`` must already be free of repeated deliveries. NULL keys are not
    counted. The partial count runs before the state shuffle, so a popular
    key costs one row per task. With ``kafka=(bootstrap_servers, topic)`` the
    changed totals are also published there as 8-byte big-endian values
    (at least once: a retried batch publishes its totals again).
    """
    counts = values.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"))

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, output_dir, batch_id)
        if kafka:
            write_kafka(counts_as_bytes(batch, key), *kafka)

    return _start(
        counts,
        lambda w: w.outputMode("update").foreachBatch(write),
        checkpoint_dir,
        trigger,
        name,
    )


def latest_totals(spark: SparkSession, output_dir: str, key: str) -> DataFrame:
    """The last total written for each key (totals never decrease, so the greatest)."""
    raw = _read_attempts(spark, output_dir, f"{key} string, count bigint")
    return raw.groupBy(key).agg(F.max("count").alias("count"))


def counts_in_state(spark: SparkSession, checkpoint_dir: str, key: str) -> DataFrame:
    """The totals that a count stream holds in its state store, read from the checkpoint of a stopped stream.

    They are exact as of its last finished batch, also where its output was moved or lost.
    """
    operators = spark.read.format("state-metadata").load(checkpoint_dir).where("operatorName = 'stateStoreSave'")
    counting = operators.agg(F.max("operatorId")).first()[0]
    state = spark.read.format("statestore").option("operatorId", counting).load(checkpoint_dir)
    return state.select(F.col("key")[key].alias(key), F.col("value")["count"].alias("count"))


def start_image_event_counts(records: DataFrame, output_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Running count per image string over the image observation stream."""
    values = dedupe_stream(records).select(F.col("value").alias("image"))
    return start_running_counts(values, "image", output_dir, checkpoint_dir, **kw)


def start_snapshot_image_counts(
    records: DataFrame, field: str, output_dir: str, checkpoint_dir: str, **kw
) -> StreamingQuery:
    """Running count per image name (``field="image"``) or id (``"image_id"``) over container snapshots.

    Snapshots are parsed before the dedupe, whose shuffle then carries only the counted field.
    """
    parsed = parse_fields(records, {"image": "image", "image_id": "imageId"}[field])
    pairs = image_pairs_stream(dedupe_stream(parsed))
    return start_running_counts(pairs.select(field), field, output_dir, checkpoint_dir, **kw)


def image_pairs_stream(records: DataFrame) -> DataFrame:
    """Image name and id per container observation of an already deduplicated stream."""
    obs = explode_snapshot(records)
    return obs.select(e_text("image").alias("image"), e_text("imageId").alias("image_id"))


# ---------------------------------------------------------------- tables


def start_latest_table(
    records: DataFrame,
    rows: Callable[[DataFrame], DataFrame],
    spec: TableSpec,
    table_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Keep the newest row per primary key in state and upsert changed keys each batch.

    Copies of a record carry identical rows, so no dedupe is needed: the
    newest row per key is the same whichever copy arrives.
    """
    spark = records.sparkSession
    create_table(spark, spec, table_dir)
    candidates = rows(explode_snapshot(records))
    keys = list(spec.primary_key)
    values = [c for c in candidates.columns if c not in keys]
    # State holds the newest candidate per key, raw entity included; nested
    # columns are decoded only for the keys a batch changed.
    latest = latest_by(candidates, keys, list(spec.order), values)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(spec, table_dir, spec.decode(batch) if spec.decode else batch, batch_id)

    return _start(latest, lambda w: w.outputMode("update").foreachBatch(write), checkpoint_dir, trigger, name)


def start_container_table(records: DataFrame, table_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous upsert of the container table from container snapshots."""
    return start_latest_table(records, container_table_rows, CONTAINER_TABLE, table_dir, checkpoint_dir, **kw)


def start_network_table(records: DataFrame, table_dir: str, checkpoint_dir: str, **kw) -> StreamingQuery:
    """Continuous upsert of the network table from network snapshots."""
    return start_latest_table(records, network_table_rows, NETWORK_TABLE, table_dir, checkpoint_dir, **kw)


def start_mount_table(
    records: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    trigger: Trigger | None = None,
    name: str | None = None,
    rejects_dir: str | None = None,
) -> StreamingQuery:
    """Continuous append of mount observations from container records into the mount table.

    With ``rejects_dir``, records that are not one JSON object and mount
    elements that are not objects are written there too, with their raw text.
    """
    spark = records.sparkSession
    create_table(spark, MOUNT_TABLE, table_dir)
    deduped = dedupe_stream(records)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            mounts = mount_rows(parse_records(batch), RECORD_ID).withColumn("pos", F.lit(None).cast("int"))
            write_batch(MOUNT_TABLE, table_dir, mounts, batch_id)
            if rejects_dir:
                write_attempt(record_reject_rows(batch), rejects_dir, batch_id)
        finally:
            batch.unpersist()

    return _start(deduped, lambda w: w.foreachBatch(write), checkpoint_dir, trigger, name)


__all__ = [
    "counts_in_state",
    "dedupe_stream",
    "image_pairs_stream",
    "latest_totals",
    "read_batches",
    "start_container_details",
    "start_container_image",
    "start_container_image_id",
    "start_container_table",
    "start_image_event_counts",
    "start_mount_table",
    "start_network_details",
    "start_network_table",
    "start_running_counts",
    "start_snapshot_image_counts",
    "start_volume_details",
    "write_attempt",
]
