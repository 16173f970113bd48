"""Reading topics: stored dumps and live streams, always with the envelope schema.

A topic record is ``(topic, partition, offset, timestamp, key, value)``. Dumps
are Parquet (or JSON lines) files of such records; live topics come from
Spark's Kafka source. The schema is always declared, never inferred.

Topics deliver at least once, so one record may be present several times.
Copies are identical in every column, so a hash ``distinct()`` on the columns
a job keeps removes them exactly; it is placed after projection (see
``dedupe``) so that only the columns a job needs are shuffled, and map-side
partial aggregation collapses copies before the shuffle even when one record
is copied very many times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.schemas import ENVELOPE, ENVELOPE_COLUMNS


def _keep_repeated_names(spark: SparkSession) -> None:
    """Let a JSON object repeat a field name (the last one counts); otherwise its whole record would be lost."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a stored topic dump (a file or folder) with the envelope schema."""
    _keep_repeated_names(spark)
    return spark.read.schema(ENVELOPE).format(fmt).load(path).select(*ENVELOPE_COLUMNS)


def read_topic_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream topic records as files land in ``path`` (Structured Streaming file source)."""
    _keep_repeated_names(spark)
    reader = spark.readStream.schema(ENVELOPE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path).select(*ENVELOPE_COLUMNS)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    streaming: bool = True,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to a Kafka topic of string keys and values, as envelope rows.

    Needs the spark-sql-kafka connector on the classpath.
    """
    src = spark.readStream if streaming else spark.read
    raw = (
        src.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return kafka_to_envelope(raw)


def kafka_to_envelope(raw: DataFrame) -> DataFrame:
    """Rows of Spark's Kafka source (binary key and value) as envelope rows of text."""
    return raw.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp").alias("timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def dedupe(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries from rows derived from topic records.

    ``df`` must carry the record id (``topic``, ``partition``, ``offset``) and,
    for rows exploded from one record, their position columns, so that two
    different rows never compare equal. Copies of a record then yield
    identical rows and a hash aggregate keeps one of each.
    """
    return df.distinct()


def dedupe_records(df: DataFrame) -> DataFrame:
    """One row per topic record: repeated deliveries of a record collapse."""
    return df.distinct()
