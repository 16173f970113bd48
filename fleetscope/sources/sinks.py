"""Writing results: keyed records to folders or topics, counts as 8-byte values.

Folder sinks write Parquet by default and never replace or delete existing
files: a whole result goes to a new folder, topic pairs are appended. Streaming jobs write through checkpointed sinks (see
``fleetscope.streaming``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.keys import long_to_be_bytes


def write_folder(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> None:
    """Write a result to a folder."""
    df.write.mode(mode).format(fmt).save(path)


def keyed_text(df: DataFrame, key: str, value: str) -> DataFrame:
    """Project rows to the (key, value) string pairs a topic carries."""
    return df.select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))


def counts_as_bytes(df: DataFrame, key: str = "image", count: str = "count") -> DataFrame:
    """Counts as topic pairs: the key text and the count as 8 big-endian bytes."""
    return df.select(F.col(key).alias("key"), long_to_be_bytes(F.col(count)).alias("value"))


def write_topic(df: DataFrame, target: str, topic: str | None = None, fmt: str = "parquet") -> None:
    """Append (key, value) pairs to a topic: a Kafka topic when ``topic`` is given
    (``target`` is then the bootstrap servers), else a folder of ``fmt`` files.
    """
    pairs = df.select("key", "value")
    if topic is not None:
        write_kafka(pairs, target, topic)
    else:
        pairs.write.mode("append").format(fmt).save(target)


def write_counts(counts: DataFrame, target: str, topic: str | None = None, key: str = "image") -> None:
    """Publish counts as (key text, 8-byte big-endian count) pairs to a folder or Kafka topic."""
    write_topic(counts_as_bytes(counts, key), target, topic)


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Append (key, value) pairs to a Kafka topic in batch.

    Needs the spark-sql-kafka connector on the classpath.
    """
    (
        df.select("key", "value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
