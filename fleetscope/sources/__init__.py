"""Sources and sinks: topic dumps, live topics, folders and count topics."""

from fleetscope.sources.sinks import (
    counts_as_bytes,
    keyed_text,
    write_counts,
    write_folder,
    write_kafka,
    write_topic,
)
from fleetscope.sources.topics import (
    dedupe,
    dedupe_records,
    kafka_to_envelope,
    read_kafka,
    read_topic,
    read_topic_stream,
)

__all__ = [
    "counts_as_bytes",
    "dedupe",
    "dedupe_records",
    "kafka_to_envelope",
    "keyed_text",
    "read_kafka",
    "read_topic",
    "read_topic_stream",
    "write_folder",
    "write_counts",
    "write_kafka",
    "write_topic",
]
