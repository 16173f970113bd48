"""Shared plumbing for the inventory jobs: locating dumps and observation frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions import json as J
from fleetscope.operators.snapshots import ENTITY, explode_snapshot, parse_records
from fleetscope.sources.topics import read_topic

# Names of the five topic dumps a source folder holds, one Parquet file each.
CONTAINER_SNAPSHOTS = "container_snapshots"
NETWORK_SNAPSHOTS = "network_snapshots"
VOLUME_SNAPSHOTS = "volume_snapshots"
CONTAINER_RECORDS = "container_records"
IMAGE_EVENTS = "image_events"

ALL_DUMPS = [CONTAINER_SNAPSHOTS, NETWORK_SNAPSHOTS, VOLUME_SNAPSHOTS, CONTAINER_RECORDS, IMAGE_EVENTS]


def dump_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_dump(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read topic dump ``name`` from ``source_dir`` with the envelope schema."""
    return read_topic(spark, dump_path(source_dir, name))


def entities(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Object elements of the array values of snapshot dump ``name`` (see ``explode_snapshot``)."""
    return explode_snapshot(read_dump(spark, source_dir, name))


def records(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Records of dump ``name`` whose value is one JSON object (see ``parse_records``)."""
    return parse_records(read_dump(spark, source_dir, name))


def e_text(name: str):
    """Field ``name`` of the current entity: JSON string as is, number or boolean as text."""
    return J.text_of(F.col(ENTITY), name)


def e_string(name: str):
    """Field ``name`` of the current entity when it is a JSON string, else NULL."""
    return J.string_of(F.col(ENTITY), name)


def e_double(name: str):
    """Field ``name`` of the current entity when it is a JSON number, as a double."""
    return J.double_of(F.col(ENTITY), name)


def e_bool(name: str):
    """Field ``name`` of the current entity when it is JSON true or false."""
    return J.bool_of(F.col(ENTITY), name)
