"""Keyed tables: declared definitions, idempotent upserts, replays that change nothing."""

import uuid

from pyspark.sql import functions as F

from fleetscope.operators.snapshots import explode_snapshot
from fleetscope.plans import containers, tables
from fleetscope.plans.tables import CONTAINER_TABLE, MOUNT_TABLE
from fleetscope.schemas import ENVELOPE
from fleetscope.sources.topics import read_topic
from helpers import dump, empty_dumps


def _content(df):
    cols = ["macaddress", "id", "image", "state", "observed_at"]
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_definition_keeps_primary_key(spark, scratch):
    tables.create_table(spark, CONTAINER_TABLE, f"{scratch}/c")
    tables.create_table(spark, CONTAINER_TABLE, f"{scratch}/c")
    schema = tables.table_definition(spark, f"{scratch}/c")
    keys = {f.name: f.metadata.get("primary_key_position") for f in schema.fields if "primary_key_position" in f.metadata}
    assert keys == {"macaddress": 0, "id": 1}
    assert schema["ports"].dataType.elementType["privatePort"].dataType.typeName() == "double"
    assert schema["networkSettings"].dataType.typeName() == "map"


def test_upsert_replay_and_order(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    recs = read_topic(spark, f"{source}/container_snapshots.parquet")
    first = recs.where(F.col("offset") % 2 == 0)
    second = recs.where(F.col("offset") % 2 == 1)
    table = f"{scratch}/containers"
    # Later records land first: the newest row per key must still win.
    tables.upsert(spark, CONTAINER_TABLE, table, tables.container_table_rows(explode_snapshot(second)), 0)
    tables.upsert(spark, CONTAINER_TABLE, table, tables.container_table_rows(explode_snapshot(first)), 1)
    once = _content(tables.read_table(spark, CONTAINER_TABLE, table))
    assert once == _content(tables.container_table(spark, source))
    # Retrying a batch and replaying all input as a new batch change nothing.
    tables.upsert(spark, CONTAINER_TABLE, table, tables.container_table_rows(explode_snapshot(first)), 1)
    tables.upsert(spark, CONTAINER_TABLE, table, tables.container_table_rows(explode_snapshot(recs)), 2)
    assert _content(tables.read_table(spark, CONTAINER_TABLE, table)) == once
    nested = tables.read_table(spark, CONTAINER_TABLE, table).where("size(mounts) > 0").first()
    assert nested is not None and nested.mounts[0]["source"] is not None


def test_mount_history_replay_adds_no_rows(spark, scratch, tmp_path):
    folder = str(tmp_path)
    empty_dumps(spark, folder, except_=("container_snapshots",))
    dump(spark, folder, "container_snapshots", [
        (0, 0, "h", '[{"id":"a","mounts":[{"source":"/x"},{"source":"/x"}]}]'),
        (0, 0, "h", '[{"id":"a","mounts":[{"source":"/x"},{"source":"/x"}]}]'),
    ])
    table = f"{scratch}/mounts"
    for batch in (0, 0, 1):
        tables.upsert(spark, MOUNT_TABLE, table, tables.mount_table(spark, folder), batch)
    got = tables.read_table(spark, MOUNT_TABLE, table).collect()
    assert len(got) == 2 and len({r.uid for r in got}) == 2


def test_compaction_writes_the_content_to_a_new_table(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    recs = read_topic(spark, f"{source}/container_snapshots.parquet")
    old, new = f"{scratch}/old", f"{scratch}/new"
    for i in range(3):
        part = recs.where(F.col("partition") % 3 == i)
        tables.upsert(spark, CONTAINER_TABLE, old, tables.container_table_rows(explode_snapshot(part)), i)
    before = _content(tables.read_table(spark, CONTAINER_TABLE, old))
    tables.compact_table(spark, CONTAINER_TABLE, old, new)
    assert tables._read_batches(spark, CONTAINER_TABLE, new).count() == len(before)
    # Replaying everything changes neither table.
    tables.upsert(spark, CONTAINER_TABLE, new, tables.container_table_rows(explode_snapshot(recs)), 0)
    for table in (old, new):
        assert _content(tables.read_table(spark, CONTAINER_TABLE, table)) == before
    assert before == _content(tables.container_table(spark, source))


def _one_container(spark, host: str, at: int):
    records = spark.createDataFrame([("t", 0, at, None, host, '[{"id": "c"}]')], ENVELOPE)
    records = records.withColumn("timestamp", F.timestamp_seconds(F.lit(at)))
    return tables.container_table_rows(explode_snapshot(records))


def test_rows_written_after_a_compaction_are_read(spark, scratch):
    table = f"{scratch}/containers"
    tables.create_table(spark, CONTAINER_TABLE, table)
    assert tables.read_table(spark, CONTAINER_TABLE, table).count() == 0
    for host, batch in (("a", 4), ("b", 5)):
        tables.upsert(spark, CONTAINER_TABLE, table, _one_container(spark, host, batch), batch)
    tables.compact_table(spark, CONTAINER_TABLE, table, f"{scratch}/compact")
    tables.upsert(spark, CONTAINER_TABLE, f"{scratch}/compact", _one_container(spark, "c", 6), 0)
    hosts = tables.read_table(spark, CONTAINER_TABLE, f"{scratch}/compact").select("macaddress").collect()
    assert sorted(row[0] for row in hosts) == ["a", "b", "c"]


def test_catalogue_tables_keep_types_and_need_no_shuffle(spark, scratch, data_dir):
    name = f"mounts_{uuid.uuid4().hex}"
    source = f"{data_dir}/sf0.001"
    tables.upsert(spark, MOUNT_TABLE, f"{scratch}/m", tables.mount_table(spark, source), 0)
    tables.save_as_table(spark, MOUNT_TABLE, f"{scratch}/m", name, buckets=4)
    counts = spark.table(name).groupBy("macaddress", "container_id").count()
    assert "Exchange" not in counts._jdf.queryExecution().executedPlan().toString()
    assert counts.agg(F.sum("count")).first()[0] == tables.mount_table(spark, source).count()

    containers = explode_snapshot(read_topic(spark, f"{source}/container_snapshots.parquet"))
    tables.upsert(spark, CONTAINER_TABLE, f"{scratch}/c", tables.container_table_rows(containers), 0)
    for _ in range(2):
        tables.save_as_table(spark, CONTAINER_TABLE, f"{scratch}/c", f"{name}_of", buckets=2)
    ports = spark.sql(f"SELECT macaddress, p.privatePort AS port FROM {name}_of LATERAL VIEW explode(ports) AS p")
    assert dict(ports.dtypes)["port"] == "double" and ports.where("port > 0").count() > 0
    assert spark.table(f"{name}_of").count() == tables.container_table(spark, source).count()
