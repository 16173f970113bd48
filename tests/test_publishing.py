"""Published streams: every record once after stops and restarts, and mounts split from published containers."""

import json

from pyspark.sql import functions as F

from fleetscope.plans import containers, records
from fleetscope.sources.topics import read_topic_stream
from fleetscope.streaming import publishing
from helpers import write_records


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def published(spark, folder, topic):
    rows = publishing.read_published(spark, folder, topic).collect()
    return sorted((r.partition, r.offset, r.pos, r.mount_pos, r.key, r.value) for r in rows)


def test_pairs_survive_stops_and_copies(spark, scratch):
    batches = [
        [(0, 0, "h1", '[{"id":"a","x":1},5,{"id":"b","macaddress":"old"}]'), (0, 1, "h1", "[{]")],
        [(0, 0, "h1", '[{"id":"a","x":1},5,{"id":"b","macaddress":"old"}]'), (0, 2, None, '[{"id":"c","macaddress":"old"}]'), (0, 3, "h2", "[]")],
    ]
    for i, rows in enumerate(batches):
        write_records(spark, f"{scratch}/in/b={i}", rows)
        stream = read_topic_stream(spark, f"{scratch}/in/b=*", max_files_per_trigger=1)
        run(publishing.publish_containers(stream, f"{scratch}/out", f"{scratch}/cp"))
    got = [(*row[:5], json.loads(row[5])) for row in published(spark, f"{scratch}/out", publishing.CONTAINERS)]
    assert got == [
        (0, 0, 0, None, "h1", {"id": "a", "x": 1, "macaddress": "h1"}),
        (0, 0, 2, None, "h1", {"id": "b", "macaddress": "h1"}),
        (0, 2, 0, None, None, {"id": "c"}),
    ]
    rejects = publishing.read_published(spark, f"{scratch}/out", publishing.CONTAINERS + publishing.REJECTS)
    assert sorted((r.offset, r.value) for r in rejects.collect()) == [(0, "5"), (1, "[{]")]


def test_mounts_of_the_chain_are_those_of_the_batch(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    dump = spark.read.parquet(f"{source}/container_snapshots.parquet")
    for i in range(2):
        dump.where(F.col("offset") % 2 == i).repartition(3).write.parquet(f"{scratch}/in/b={i}")
        run(publishing.publish_containers(read_topic_stream(spark, f"{scratch}/in/b=*", max_files_per_trigger=2), f"{scratch}/c", f"{scratch}/c-cp"))
        run(publishing.publish_mounts(publishing.subscribe(spark, f"{scratch}/c", max_files_per_trigger=3), f"{scratch}/m", f"{scratch}/m-cp"))
    columns = ["macaddress", "container_id", "uid", "source", "destination"]
    sent = publishing.read_published(spark, f"{scratch}/m", publishing.MOUNTS)
    got = sent.select(F.from_json("value", ", ".join(f"{c} string" for c in columns)).alias("v"), "key", "uid")
    want = containers.container_mounts(spark, source).select(*columns)
    found = got.where("key <=> v.macaddress AND uid = v.uid").select("v.*")
    assert sent.count() == want.count() > 0
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0


def test_image_pairs_are_those_of_the_batch(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    spark.read.parquet(f"{source}/container_records.parquet").repartition(2).write.parquet(f"{scratch}/in/b=0")
    for start, batch, key, value in (
        (publishing.publish_images, records.container_image, "key_id", "image"),
        (publishing.publish_image_ids, records.container_image_id, "key", "image_id"),
    ):
        run(start(read_topic_stream(spark, f"{scratch}/in/b=*"), f"{scratch}/{value}", f"{scratch}/{value}-cp"))
        got = publishing.read_published(spark, f"{scratch}/{value}", publishing.IMAGES).select("partition", "offset", "key", "value")
        want = batch(spark, source).select("partition", "offset", key, value)
        assert got.count() == want.count() and got.exceptAll(want).count() == 0
