"""Streaming jobs: restarts from the checkpoint lose and repeat nothing."""

from pyspark.sql import functions as F

from fleetscope.plans import containers, images, tables
from fleetscope.sources.topics import read_topic_stream
from fleetscope.streaming import jobs
from helpers import write_records


def _run(spark, landing, start):
    stream = read_topic_stream(spark, f"{landing}/b=*", max_files_per_trigger=1)
    q = start(stream)
    q.awaitTermination()
    assert q.exception() is None


def test_counts_survive_restart_and_copies_across_batches(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    batches = [
        [(0, 0, "k", "web:1"), (0, 1, "k", "db:1")],
        [(0, 1, "k", "db:1"), (0, 2, "k", "web:1"), (0, 3, None, None)],  # offset 1 again: a copy
        [(0, 4, "k", "web:1"), (1, 0, "k", "")],
    ]
    for i, rows in enumerate(batches):
        write_records(spark, f"{landing}/b={i}", rows)
        # A new run of the job over the same checkpoint after every landing.
        _run(spark, landing, lambda s: jobs.start_image_event_counts(s, out, cp))
    got = sorted(tuple(r) for r in jobs.latest_totals(spark, out, "image").collect())
    assert got == [("", 1), ("db:1", 1), ("web:1", 3)]
    assert sorted(tuple(r) for r in jobs.counts_in_state(spark, cp, "image").collect()) == got


def test_table_stream_equals_batch(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    landing, table, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/cp"
    recs = spark.read.parquet(f"{source}/container_snapshots.parquet")
    parts = [recs.where(F.col("partition") % 3 == i) for i in range(3)]
    for i, p in enumerate(parts):
        p.coalesce(1).write.parquet(f"{landing}/b={i}")
        _run(spark, landing, lambda s: jobs.start_container_table(s, table, cp))
    cols = ["macaddress", "id", "image", "image_id", "state", "created", "observed_at"]
    got = sorted(tuple(r) for r in tables.read_table(spark, tables.CONTAINER_TABLE, table).select(*cols).collect())
    want = sorted(tuple(r) for r in tables.container_table(spark, source).select(*cols).collect())
    assert got == want


def test_split_stream_equals_batch(spark, scratch, data_dir):
    source = f"{data_dir}/sf0.001"
    landing, out, rej, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/rej", f"{scratch}/cp"
    recs = spark.read.parquet(f"{source}/container_snapshots.parquet")
    for i in range(2):
        recs.where(F.col("partition") % 2 == i).coalesce(1).write.parquet(f"{landing}/b={i}")
        _run(spark, landing, lambda s: jobs.start_container_details(s, out, rej, cp))
    batch = containers.container_details(spark, source)
    schema = containers.container_detail_rows(
        __import__("fleetscope.operators.snapshots", fromlist=["x"]).explode_snapshot(recs.limit(0))
    ).schema
    got = jobs.read_batches(spark, out, schema).drop("topic")
    assert got.count() == batch.count()
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_publish_counts_decode(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    counts = {r.image: r["count"] for r in images.count_by_image(spark, source).collect()}
    pub = {r.key: int.from_bytes(bytes(r.value), "big", signed=True) for r in images.publish_image_counts(spark, source).collect()}
    assert pub == counts


def test_retried_batch_reads_once(spark, scratch):
    from fleetscope.plans.tables import attempt_path

    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, v string")
    # An attempt whose commit was never logged (a crash mid-batch) is ignored.
    rows.where("n = 2").write.parquet(attempt_path(f"{scratch}/out", 0))
    for _ in range(2):
        # Two committed attempts at batch 0 (a retry), one at batch 1.
        jobs.write_attempt(rows, f"{scratch}/out", 0)
    jobs.write_attempt(rows.where("n = 1"), f"{scratch}/out", 1)
    got = sorted(tuple(r) for r in jobs.read_batches(spark, f"{scratch}/out", rows.schema).collect())
    assert got == [(1, "a"), (1, "a"), (2, "b")]


def test_mount_stream_quarantines_rejects(spark, scratch, data_dir):
    from fleetscope.plans import records

    source = f"{data_dir}/odd"
    landing, table, rej, cp = f"{scratch}/in", f"{scratch}/table", f"{scratch}/rej", f"{scratch}/cp"
    recs = spark.read.parquet(f"{source}/container_records.parquet")
    for i in range(2):
        recs.where(F.col("partition") % 2 == i).coalesce(1).write.parquet(f"{landing}/b={i}")
        _run(spark, landing, lambda s: jobs.start_mount_table(s, table, cp, rejects_dir=rej))
    schema = "topic string, partition int, offset bigint, mount_pos int, kind string, raw string"
    got = jobs.read_batches(spark, rej, spark.createDataFrame([], schema).schema)
    want = records.record_rejects(spark, source)
    cols = ["partition", "offset", "mount_pos", "kind"]
    assert sorted(map(tuple, got.select(*cols).collect()), key=str) == sorted(
        map(tuple, want.select(*cols).collect()), key=str
    )


def test_restarted_count_emits_only_changed_images(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    write_records(spark, f"{landing}/b=0", [(0, 0, "k", "web:1"), (0, 1, "k", "db:1")])
    _run(spark, landing, lambda s: jobs.start_image_event_counts(s, out, cp))
    write_records(spark, f"{landing}/b=1", [(0, 2, "k", "web:1")])
    _run(spark, landing, lambda s: jobs.start_image_event_counts(s, out, cp))
    raw = spark.read.option("basePath", out).parquet(f"{out}/batch_id=*/attempt=*")
    last = raw.agg(F.max("batch_id")).first()[0]
    assert [tuple(r) for r in raw.where(F.col("batch_id") == last).select("image", "count").collect()] == [("web:1", 2)]


def test_late_records_count_and_copies_across_batches_do_not(spark, scratch):
    landing, out, cp = f"{scratch}/in", f"{scratch}/out", f"{scratch}/cp"
    batches = [
        [(0, 0, "k", "web:1", 0), (0, 1, "k", "db:1", 60)],
        [(0, 1, "k", "db:1", 60), (0, 2, "k", "web:1", -90 * 86400)],  # a copy of offset 1, and a very late row
    ]
    for i, rows in enumerate(batches):
        write_records(spark, f"{landing}/b={i}", rows)
        _run(spark, landing, lambda s: jobs.start_image_event_counts(s, out, cp))
    got = sorted(tuple(r) for r in jobs.latest_totals(spark, out, "image").collect())
    assert got == [("db:1", 1), ("web:1", 2)]


def test_queries_with_own_checkpoints_share_an_output_folder(spark, scratch):
    out = f"{scratch}/out"
    for i in range(2):
        landing = f"{scratch}/in{i}"
        write_records(spark, f"{landing}/b=0", [(0, i, "k", '[{"id": "c%d"}]' % i)])
        _run(spark, landing, lambda s, i=i: jobs.start_volume_details(s, out, f"{scratch}/rejects", f"{scratch}/cp{i}"))
    rows = jobs.read_batches(spark, out, spark.read.parquet(f"{out}/batch_id=0/attempt=*").schema)
    assert sorted(r.volume for r in rows.collect()) == ['{"id":"c0"}', '{"id":"c1"}']


def test_snapshot_counts_shuffle_only_the_counted_field(spark, scratch, capsys):
    landing, source = f"{scratch}/in", f"{scratch}/source"
    odd = [
        '[{"image": "web:1", "imageId": "a", "id": 1}, {"image": "web:1"}, {"image": " Web:1 é\\u0000"}, {"image": ""}]',
        '[{"image": 7}, {"image": 1.50}, {"image": true}, {"image": null}, {"image": ["web:1"]}, {"image": {"a": 1}}, {}, {"image": "x", "image": "y"}]',
        '["web:1", 3, null, [{"image": "web:1"}], {"imageId": "a", "image": "db:1"}]',
        *("[]", '{"image": "web:1"}', '[{"image": "web:1"}', '[{"image": "web:1"}] 1', "", None),
    ]
    batches = [[(0, i, "k", value) for i, value in enumerate(odd)], [(0, 0, "k", odd[0]), (0, 2, "k", odd[2]), (1, 0, None, odd[0])]]
    for i, rows in enumerate(batches):
        write_records(spark, f"{landing}/b={i}", rows)
        write_records(spark, f"{source}/container_snapshots.parquet/b={i}", rows)
        for field in ("image", "image_id"):
            stream = read_topic_stream(spark, f"{landing}/b=*", max_files_per_trigger=1)
            q = jobs.start_snapshot_image_counts(stream, field, f"{scratch}/{field}", f"{scratch}/cp-{field}")
            q.awaitTermination()
            assert q.exception() is None
    q.explain()
    plan = capsys.readouterr().out
    assert plan.index("StreamingDeduplicate") < plan.index("from_json")  # parsed below the shuffle that removes copies
    for field, batch in (("image", containers.image_name_counts), ("image_id", containers.image_id_counts)):
        got = sorted(tuple(r) for r in jobs.latest_totals(spark, f"{scratch}/{field}", field).collect())
        assert len(got) >= 1 and got == sorted(tuple(r) for r in batch(spark, source).collect())
