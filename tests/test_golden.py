"""Hand-worked cases: splits, mounts, pairs, counts, changelog, latest rows, rejects."""

import pytest

from fleetscope.plans import containers, images, records, tables
from helpers import dump, empty_dumps

# Snapshot, record and image values below are made up for the tests; some are
# deliberately broken JSON (truncated, bare scalars, wrong types).
SNAPSHOTS = [
    (0, 0, "h1", '[{"id":"a","image":"web:1","imageId":"i1","state":"running",'
                 '"mounts":[{"source":"/x","rw":true},{"source":"/y","rw":false}]},'
                 '{"id":"b","image":"db:1","imageId":"i2","mounts":[]}]'),
    (0, 1, "h2", '[{"id":"a","image":"web:latest","imageId":"i1","mounts":[]}]'),
    (0, 2, "h1", '[{"id":"a","image":"web:1","imageId":"i1","state":"exited","mounts":[{"source":"/x","rw":true}]}]'),
    (0, 3, "h2", "[]"),
]


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    empty_dumps(spark, folder, except_=("container_snapshots", "container_records", "image_events"))
    # The second delivery of offset 1 is a copy and must count once.
    dump(spark, folder, "container_snapshots", SNAPSHOTS + [SNAPSHOTS[1]])
    recs = [(0, i, k, e) for i, (k, e) in enumerate([
        ("h1", '{"id":"a","image":"web:1","imageId":"i1","mounts":[{"source":"/a"},1,null]}'),
        ("h_1", '{"id":"c","image":"x:1","mounts":[{"source":"/s"}]}'),
        ("h1", '{"image":"y:1"}'),
        ("h1", '{"id":"z"}'),
        ("h1", None), ("h1", ""), ("h1", "null"), ("h1", '[{"id":"a"}]'), ("h1", '{"id":"a"'), ("h1", "7"),
    ])]
    dump(spark, folder, "container_records", recs)
    events = [(0, 0, "h_a", "web:1"), (0, 1, "h_b", "db:1"), (1, 0, "h_c", "web:1"),
              (1, 1, None, None), (1, 2, "h_d", ""), (1, 3, "h_e", " web:1")]
    dump(spark, folder, "image_events", events + [events[0]])
    return folder


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_container_split(spark, golden):
    df = containers.container_details(spark, golden)
    assert rows(df, "macaddress", "id", "offset") == [("h1", "a", 0), ("h1", "a", 2), ("h1", "b", 0), ("h2", "a", 1)]


def test_mounts_have_distinct_stable_uids(spark, golden):
    a = containers.container_mounts(spark, golden)
    assert rows(a, "macaddress", "container_id", "source") == [("h1", "a", "/x"), ("h1", "a", "/x"), ("h1", "a", "/y")]
    uids = [r.uid for r in a.collect()]
    assert len(set(uids)) == 3
    assert sorted(uids) == sorted(r.uid for r in containers.container_mounts(spark, golden).collect())


def test_image_counts_and_ids(spark, golden):
    assert rows(containers.image_name_counts(spark, golden), "image", "count") == [("db:1", 1), ("web:1", 2), ("web:latest", 1)]
    assert rows(containers.image_id_counts(spark, golden), "image_id", "count") == [("i1", 3), ("i2", 1)]


def test_latest_container_table(spark, golden):
    got = rows(tables.container_table(spark, golden), "macaddress", "id", "state")
    assert got == [("h1", "a", "exited"), ("h1", "b", None), ("h2", "a", None)]


def test_current_and_removed(spark, golden):
    cur = containers.current_containers(spark, golden)
    assert rows(cur, "macaddress", "id") == [("h1", "a")]
    removed = containers.removed_containers(spark, golden)
    assert rows(removed, "macaddress", "id") == [("h1", "b"), ("h2", "a")]


def test_record_pairs_keep_missing_fields(spark, golden):
    got = rows(records.container_image(spark, golden), "key_id", "image")
    assert ("h1_null", "y:1") in got and ("h1_z", None) in got and ("h_1_c", "x:1") in got
    assert len(got) == 4


def test_record_mounts_host_with_underscore(spark, golden):
    got = rows(records.record_mounts(spark, golden), "macaddress", "container_id", "source", "mount_pos")
    assert got == [("h1", "a", "/a", 0), ("h_1", "c", "/s", 0)]


def test_record_rejects(spark, golden):
    got = [tuple(r) for r in records.record_rejects(spark, golden).select("offset", "mount_pos", "kind").collect()]
    want = [(0, 1, "mount"), (0, 2, "mount")] + [(o, None, "value") for o in range(4, 10)]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_count_by_image_and_changelog(spark, golden):
    counts = rows(images.count_by_image(spark, golden), "image", "count")
    assert counts == [("", 1), (" web:1", 1), ("db:1", 1), ("web:1", 2)]
    log = rows(images.image_count_changelog(spark, golden), "image", "count", "partition", "offset")
    assert ("web:1", 1, 0, 0) in log and ("web:1", 2, 1, 0) in log and len(log) == 5
    top = images.top_images(spark, golden).orderBy("rank").collect()
    assert [(r["rank"], r["image"]) for r in top] == [(1, "web:1"), (2, ""), (3, " web:1"), (4, "db:1")]


def test_mistyped_fields(spark, tmp_path):
    # A made-up container with mistyped fields.
    folder = str(tmp_path)
    empty_dumps(spark, folder, except_=("container_snapshots",))
    dump(spark, folder, "container_snapshots", [
        (0, 0, "h", '[{"id":7,"created":"x","image":"A:1 ","macaddress":"m","ports":[{"privatePort":80},{"privatePort":80.0},{"privatePort":"80"}]}]'),
    ])
    r = containers.container_details(spark, folder).first()
    assert (r.id, r.created, r.image, r.macaddress) == ("7", None, "A:1 ", "h")
    ports = sorted(p.private_port for p in containers.container_ports(spark, folder).collect() if p.private_port)
    assert ports == [80.0, 80.0]


def test_volumes_keep_their_own_macaddress(spark, tmp_path):
    import json

    from fleetscope.plans import volumes

    folder = str(tmp_path)
    empty_dumps(spark, folder, except_=("volume_snapshots",))
    dump(spark, folder, "volume_snapshots", [(0, 0, "h1", '[{"name":"v1","macaddress":"own"}]'), (0, 1, None, '[{"name":"v2"}]')])
    got = {r.name: (r.key, json.loads(r.volume)) for r in volumes.volume_details(spark, folder).collect()}
    assert got == {"v1": ("h1", {"macaddress": "own", "name": "v1"}), "v2": (None, {"name": "v2"})}
