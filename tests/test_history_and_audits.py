"""History, running hours, audits and published records equal a plain-Python rebuild."""

import json
from datetime import datetime, timedelta

import pandas as pd
import pytest

from fleetscope.plans import audits, publish, records
from fleetscope.schemas import ENVELOPE

SCALES = pytest.mark.parametrize("scale", ["sf0.001", "odd"])


def _utc(moment):
    return moment and moment.replace(tzinfo=None)


@SCALES
def test_topic_audit(spark, data_dir, scale):
    source, want = f"{data_dir}/{scale}", {}
    for name in ["container_snapshots", "network_snapshots", "volume_snapshots", "container_records", "image_events"]:
        for place, rows in pd.read_parquet(f"{source}/{name}.parquet").groupby(["topic", "partition"]):
            once = rows.drop_duplicates("offset").sort_values("offset")
            gaps = once.offset.max() - once.offset.min() + 1 - len(once)
            late = (once.timestamp < once.timestamp.cummax()).sum()
            want[place] = (len(once), len(rows) - len(once), gaps, late, once.key.isna().sum(), once.value.isna().sum())
    assert {tuple(r[:2]): tuple(r[2:8]) for r in audits.topic_audit(spark, source).collect()} == want


def test_late_records_across_ranges_of_offsets(spark, monkeypatch, data_dir):
    rows = audits.read_dump(spark, f"{data_dir}/sf0.001", "image_events")
    whole = sorted(audits.audited_partitions(rows).collect())
    monkeypatch.setattr(audits, "OFFSETS", 7)
    assert sorted(audits.audited_partitions(rows).collect()) == whole


def test_latest_containers_hold_declared_fields_that_fit(spark, scratch):
    # A container made up for this test, with fields of wrong types.
    container = {
        "id": "a", "image": 5, "created": "x", "names": ["/n", None, 7], "labels": {"l": "v", "none": None}, "unknown": 1,
        "ports": [{"ip": "::", "privatePort": 80, "publicPort": "81"}, 3, {}], "mounts": [], "hostConfig": "no",
        "networkSettings": {"networks": {"n": {"networkID": "i", "other": 1}, "bad": 2, "bare": {}}, "more": 1},
    }
    rows = [("t", 0, 0, datetime(2026, 1, 1), "h", json.dumps([{"id": "a", "state": "old"}, container]))]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{scratch}/container_snapshots.parquet")
    (got,) = publish.container_table_publish(spark, scratch).collect()
    assert (got.macaddress, got.id) == ("h", "a")
    assert json.loads(got.value) == {
        "macaddress": "h", "id": "a", "image": "5", "names": ["/n", "7"], "labels": {"l": "v"}, "mounts": [],
        "ports": [{"ip": "::", "privatePort": 80.0}, {}], "networkSettings": {"networks": {"n": {"networkID": "i"}, "bare": {}}},
    }
