"""Containers that only some feeds report, against a count in plain Python."""

import json
from collections import defaultdict

import pyarrow.parquet as pq

from fleetscope.plans.audits import feed_reconciliation


def parsed(text):
    try:
        return json.loads(text or "")
    except ValueError:
        return None


def test_counts_are_those_of_plain_python(spark, data_dir):
    source, named = f"{data_dir}/sf0.001", defaultdict(lambda: [set(), set(), set()])

    def name(feed, record, host, container):
        if isinstance(container, (int, float)):
            container = json.dumps(container)
        if host is not None and isinstance(container, str):
            named[host, container][feed].add((record["partition"], record["offset"]))

    for record in pq.read_table(f"{source}/container_snapshots.parquet").to_pylist():
        listed = parsed(record["value"])
        for entity in listed if isinstance(listed, list) else []:
            if isinstance(entity, dict):
                name(0, record, record["key"], entity.get("id"))
    for record in pq.read_table(f"{source}/container_records.parquet").to_pylist():
        entity = parsed(record["value"])
        if isinstance(entity, dict):
            name(1, record, record["key"], entity.get("id"))
    for record in pq.read_table(f"{source}/image_events.parquet").to_pylist():
        host, mark, container = (record["key"] or "").rpartition("_")
        if mark and "null" not in (host, container):
            name(2, record, host, container)
    want = {(*key, *map(len, feeds)) for key, feeds in named.items() if not all(feeds)}
    got = [tuple(row) for row in feed_reconciliation(spark, source).collect()]
    assert len(got) == len(want) > 0 and set(got) == want
