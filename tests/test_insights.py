"""Host questions on a few snapshots that are made up for these tests."""

import json
from datetime import datetime

from fleetscope.plans import insights
from fleetscope.schemas import ENVELOPE


def _dumps(spark, folder, **values):
    for name, rows in values.items():
        records = [("t", 0, i, datetime(2026, 1, 1, 0, i), host, json.dumps(value)) for i, (host, value) in enumerate(rows)]
        spark.createDataFrame(records, ENVELOPE).write.parquet(f"{folder}/{name}.parquet")


def test_volumes_of_containers_without_an_id_are_in_use(spark, scratch):
    mounts = [{"name": "data"}]
    _dumps(
        spark,
        scratch,
        volume_snapshots=[("h1", [{"name": "data"}, {"name": "free"}]), ("h2", [{"name": "data"}])],
        container_snapshots=[("h1", [{"mounts": mounts}, {"id": "a", "mounts": mounts}, {"id": "a", "mounts": mounts}]), ("h2", {})],
    )
    got = {(r.macaddress, r.name): r.mounted_by for r in insights.volumes_in_use(spark, scratch).collect()}
    assert got == {("h1", "data"): 2, ("h1", "free"): 0, ("h2", "data"): None}


def test_ports_count_each_container_once(spark, scratch):
    port = {"ip": "0.0.0.0", "privatePort": 80, "publicPort": 81, "type": "tcp"}
    containers = [{"ports": [port]}, {"id": "a", "ports": [port]}, {"id": "a", "ports": [port]}]
    containers.append({"id": "b", "ports": [port | {"publicPort": "81"}, {"privatePort": 5, "type": "tcp"}]})
    _dumps(spark, scratch, container_snapshots=[("h", containers)])
    got = [tuple(r) for r in insights.exposed_ports(spark, scratch).collect()]
    assert got == [("h", 81.0, "tcp", 3, 3)]
