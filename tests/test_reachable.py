"""Groups of containers that reach each other, against a search in plain Python, and the graph operators below them."""

import json
from collections import Counter

import pytest

from fleetscope.operators.counting import last_known
from fleetscope.operators.graph import components, ties_by_shared
from fleetscope.plans.insights import reachable_containers
from helpers import dump


def test_links_by_hand(spark, scratch):
    def container(name, network=None, source=None, called="web"):
        return {"id": name, "networkSettings": {"networks": {called: {"networkID": network}}}, "mounts": [{"source": source}, 5]}

    one = [container("a", "n1"), container("b", "n2", "/data"), container("c", None, "/data"), container("d", "n1", called="none"), {"id": None}, 7]
    two = [container("a", "n2"), container("e", "", "/data"), container(3), container("a", "n1")]
    dump(spark, scratch, "container_snapshots", [(0, 0, "h1", json.dumps(one)), (0, 1, "h2", json.dumps(two)), (0, 2, "h3", "[]"), (0, 3, None, json.dumps(one))])
    got = {tuple(row) for row in reachable_containers(spark, scratch).collect()}
    joined = {("h1", "a"), ("h1", "b"), ("h1", "c"), ("h2", "a")}
    alone = {("h1", "d"), ("h2", "e"), ("h2", "3")}
    assert got == {(*c, "h1", "a", 4) for c in joined} | {(*c, *c, 1) for c in alone}
    dump(spark, scratch, "container_snapshots", [])
    assert reachable_containers(spark, scratch).count() == 0


def test_a_value_that_all_share_gives_a_tree(spark):
    members = spark.range(5000).selectExpr("'all' AS value", "id AS node").union(spark.sql("SELECT 'one', 9L"))
    ties = ties_by_shared(members, "value", "node").collect()
    assert len(ties) == 4999 and max(Counter(t.a for t in ties).values()) <= 32
    found = components(spark.createDataFrame(ties)).collect()
    assert len(found) == 5000 and {row.component for row in found} == {0}


def test_last_known_value_across_ranges(spark):
    """One busy key over several sorted ranges, with values that are rare."""
    rows = spark.range(6000).selectExpr("IF(id % 50 = 7, NULL, IF(id % 9 = 0, 'b', 'a')) AS k", "id AS t", "IF(id % 1700 = 30, id, NULL) AS v")
    known = {}
    want = {}
    for k, t, v in sorted(map(tuple, rows.collect()), key=lambda row: row[1]):
        known[k] = v if v is not None else known.get(k)
        want[t] = known[k] if k else None
    got = {row.t: row.last for row in last_known(rows, "k", ["t"], "v", "last").where("k IS NOT NULL").collect()}
    assert got == {t: want[t] for t in got} and len(got) == 5880
