"""Published JSON records equal a brute-force rebuild in plain Python, as JSON values."""

import json

import pandas as pd
import pytest

from fleetscope.plans import containers, volumes


def _expected(path, stamp):
    df = pd.read_parquet(path).drop_duplicates(["topic", "partition", "offset"])
    out = {}
    for r in df.itertuples():
        try:
            arr = json.loads(r.value) if r.value is not None else None
        except ValueError:
            continue
        if not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            if not isinstance(e, dict):
                continue
            e = {k: v for k, v in e.items() if v is not None}
            if stamp:
                e.pop("macaddress", None)
                if r.key is not None:
                    e["macaddress"] = r.key
            out[(r.partition, r.offset, pos)] = (r.key, _canon(e))
    return out


def _canon(v):
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items() if x is not None}
    if isinstance(v, list):
        return [_canon(x) for x in v]
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


@pytest.mark.parametrize(
    "query,dump,stamp,value",
    [
        (containers.container_details_wire, "container_snapshots", True, "value"),
        (volumes.volume_details, "volume_snapshots", False, "volume"),
    ],
)
def test_wire_records_match_python(spark, data_dir, query, dump, stamp, value):
    source = f"{data_dir}/sf0.001"
    want = _expected(f"{source}/{dump}.parquet", stamp)
    got = {}
    for r in query(spark, source).collect():
        got[(r.partition, r.offset, r.pos)] = (r.key, _canon(json.loads(r[value])))
    assert got.keys() == want.keys()
    assert got == want
