"""Every record lands once, whatever is delivered again, and the offsets seen take little state."""

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from fleetscope.sources.topics import read_topic, read_topic_stream
from fleetscope.streaming import deliveries
from helpers import write_records

OFFSETS = st.lists(st.integers(0, 60), max_size=30)


@given(st.lists(OFFSETS, max_size=6))
def test_intervals_hold_the_offsets_of_a_set(batches):
    firsts, lasts, seen = np.array([], np.int64), np.array([], np.int64), set()
    for batch in batches:
        offsets = np.array(sorted(set(batch)), np.int64)
        within = deliveries.is_within(offsets, firsts, lasts)
        assert set(offsets[within]) == set(batch) & seen
        if not within.all():
            firsts, lasts = deliveries.with_offsets(offsets[~within], firsts, lasts)
        seen |= set(batch)
        assert {o for a, b in zip(firsts, lasts) for o in range(a, b + 1)} == seen
        assert len(firsts) == len({o for o in seen if o - 1 not in seen})


def state(spark, checkpoint):
    """The intervals in the stream's state by partition and lot."""
    rows = spark.read.format("statestore").load(checkpoint).selectExpr("key.partition", "key.lot", "value.groupState.*").collect()
    return {(r["partition"], r["lot"]): list(zip(r["firsts"], r["lasts"])) for r in rows}


def test_copies_late_records_and_restarts(spark, scratch, monkeypatch):
    monkeypatch.setattr(deliveries, "LOT", 100)
    batches = [
        [(0, o, "k", f"v{o}") for o in (*range(150), 3, 3)] + [(1, 7, None, None)],
        [(0, o, "k", f"v{o}") for o in range(140, 200)] + [(1, 7, None, None), (1, 9, "k", "")],
        [(1, 8, "k", "late", -90 * 86400), (0, 0, "k", "v0"), (1, 11, "k", "after a gap")],
    ]
    for i, rows in enumerate(batches):
        write_records(spark, f"{scratch}/in/b={i}", rows)
        # A new run of the job over the same checkpoint after every landing.
        stream = read_topic_stream(spark, f"{scratch}/in/b=*", max_files_per_trigger=1)
        query = deliveries.start_landing(stream, f"{scratch}/out", f"{scratch}/cp")
        query.awaitTermination()
        assert query.exception() is None
    landed = read_topic(spark, f"{scratch}/out")
    sent = read_topic(spark, f"{scratch}/in/b=*").distinct()
    assert sorted(map(tuple, landed.collect()), key=str) == sorted(map(tuple, sent.collect()), key=str)
    assert state(spark, f"{scratch}/cp") == {(0, 0): [(0, 99)], (0, 1): [(100, 199)], (1, 0): [(7, 9), (11, 11)]}
