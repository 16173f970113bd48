"""Repeated deliveries removed from a topic with little state, for topics that run for years.

Topics number their records, so the offsets seen so far are kept as intervals, and an interval
grows instead of being followed by another while no offset is missing. The state of a whole
topic is then one interval per ``LOT`` offsets and gap, where remembering each record's id
would take one entry per record. Nothing expires, so a copy is found however late it comes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fleetscope.schemas import ENVELOPE, ENVELOPE_COLUMNS

#: Offsets of a topic partition that share a state. It parts a busy partition among tasks.
LOT = 100_000

STATE = "firsts array<bigint>, lasts array<bigint>"


def is_within(offsets: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """Which offsets lie in one of the ascending, separate intervals."""
    if not len(firsts):
        return np.zeros(len(offsets), bool)
    at = np.searchsorted(firsts, offsets, "right") - 1
    return (at >= 0) & (offsets <= lasts[at])


def with_offsets(offsets: np.ndarray, firsts: np.ndarray, lasts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The intervals after distinct new ``offsets``, with neighbours joined."""
    firsts, lasts = np.concatenate([firsts, offsets]), np.concatenate([lasts, offsets])
    order = np.argsort(firsts)
    firsts, lasts = firsts[order], lasts[order]
    apart = firsts[1:] > lasts[:-1] + 1
    return firsts[np.append(True, apart)], lasts[np.append(apart, True)]


def _unseen(_key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    firsts, lasts = (np.array(ends, np.int64) for ends in (state.get if state.exists else ([], [])))
    for frame in frames:
        frame = frame.drop_duplicates("offset")
        frame = frame[~is_within(frame["offset"].to_numpy(), firsts, lasts)]
        if len(frame):
            firsts, lasts = with_offsets(frame["offset"].to_numpy(), firsts, lasts)
            yield frame[ENVELOPE_COLUMNS]
    state.update((firsts.tolist(), lasts.tolist()))


def first_deliveries(records: DataFrame) -> DataFrame:
    """A stream of topic records without repeated deliveries; records must have a topic, partition and offset."""
    lots = records.withColumn("lot", F.floor(F.col("offset") / LOT)).groupBy("topic", "partition", "lot")
    return lots.applyInPandasWithState(_unseen, ENVELOPE, STATE, "append", GroupStateTimeout.NoTimeout)


def start_landing(
    records: DataFrame, output_dir: str, checkpoint_dir: str, trigger: dict | None = None, name: str | None = None
) -> StreamingQuery:
    """Land every record once in a Parquet folder, which batch jobs can read and other streams subscribe to."""
    writer = first_deliveries(records).writeStream.format("parquet").option("path", output_dir).outputMode("append")
    writer = writer.queryName(name) if name else writer
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**(trigger or {"availableNow": True})).start()
