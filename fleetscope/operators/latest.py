"""Latest-row selection: keep, per key, the row that is last in a total order.

Implemented as a grouped ``max_by`` rather than a window: the aggregate runs
a map-side partial step, so a key that holds a large share of all rows (a
busy host, a long-lived container) is reduced inside each map task before the
shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions import json as J

# Arrival order of topic records: producer time, then position in the topic.
RECORD_ORDER = ["timestamp", "partition", "offset"]


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row greatest in ``order``.

    Ties in ``order`` can only happen between identical copies of a record,
    which carry the same values, so the result is deterministic.
    """
    order_key = F.struct(*[F.col(c) for c in order])
    picked = F.max_by(F.struct(*[F.col(c) for c in values]), order_key).alias("_latest")
    return df.groupBy(*keys).agg(picked).select(*keys, "_latest.*")


def snapshot_lists(records: DataFrame, project: Callable[[Column], Column], *keep: str) -> DataFrame:
    """What each snapshot lists: the columns ``keep`` and ``listed``, which is NULL where the value is not a JSON array.

    ``listed`` holds, for each JSON-object element in order, what ``project`` makes of it as
    ``entity``, with its position as ``pos``; other elements are NULL. Each value is parsed once.
    """
    parsed = records.select(*keep, J.parse_array("value").alias("elements"))

    def field(element: Column, pos: Column) -> Column:
        return F.when(J.is_object(element), F.struct(pos.alias("pos"), project(element).alias("entity")))

    return parsed.select(*keep, F.transform("elements", field).alias("listed"))


def latest_snapshots(records: DataFrame, project: Callable[[Column], Column], *within: str) -> DataFrame:
    """The last valid snapshot of every non-NULL key: ``key``, ``timestamp`` and ``listed`` (see ``snapshot_lists``).

    Valid means that the value is a JSON array, empty arrays included. If columns are named
    in ``within``, each key has a last snapshot for each of their values. The projected fields
    travel through the aggregate, so neither a second parse nor a join is needed, and raw JSON
    is never shuffled.
    """
    listed = snapshot_lists(records, project, *RECORD_ORDER, "key", *within)
    snapshot = F.struct("timestamp", "listed")
    # Values that are no snapshots have no place in the order, and thus are never the latest.
    order = F.when(F.col("listed").isNotNull(), F.struct(*RECORD_ORDER))
    latest = listed.groupBy("key", *within).agg(F.max_by(snapshot, order).alias("latest"))
    return latest.where("key IS NOT NULL AND latest IS NOT NULL").select("key", *within, "latest.*")


def latest_listed(records: DataFrame, project: Callable[[Column], Column]) -> DataFrame:
    """The entities of each key's last valid snapshot, one row each: ``macaddress``, ``observed_at``, ``pos`` and the projected fields."""
    latest = latest_snapshots(records, project)
    rows = latest.select(F.col("key").alias("macaddress"), F.col("timestamp").alias("observed_at"), F.explode("listed").alias("one"))
    return rows.where("one IS NOT NULL").select("macaddress", "observed_at", "one.pos", "one.entity.*")
