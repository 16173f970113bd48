"""Joins that stay even when a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shares of all rows above which a group is crowded. Fewer groups than this can be.
CROWDED = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Left join of stored ``rows`` to stored ``groups``, one per ``key``, of which ``size`` says how many rows it has.

    A group that holds more than one in ``CROWDED`` of the rows would overload the task of its
    key. There are fewer than ``CROWDED`` of them, so they are broadcast; the rest are joined by
    a shuffle, in which no key is large.
    """
    total = rows.count()
    is_crowded = F.col(size) * CROWDED > total
    crowded = F.broadcast(groups.where(is_crowded))
    others = rows.join(crowded.select(key), key, "left_anti").join(groups.where(~is_crowded), key, "left")
    return rows.join(crowded, key).unionByName(others)
