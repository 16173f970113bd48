"""Counting operators: all-time counts, their changelog, top-k and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.operators.storage import stored


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key, repeats included; rows with a NULL key part are not counted.

    A hash aggregate with a map-side partial count, so a popular key is
    pre-aggregated in every task and only one partial row per task and key
    is shuffled.
    """
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def in_ranges(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """The rows sorted by ``order`` and stored, with their ``_range`` and their place ``_at`` in it."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return stored(ordered.withColumns({"_range": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}))


def numbered(df: DataFrame, keys: Sequence[str], order: Sequence[str], name: str = "n") -> DataFrame:
    """Number the rows of each key 1, 2, 3 ... in ``order``, and add ``<name>_last``, the key's number of rows.

    A range sort by key and order deals the rows evenly, however many belong to one key or
    fall into one moment. Each range counts its own rows of a key, and a prefix sum over
    these few counts says how many came in earlier ranges. The sorted rows are stored first,
    so that every step sees the same ranges. Keys must not be NULL; rows that are equal in
    ``order`` are numbered one after the other in any order.
    """
    ordered = in_ranges(df, [*keys, *order])
    sizes = ordered.groupBy(*keys, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(*keys)
    earlier = F.coalesce(F.sum("_rows").over(whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select(*keys, "_range", (earlier - F.col("_first") + 1).alias("_shift"), F.sum("_rows").over(whole).alias(f"{name}_last"))
    found = ordered.join(starts, [*keys, "_range"]).withColumn(name, F.col("_at") + F.col("_shift"))
    return found.drop("_range", "_at", "_shift")


def count_changelog(df: DataFrame, key: str, order: Sequence[str], name: str = "count") -> DataFrame:
    """The running total of each key after every row, in ``order`` (batch replay); NULL keys are not counted."""
    return numbered(df.where(F.col(key).isNotNull()), [key], order, name).drop(f"{name}_last")


def top_k(df: DataFrame, key: str, count: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest counts, ties by key ascending, ranked 1..k.

    Spark plans the sort-and-limit as a per-task top-k followed by a merge of
    at most ``k`` rows per task, so no full sort of the input happens.
    """
    top = df.orderBy(F.col(count).desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col(count).desc(), F.col(key).asc())
    return top.select(F.row_number().over(w).alias("rank"), key, count)


def approx_distinct_by(
    df: DataFrame, key: str, item: str, name: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct ``item`` values per ``key``, one HLL sketch per key.

    Sketches are built per task and merged, so memory per key is a few KB
    whatever the key's share of rows. Until a key has about 1,500 distinct
    items (``lg_config_k=14``) the sketch keeps individual 26-bit coupons, so
    small counts come out exact unless two items share a coupon.
    """
    est = F.hll_sketch_estimate(F.hll_sketch_agg(F.col(item), lg_config_k))
    return df.groupBy(key).agg(F.round(est).cast("bigint").alias(name))


#: Consecutive rows of a key that one window looks at together.
LOT = 1 << 16


def previous_in_order(df: DataFrame, key: str, order: Sequence[str], value: str, name: str, lot: int = LOT) -> DataFrame:
    """Add ``name``: the ``value`` of the previous row of the same key in ``order`` (NULL for the first).

    The same result as ``lag(value)`` over a window on ``key``, without putting all rows of a
    key in one task: a window holds ``lot`` consecutive rows, and its first row takes the last
    value of the lot before, which comes from a small aggregate.
    """
    rows = numbered(df, [key], order, "_n").withColumn("_lot", F.floor((F.col("_n") - 1) / lot))
    inside = F.lag(value).over(Window.partitionBy(key, "_lot").orderBy("_n"))
    ends = rows.where((F.col("_n") % lot == 0) & (F.col("_n") < F.col("_n_last")))
    carried = ends.select(key, (F.col("_lot") + 1).alias("_lot"), F.col(value).alias("_carried"))
    return (
        rows.withColumn("_before", inside)
        .join(carried, [key, "_lot"], "left")
        .withColumn(name, F.when(F.col("_n") % lot == F.lit(1 % lot), F.col("_carried")).otherwise(F.col("_before")))
        .drop("_n", "_n_last", "_lot", "_before", "_carried")
    )


def last_known(df: DataFrame, key: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the last ``value`` that is not NULL among the rows of the same key up to each row, in ``order``.

    This is what an as-of join needs: put both sides in one table, where only one side has a
    ``value``. The rows are dealt by sorted ranges, so a busy key is shared by many tasks; what
    a key last had in earlier ranges comes from one small row per range.
    """
    rows = in_ranges(df, [key, *order])
    up_to_here = Window.partitionBy(key, "_range").orderBy("_at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(key, "_range").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_at"))).alias("_end"))
    carried = ends.select(key, "_range", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    return (
        rows.withColumn("_own", F.last(value, ignorenulls=True).over(up_to_here))
        .join(carried, [key, "_range"], "left")
        .withColumn(name, F.coalesce("_own", "_carried"))
        .drop("_range", "_at", "_own", "_carried")
    )
