"""What the corpus jobs share: reading tables, cutting lineage, and walking sorted groups."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.counting import numbered
from fleetscope.operators.joins import join_groups
from fleetscope.operators.storage import checkpoint_folder, stored

__all__ = ["block_starts", "checkpoint_folder", "join_groups", "range_of", "sorted_groups", "stored", "table", "whole_text"]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str | Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def block_starts(ids: DataFrame, size: int, most: int) -> list:
    """The values of the column ``id`` with which blocks of ``size`` rows begin, ascending, null first; the blocks grow rather than number over ``most``."""
    ranked = numbered(ids.select(F.lit("").alias("all"), "id"), ["all"], ["id"])
    step = F.greatest(F.lit(size), F.ceil(F.col("n_last") / most))
    found = {row[0] for row in ranked.where((F.col("n") - 1) % step == 0).select("id").collect()}
    return [None] * (None in found) + sorted(found - {None})


def range_of(value: Column, starts: Column, number: int) -> Column:
    """Which of the ``number`` ranges that begin at the ascending array ``starts`` holds ``value``; what is null or smaller goes to the first."""
    steps = F.lit([1 << i for i in reversed(range(number.bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(starts, at + step) <= value, at + step).otherwise(at))


def sorted_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Yield one frame per run of equal keys from a partition sorted by them.

    Only the run at hand is held, so a partition may hold any number of groups.
    """
    rest: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        new = (frame[keys] != frame[keys].shift()).any(axis=1).to_numpy()
        starts = [i for i in new.nonzero()[0].tolist() if i]
        if rest and (rest[-1][keys].iloc[-1] != frame[keys].iloc[0]).any():
            yield pd.concat(rest) if len(rest) > 1 else rest[0]
            rest = []
        for begin, end in zip([0, *starts], [*starts, len(frame)], strict=True):
            if begin:
                yield pd.concat(rest) if len(rest) > 1 else rest[0]
                rest = []
            rest.append(frame.iloc[begin:end])
    if rest:
        yield pd.concat(rest) if len(rest) > 1 else rest[0]
