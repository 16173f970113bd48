"""Storing intermediate rows where every executor can read them again."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder that the session names in ``spark.checkpoint.dir``, which all executors share.

    Only a session without one (a local run) gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def stored(frame: DataFrame) -> DataFrame:
    """Write the rows to the checkpoint folder, so that later steps neither recompute nor lose them."""
    checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()
