"""Checkpoints in the folder that the session names."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Narrow rows up to which a checkpoint may be broadcast.
BROADCAST_ROWS = 200_000


def checkpoint_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which all executors of a cluster share.

    Only a session without one, as in a local run, gets a folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(context.getConf().get("spark.checkpoint.dir") or tempfile.mkdtemp(prefix="checkpoints-"))
    return context.getCheckpointDir()


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, written to the checkpoint folder and read from there from now on."""
    checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def broadcast_if_few(rows: DataFrame) -> DataFrame:
    """Narrow, checkpointed rows, marked for a broadcast if they are few.

    A join with wide rows, such as whole texts, then leaves those where they are.
    """
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
