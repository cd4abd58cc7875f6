"""Cutting lineage so that lost executors cost little to replace."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def saved(df: DataFrame) -> DataFrame:
    """The rows of ``df``, written once to the shared checkpoint folder and read
    from there. The session's ``spark.checkpoint.dir`` names that folder; only a
    local session without one gets a temporary folder."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = context.getConf().get("spark.checkpoint.dir")
        if folder is None:
            if not context.master.startswith("local["):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return df.checkpoint()


def if_small(rows: DataFrame, most: int, held: str | None = None) -> DataFrame:
    """``rows`` (saved or cheap to count), to be broadcast in a join if there are at
    most ``most`` of them; beyond that Spark joins by shuffling. If rows hold an array
    of any length, ``held`` names it, and its elements count."""
    n = rows.count() if held is None else rows.agg(F.sum(F.size(held))).first()[0] or 0
    return F.broadcast(rows) if n <= most else rows


def shared_folder(spark: SparkSession) -> str:
    """A new folder name next to the checkpoints, for tables that a job writes."""
    saved(spark.range(0))
    return f"{spark.sparkContext.getCheckpointDir()}/{uuid.uuid4()}"
