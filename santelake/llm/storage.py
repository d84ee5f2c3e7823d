"""Intermediate results as Parquet tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from santelake.session import fresh_work_dir

#: Largest table, in bytes on disk, that is sent whole to every executor.
BROADCAST_BYTES = 16 << 20


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a frame to a new folder under ``spark.checkpoint.dir`` and read it back.

    The copy ends the lineage, survives lost executors and gives the planner
    true sizes for the joins that follow.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast when the plan's size estimate is under BROADCAST_BYTES."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return F.broadcast(df) if int(str(size)) <= BROADCAST_BYTES else df
