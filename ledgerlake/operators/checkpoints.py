"""Checkpoints in shared storage, which cut lineage and outlive lost executors."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors see: the session's checkpoint folder, else one under its warehouse."""
    named = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (named or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/checkpoints").rstrip("/")


def keep(df: DataFrame) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder, so a lost executor never recomputes it.

    Where the session names no folder, one is made under the warehouse folder.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint(eager=True)


def settle(df: DataFrame) -> DataFrame:
    """As :func:`keep`, for the steps of a long job. Spark deletes the shuffle
    files of finished jobs once the driver's garbage is collected, so that is asked for here: else the
    steps of a long job would pile them up on the executors' disks. With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` it deletes unused checkpoints in the same way.
    """
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return keep(df)
