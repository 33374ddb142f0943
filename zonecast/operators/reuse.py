"""Keeping a computed frame for several later jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame


def persist_for_reuse(df: DataFrame) -> DataFrame:
    """Cut the lineage of a frame that several jobs re-read.

    Writes a reliable checkpoint, so a lost executor does not recompute the
    whole upstream plan, and a later run over the same files reads them anew.
    The folder is the session's ``spark.checkpoint.dir``; a local session
    without it gets a temporary one.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="zonecast-checkpoints-"))
    return df.checkpoint(eager=True)
