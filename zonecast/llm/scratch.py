"""Folders for intermediate tables that every executor can read."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_REMOVE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: ``written``: the folders that this thread has stored tables in.
_folders = threading.local()


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the session's ``spark.checkpoint.dir``.

    A session without that setting (a single machine) gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or tempfile.mkdtemp(prefix="corpus-")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Writes ``frame`` as Parquet to a scratch folder and reads it back, which cuts its lineage.

    The shuffle files behind it are removed once it is written: nothing reads them again.
    """
    spark = frame.sparkSession
    folder = scratch_folder(spark, name)
    before = spark.conf.get(_REMOVE_SHUFFLES, "false")
    spark.conf.set(_REMOVE_SHUFFLES, "true")
    try:
        frame.write.parquet(folder)
    finally:
        spark.conf.set(_REMOVE_SHUFFLES, before)
    _folders.written = [*getattr(_folders, "written", []), folder]
    return spark.read.schema(frame.schema).parquet(folder)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Stores the result of ``make`` and removes every folder that ``make`` stored on the way to it."""
    kept = getattr(_folders, "written", [])
    _folders.written = []
    try:
        result = stored(make(), name)
        *steps, last = _folders.written
        _folders.written = [last]
        for folder in steps:
            path = result.sparkSession._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(result.sparkSession._jsc.hadoopConfiguration()).delete(path, True)
    finally:
        _folders.written = [*kept, *_folders.written]
    return result
