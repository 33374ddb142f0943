"""Session settings the jobs are tuned for.

Adaptive query execution re-plans joins and shuffle partition counts from
runtime sizes: it coalesces small shuffle partitions, splits skewed ones in
sort-merge joins, and turns a join into a broadcast only when the measured
side is small.  The advisory partition size keeps shuffle partitions near
128 MiB whatever the input size, so the same settings hold from a laptop to a
large cluster; ``shuffle_partitions`` is then only an upper bound to start
from.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.session.timeZone": "UTC",
    # Batch jobs need no web UI; pass {"spark.ui.enabled": "true"} in ``extra`` to get one.
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "zonecast", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``extra`` overrides any of them."""
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
