"""Shared building blocks of the analytics jobs.

``current_homicides`` and friends define the population every report counts:
the latest version of each incident, then (where asked) the category filter
applied to that latest version, so a battery later recorded as a homicide
counts as a homicide and never twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.temporal import DEFAULT_TZ, local_bound_to_utc
from zonecast.operators.versions import current_incidents, current_where
from zonecast.sources.tables import read_incidents

HOMICIDE = "HOMICIDE"


def of_category(df: DataFrame, category: str = HOMICIDE) -> DataFrame:
    """Rows whose category equals ``category`` exactly (case and spaces count)."""
    return df.where(F.col("primary_type") == F.lit(category))


def current_from(spark: SparkSession, data_dir: str, category: str | None = None, since: str | None = None,
                 tz: str = DEFAULT_TZ) -> DataFrame:
    """Current incidents of the feed stored in ``data_dir``.

    With a ``category`` or a local ``since`` date, only current incidents that
    can pass those filters are returned (the caller still applies the exact
    local-time bound); the filters are then pushed to the Parquet scan, see
    ``current_where``.
    """
    raw = read_incidents(spark, data_dir)
    if category is None and since is None:
        return current_incidents(raw)
    cond = F.lit(True)
    if category is not None:
        cond = cond & (F.col("primary_type") == F.lit(category))
    if since is not None:
        cond = cond & (F.col("date") >= F.lit(local_bound_to_utc(since, tz) - _dt.timedelta(days=1)))
    return current_where(raw, cond)
