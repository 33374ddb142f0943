"""Local wall-clock time and calendar fields as built-in column expressions.

Incident times are UTC instants.  Dashboards and models use the city's local
wall-clock time, which follows daylight saving: the skipped spring hour never
appears and the repeated autumn hour falls in one bucket.  Everything here is
a JVM-side expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as _dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "America/Chicago"

# English names as published in the serving tables.
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_local_time(ts, tz: str = DEFAULT_TZ) -> Column:
    """Wall-clock time in ``tz`` (``timestamp_ntz``) of an instant column.

    The instant is first written as UTC wall-clock time from its microseconds,
    so the result does not depend on the session's time zone, not even in the
    hour that its clocks repeat in autumn.
    """
    seconds = (F.unix_micros(_col(ts).cast("timestamp")).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    utc = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_date(local) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(_col(local))


def local_hour(local) -> Column:
    """Hour of day, 0 to 23, of a wall-clock time."""
    return F.hour(_col(local))


def weekday_name(day) -> Column:
    """Full English weekday name of a date, e.g. 'Wednesday'."""
    return F.date_format(_col(day), "EEEE")


def month_name(day) -> Column:
    """Full English month name of a date, e.g. 'December'."""
    return F.date_format(_col(day), "MMMM")


def iso_date(day) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(_col(day), "yyyy-MM-dd")


def hour_text(hour) -> Column:
    """An hour as unpadded text, '0' to '23'."""
    return _col(hour).cast("string")


def local_bound_to_utc(local_start: str, tz: str = DEFAULT_TZ) -> _dt.datetime:
    """UTC instant of a local wall-clock bound such as '2010-01-01'.

    Used to turn a filter on local time into one on the stored instant, which
    Parquet can push down.  When the bound itself falls in a daylight-saving
    gap or overlap the earliest matching instant is returned; callers keep
    the exact local comparison as a residual filter.
    """
    naive = _dt.datetime.fromisoformat(local_start)
    aware = naive.replace(tzinfo=ZoneInfo(tz), fold=0)
    return aware.astimezone(_dt.timezone.utc)


def since_local(ts_col: str, local_col: str, local_start: str, tz: str = DEFAULT_TZ) -> Column:
    """Keep rows whose local time is on or after ``local_start``.

    The first conjunct compares the stored instant with a bound widened by a
    day, which reaches the Parquet scan as a pushed filter; the second is the
    exact comparison on local time.
    """
    coarse = local_bound_to_utc(local_start, tz) - _dt.timedelta(days=1)
    exact = _col(local_col) >= F.lit(local_start).cast("timestamp_ntz")
    return (F.col(ts_col) >= F.lit(coarse)) & exact


def with_local_fields(df, ts_col: str = "date", tz: str = DEFAULT_TZ):
    """Add ``local_time``, ``local_date`` and ``local_hour`` for an instant column."""
    return (
        df.withColumn("local_time", to_local_time(ts_col, tz))
        .withColumn("local_date", local_date("local_time"))
        .withColumn("local_hour", local_hour("local_time"))
    )
