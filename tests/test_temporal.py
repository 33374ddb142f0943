"""Local time follows US Central daylight saving and does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zonecast.functions.temporal import (
    to_local_time,
    hour_text,
    iso_date,
    local_bound_to_utc,
    month_name,
    since_local,
    weekday_name,
    with_local_fields,
)

UTC = dt.timezone.utc

# (UTC instant, expected local wall-clock time, hour, weekday, month)
CASES = [
    (dt.datetime(2015, 1, 1, 5, 59, 59, tzinfo=UTC), dt.datetime(2014, 12, 31, 23, 59, 59), 23, "Wednesday", "December"),
    (dt.datetime(2015, 1, 1, 6, 0, 0, tzinfo=UTC), dt.datetime(2015, 1, 1, 0, 0, 0), 0, "Thursday", "January"),
    (dt.datetime(2019, 3, 10, 7, 59, 59, tzinfo=UTC), dt.datetime(2019, 3, 10, 1, 59, 59), 1, "Sunday", "March"),
    (dt.datetime(2019, 3, 10, 8, 0, 0, tzinfo=UTC), dt.datetime(2019, 3, 10, 3, 0, 0), 3, "Sunday", "March"),
    (dt.datetime(2019, 11, 3, 6, 30, 0, tzinfo=UTC), dt.datetime(2019, 11, 3, 1, 30, 0), 1, "Sunday", "November"),
    (dt.datetime(2019, 11, 3, 7, 30, 0, tzinfo=UTC), dt.datetime(2019, 11, 3, 1, 30, 0), 1, "Sunday", "November"),
]


def _local_rows(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, date timestamp")
    df = with_local_fields(df, "date")
    return df.select(
        "id", "local_time", "local_hour", weekday_name("local_date").alias("dow"),
        month_name("local_date").alias("month"), iso_date("local_date").alias("dates"),
        hour_text("local_hour").alias("hours"),
    ).orderBy("id").collect()


def test_daylight_saving_edges(spark):
    for row, (_, local, hour, dow, month) in zip(_local_rows(spark), CASES):
        assert row["local_time"] == local
        assert row["local_hour"] == hour
        assert row["dow"] == dow
        assert row["month"] == month
        assert row["dates"] == local.strftime("%Y-%m-%d")
        assert row["hours"] == str(hour)


def test_session_time_zone_does_not_change_local_time(spark):
    expected = [(r["local_time"], r["dow"]) for r in _local_rows(spark)]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = [(r["local_time"], r["dow"]) for r in _local_rows(spark)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == expected


def test_repeated_autumn_hour_of_the_session_zone(spark):
    """New York's clocks repeat an hour in which Chicago's do not."""
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.range(1).select(F.explode(F.array(F.lit(1572759000), F.lit(1572762600))).alias("s")).select(F.timestamp_seconds("s").alias("t"))
        got = [str(r[0]) for r in instants.select(to_local_time("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == ["2019-11-03 00:30:00", "2019-11-03 01:30:00"]


def test_since_local_keeps_the_cutoff_instant(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES[:2]], "date timestamp")
    kept = with_local_fields(df, "date").where(since_local("date", "local_time", "2015-01-01")).collect()
    assert [r["local_time"] for r in kept] == [dt.datetime(2015, 1, 1)]
    assert local_bound_to_utc("2015-01-01") == dt.datetime(2015, 1, 1, 6, tzinfo=UTC)


def test_since_local_reaches_the_parquet_scan(spark, sf_small):
    from zonecast.sources.tables import read_incidents

    df = with_local_fields(read_incidents(spark, sf_small), "date")
    plan = df.where(since_local("date", "local_time", "2010-01-01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(date" in plan


def test_month_names_follow_calendar(spark):
    rows = spark.range(12).select(
        month_name(F.make_date(F.lit(2020), (F.col("id") + 1).cast("int"), F.lit(1))).alias("m")
    ).collect()
    assert [r["m"] for r in rows][:3] == ["January", "February", "March"]
