"""Audits of the feed, the zones and the published tables on small made-up rows with written-out answers."""

from __future__ import annotations

import datetime as dt

import pytest
from zonecast.operators.versions import late_reported_incidents, reclassified_incidents
from zonecast.plans.census import zone_attribute_coverage, zone_polygon_check
from zonecast.plans.forecast import monthly_refresh_diff
from zonecast.plans.zones import zone_hour_counts
from zonecast.sources.tables import ATTRIBUTE_SCHEMA, INCIDENT_SCHEMA, MEASURES, PUBLISHED_MONTHLY_SCHEMA, ZONE_SCHEMA


def utc(*parts):
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def incidents(spark, rows):
    """Incidents of the given columns; the others are NULL."""
    return spark.createDataFrame([tuple(row.get(name) for name in INCIDENT_SCHEMA.names) for row in rows], INCIDENT_SCHEMA)


def rows_of(frame):
    return sorted((tuple(row) for row in frame.collect()), key=repr)


def square(x):
    """One unit wide, from ``x`` on."""
    return [[(x, 0.0), (x + 1, 0.0), (x + 1, 1.0), (x, 1.0), (x, 0.0)]]


def test_late_reports_count_from_the_first_publication(spark):
    happened = utc(2019, 1, 1)
    feed = incidents(spark, [
        {"unique_key": 1, "date": happened, "updated_on": utc(2020, 1, 1)},  # 365 days exactly: not late
        {"unique_key": 2, "date": happened, "updated_on": utc(2020, 1, 1, 0, 0, 1)},
        {"unique_key": 3, "date": happened, "updated_on": utc(2019, 1, 2)},  # first published in time
        {"unique_key": 3, "date": happened, "updated_on": utc(2021, 1, 1)},
        {"unique_key": 4, "date": None, "updated_on": utc(2021, 1, 1)},
    ])
    got = late_reported_incidents(feed).select("unique_key", "delay_days").collect()
    assert [tuple(r) for r in got] == [(2, 365)]


def test_reclassified_incidents_compare_first_and_last_version(spark):
    at = lambda hour: utc(2020, 1, 1, hour)
    feed = incidents(spark, [
        {"unique_key": 1, "updated_on": at(1), "primary_type": "BATTERY"}, {"unique_key": 1, "updated_on": at(2), "primary_type": "HOMICIDE"},
        {"unique_key": 1, "updated_on": at(2), "primary_type": "HOMICIDE"},  # delivered twice
        {"unique_key": 2, "updated_on": at(1), "primary_type": "THEFT"}, {"unique_key": 2, "updated_on": at(2), "primary_type": "ROBBERY"},
        {"unique_key": 2, "updated_on": at(3), "primary_type": "THEFT"},  # back to the first category
        {"unique_key": 3, "updated_on": at(1), "primary_type": None}, {"unique_key": 3, "updated_on": at(2), "primary_type": "THEFT"},
    ])
    assert rows_of(reclassified_incidents(feed)) == [(1, "BATTERY", "HOMICIDE", 2), (3, None, "THEFT", 2)]


def test_polygon_problems_are_listed_one_by_one(spark):
    zones = spark.createDataFrame([
        ("good", square(0.0)), (None, square(0.0)), ("none", None), ("empty", []),
        ("short", [[(0.0, 0.0), (1.0, 0.0), (0.0, 0.0)]]), ("open", [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]]),
        ("hole", [[(0.0, 0.0), (None, 0.0), (1.0, 1.0), (0.0, 0.0)]]),
    ], ZONE_SCHEMA)
    assert rows_of(zone_polygon_check(zones)) == sorted([
        (None, "null_geo_id"), ("none", "null_polygon"), ("empty", "no_rings"), ("short", "short_ring"), ("open", "open_ring"), ("hole", "null_vertex"),
    ], key=repr)


def test_coverage_lists_ids_of_either_table(spark):
    zones = spark.createDataFrame([("a", square(0.0)), ("b", None), (None, square(0.0))], ZONE_SCHEMA)
    attributes = spark.createDataFrame([(k, *[1.0] * len(MEASURES)) for k in ("a", "a", "c", None)], ATTRIBUTE_SCHEMA)
    assert rows_of(zone_attribute_coverage(zones, attributes)) == [("a", True, 2), ("b", False, 0), ("c", False, 1)]


def test_refresh_diff_names_each_change(spark):
    homicide = lambda key, month, year: {"unique_key": key, "date": utc(year, month, 15), "updated_on": utc(2021, 1, 1), "primary_type": "HOMICIDE", "year": year}
    current = incidents(spark, [homicide(1, 1, 2020), homicide(2, 1, 2020), homicide(3, 2, 2020), homicide(4, 3, 2020)])
    published = spark.createDataFrame([(2, "January", "2020"), (5, "February", "2020"), (1, "May", "2019"), (7, "nan", "None")], PUBLISHED_MONTHLY_SCHEMA)
    assert rows_of(monthly_refresh_diff(current, published)) == sorted([
        ("January", "2020", 2, 2, "same"), ("February", "2020", 5, 1, "changed"), ("March", "2020", None, 1, "added"),
        ("May", "2019", 1, None, "removed"), ("nan", "None", 7, None, "removed"),
    ], key=repr)


def test_zone_hours_most_first(spark):
    zones = spark.createDataFrame([("a", square(0.0)), ("b", square(2.0))], ZONE_SCHEMA)
    at = lambda key, hour, x: {"unique_key": key, "date": utc(2020, 1, 6, hour), "updated_on": utc(2021, 1, 1), "primary_type": "HOMICIDE", "longitude": x, "latitude": 0.5}
    current = incidents(spark, [at(1, 12, 0.5), at(2, 12, 2.5), at(3, 12, 2.5), at(4, 13, 0.5), at(5, 13, 1.5)])
    assert [tuple(r) for r in zone_hour_counts(current, zones, ordered=True).collect()] == [
        (2, "b", "Monday", "January", "2020-01-06", "6"), (1, "a", "Monday", "January", "2020-01-06", "6"), (1, "a", "Monday", "January", "2020-01-06", "7"),
    ]
