"""Approximate reports stay within their stated error of exact brute-force answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from zonecast.plans import history, zones
from zonecast.plans.common import current_from
from zonecast.sources.tables import read_zones


def test_approx_cases_within_five_percent(spark, sf_mid):
    approx = {r["year"]: r["cases_approx"] for r in history.run_approx_cases_by_year(spark, sf_mid).collect()}
    exact = {r["year"]: r["cases"] for r in history.run_cases_vs_victims_by_year(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n, (year, approx[year], n)


def test_zone_quantiles_within_one_percent_rank(spark, odd_dir):
    current = current_from(spark, odd_dir)
    counts = sorted(r["c"] for r in zones.zone_incident_counts(current, read_zones(spark, odd_dir), "HOMICIDE").collect())
    n = len(counts)
    got = {r["quantile"]: r["value"] for r in zones.run_approx_zone_count_quantiles(spark, odd_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, v in got.items():
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == v]
        assert ranks, (q, v)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9, (q, v, target)


def test_zone_counts_include_empty_zones(spark, sf_small):
    current = current_from(spark, sf_small)
    counts = zones.zone_incident_counts(current, read_zones(spark, sf_small), "HOMICIDE")
    with_polygon = read_zones(spark, sf_small).where(
        F.col("geo_id").isNotNull() & F.col("blockgroup_geom").isNotNull()
    ).count()
    assert counts.count() == with_polygon


def test_zone_with_empty_ring_list_counts_zero(spark):
    from zonecast.sources.tables import ZONE_SCHEMA

    square = [[{"x": 0.0, "y": 0.0}, {"x": 2.0, "y": 0.0}, {"x": 2.0, "y": 2.0}, {"x": 0.0, "y": 2.0},
               {"x": 0.0, "y": 0.0}]]
    zs = spark.createDataFrame([("full", square), ("empty", []), ("none", None)], ZONE_SCHEMA)
    pts = spark.createDataFrame([(1, 1.0, 1.0, "HOMICIDE")],
                                "unique_key long, longitude double, latitude double, primary_type string")
    got = {r["geo_id"]: r["c"] for r in zones.zone_incident_counts(pts, zs, "HOMICIDE").collect()}
    assert got == {"full": 1, "empty": 0}
