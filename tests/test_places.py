"""Nearest zones, overlaps, patrol posts and the density surface against full comparisons and worked answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from zonecast.operators.overlaps import areas as common_areas
from zonecast.operators.overlaps import zone_overlaps
from zonecast.plans import places
from zonecast.plans.common import current_from
from zonecast.plans.zones import run_unmatched_incidents
from zonecast.sources.tables import INCIDENT_SCHEMA, ZONE_SCHEMA, read_zones


def box(x, y, width=1.0, height=1.0):
    x, y, width, height = map(float, (x, y, width, height))
    return [(x, y), (x + width, y), (x + width, y + height), (x, y + height), (x, y)]


def incidents(spark, rows):
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    given = {"date": at, "updated_on": at, "primary_type": "HOMICIDE"}
    return spark.createDataFrame([tuple((given | {"unique_key": i} | row).get(name) for name in INCIDENT_SCHEMA.names) for i, row in enumerate(rows)], INCIDENT_SCHEMA)


def plain_nearest(lon, lat, zones):
    """Least distance over all edges of all zones, and the first of the zones that near."""
    scale = np.array([math.cos(math.radians(lat)), 1.0]) * 111195
    found = {}
    for geo_id, rings in zones:
        for ring in rings or []:
            for a, b in zip(ring, ring[1:]):
                p, q = (np.array([v[0] - lon, v[1] - lat]) * scale for v in (a, b))
                if np.isfinite([*p, *q]).all():
                    d = q - p
                    t = min(1, max(0, -(p @ d) / (d @ d))) if d @ d else 0
                    found[geo_id] = min(found.get(geo_id, math.inf), float(np.hypot(*(p + t * d))))
    least = min(found.values())
    return min(z for z, d in found.items() if d < least + 0.001), 0.0 if least < 0.001 else least


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_nearest_zone_equals_a_full_comparison(spark, request, tables):
    folder = request.getfixturevalue(tables)
    zones = [(r.geo_id, [[(math.nan if p.x is None else p.x, math.nan if p.y is None else p.y) for p in ring] for ring in r.blockgroup_geom])
             for r in read_zones(spark, folder).where("geo_id IS NOT NULL AND blockgroup_geom IS NOT NULL").collect()]
    got = {r.unique_key: (r.geo_id, r.distance_m) for r in places.run_nearest_zone_assignment(spark, folder).collect()}
    outside = run_unmatched_incidents(spark, folder).where("reason = 'outside_all_zones'").collect()
    assert set(got) == {r.unique_key for r in outside} and len(got) > 5
    for r in outside:
        geo_id, distance = plain_nearest(r.longitude, r.latitude, zones)
        assert got[r.unique_key][0] == geo_id and got[r.unique_key][1] == pytest.approx(distance, abs=1e-6, rel=1e-9)


def test_nearest_zone_of_far_and_unusable_points(spark):
    zones = spark.createDataFrame([("b", [box(0, 0)]), ("a", [box(1, 0)]), ("far", [box(60, 30, 9, 0.1)]), (None, [box(5, 5)]), ("none", None)], ZONE_SCHEMA)
    rows = [{"longitude": x, "latitude": y} for x, y in ((1.0, 2.0), (-150.0, -60.0), (5.5, 4.9), (70.0, 30.0), (math.nan, 0.0), (1.0, 0.5), (None, 1.0))]
    got = {r.unique_key: (r.geo_id, r.distance_m) for r in places.nearest_zone_assignment(incidents(spark, rows), zones).collect()}
    assert {k: v[0] for k, v in got.items()} == {0: "a", 1: "b", 2: "a", 3: "far", 4: None, 5: "a"}
    assert got[0][1] == pytest.approx(111195) and got[4][1] is None and got[5][1] == 0
    assert {r.geo_id for r in places.nearest_zone_assignment(incidents(spark, rows), zones.where("geo_id = 'none'")).collect()} == {None}


def test_common_areas_of_polygons():
    as_points = lambda zone: [[[{"x": x, "y": y} for x, y in ring] for ring in polygon] for polygon in zone]
    areas = lambda first, second: common_areas(as_points(first), as_points(second))
    hole = [box(0, 0, 4, 4), box(1, 1, 2, 2)]
    assert areas([hole], [[box(2, 2, 4, 4)]]) == pytest.approx((3, 12, 16))
    assert areas([[box(0, 0)]], [[box(1, 0)]])[0] == pytest.approx(0)
    triangle = [(0, 0), (4, 0), (0, 4), (0, 0)]
    assert areas([[triangle]], [[box(0, 0, 2, 4)[::-1]]]) == pytest.approx((6, 8, 8))
    assert areas([[box(0, 0, 2, 2)], [box(1, 0, 2, 2)]], [[box(0, 0, 3, 1)]]) == pytest.approx((3, 6, 3))
    assert areas([[[(0, 0), (2, 2), (2, 0), (0, 2), (0, 0)]]], [[box(0, 0, 2, 2)]]) == pytest.approx((2, 2, 4))


def test_overlapping_zones_of_unlike_size(spark):
    rows = [(f"s{i:02}", [box(i, 0)]) for i in range(12)] + [("big", [box(-20, 0.5, 60, 60)]), ("part", [box(3.5, 0)]), ("part", [box(40, 40)]), (None, [box(0, 0)]), ("empty", None)]
    got = {(r.geo_id, r.other_geo_id): (r.area, r.share, r.other_share) for r in zone_overlaps(spark.createDataFrame(rows, ZONE_SCHEMA)).collect()}
    assert set(got) == {("big", f"s{i:02}") for i in range(12)} | {("big", "part"), ("part", "s03"), ("part", "s04")}
    assert got["big", "s03"] == pytest.approx((0.5, 0.5 / 3600, 0.5)) and got["part", "s03"] == pytest.approx((0.5, 0.25, 0.5))


def test_zone_overlaps_of_the_tables(spark, sf_mid):
    got = places.run_zone_overlaps(spark, sf_mid).collect()
    assert got and any("9" in (r.geo_id[-1], r.other_geo_id[-1]) for r in got)
    assert all(0 < r.share <= 1.000001 and r.geo_id < r.other_geo_id for r in got)


def plain_posts(points, posts, feet):
    left, total, out = Counter(points), len(points), []
    while left and len(out) < posts:
        near = lambda p: [q for q in left if (p[0] - q[0]) ** 2 + (p[1] - q[1]) ** 2 <= feet * feet]
        count, x, y = min((-sum(left[q] for q in near(p)), *p) for p in set(points))
        for q in near((x, y)):
            del left[q]
        out.append((len(out) + 1, x, y, -count, 1 - sum(left.values()) / total))
    return out


def test_patrol_posts_equal_a_plain_search(spark, sf_small):
    current = current_from(spark, sf_small)
    points = [(r.x_coordinate, r.y_coordinate) for r in places.located(current).where("primary_type = 'HOMICIDE'").collect()]
    for posts, feet in ((6, 2640), (3, 30_000)):
        got = [tuple(r) for r in places.patrol_posts(current, posts, feet).orderBy("post").collect()]
        want = plain_posts(points, posts, feet)
        assert [r[:4] for r in got] == [r[:4] for r in want] and [r[4] for r in got] == pytest.approx([r[4] for r in want])
    assert places.patrol_posts(current.where("false")).count() == 0


def test_density_adds_up_and_is_fine_where_homicides_are_many(spark, sf_mid):
    current = current_from(spark, sf_mid)
    points = np.array([(r.x_coordinate, r.y_coordinate) for r in places.located(current).where("primary_type = 'HOMICIDE'").collect()])
    got = places.density_surface(current, most=5).toPandas()
    assert got.mass.sum() == pytest.approx(len(points), rel=1e-6)
    assert not got.duplicated(["x_min", "y_min"]).any() and got.width.min() < 10560
    for cell in got.sample(60, random_state=1).itertuples():
        held = ((points >= [cell.x_min, cell.y_min]) & (points < [cell.x_min + cell.width, cell.y_min + cell.width])).all(1).sum()
        assert held <= 5 or cell.width == 330
        corner = np.array([cell.x_min, cell.y_min])
        low, high = (np.clip((corner + side - points) / 2640, -1, 1) for side in (0, cell.width))
        mass = np.prod(0.75 * (high - low) - 0.25 * (high**3 - low**3), 1).sum()
        assert cell.mass == pytest.approx(mass, rel=1e-6, abs=1e-9)
        parent = 2 * cell.width
        if parent <= 10560:
            start = np.floor(corner / parent) * parent
            assert ((points >= start) & (points < start + parent)).all(1).sum() > 5
    assert places.density_surface(current.where("false")).count() == 0
