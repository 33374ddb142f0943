"""Point-in-polygon semantics, the grid join's plan, and its two join strategies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonecast.functions.geometry import point_in_edges, point_in_polygon, polygon_edges
from zonecast.operators.spatial import build_zone_index, spatial_join
from zonecast.plans.zones import incident_zone_assignment
from zonecast.plans.common import current_from
from zonecast.sources.tables import ZONE_SCHEMA, read_zones


def _square(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


# Square (0,0)-(4,4) with a square hole (1,1)-(2,2).
HOLED = [_square(0, 0, 4, 4), _square(1, 1, 2, 2)]

POINTS = [
    (1, 3.0, 3.0, True),     # interior
    (2, 0.5, 1.0, True),     # ray runs along the hole's edge line
    (3, 1.5, 1.5, False),    # in the hole
    (4, 0.0, 2.0, False),    # on the outer edge
    (5, 4.0, 4.0, False),    # on a vertex
    (6, 1.0, 1.5, False),    # on the hole's edge
    (7, 5.0, 1.0, False),    # outside
    (8, None, 1.0, False),   # missing coordinate
]


def _zones(spark, rows):
    data = [(gid, [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in rings] if rings is not None else None)
            for gid, rings in rows]
    return spark.createDataFrame(data, ZONE_SCHEMA)


def _points(spark, rows):
    return spark.createDataFrame([(k, x, y) for k, x, y, *_ in rows], "unique_key long, longitude double, latitude double")


def test_point_in_polygon_cases(spark):
    zones = _zones(spark, [("holed", HOLED)])
    pts = _points(spark, POINTS)
    matched = {r["unique_key"] for r in spatial_join(pts, zones, cell_size=1.0).collect()}
    assert matched == {k for k, _, _, want in POINTS if want}


@pytest.mark.parametrize("flat", [False, True])
def test_point_in_polygon_expression_on_literal_polygon(spark, flat):
    ring = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in _square(0, 0, 4, 4)])
    hole = F.array(*[F.struct(F.lit(float(x)).alias("x"), F.lit(float(y)).alias("y")) for x, y in _square(1, 1, 2, 2)])
    rings = F.array(ring, hole)
    test = (point_in_edges("longitude", "latitude", polygon_edges(rings)) if flat
            else point_in_polygon("longitude", "latitude", rings))
    got = _points(spark, POINTS).select("unique_key", F.coalesce(test, F.lit(False)).alias("inside"))
    assert {r["unique_key"]: r["inside"] for r in got.collect()} == {k: want for k, _, _, want in POINTS}


def test_concave_multipart_overlapping_and_null_zones(spark):
    concave = [[(0, 0), (6, 0), (6, 6), (4, 6), (4, 2), (2, 2), (2, 6), (0, 6), (0, 0)]]   # a U shape
    two_parts = [_square(10, 0, 12, 2), _square(14, 0, 16, 2)]
    overlap = [_square(0, 0, 3, 3)]
    zones = _zones(spark, [("u", concave), ("parts", two_parts), ("over", overlap), (None, overlap), ("nopoly", None)])
    pts = _points(spark, [(1, 3.0, 4.0, None), (2, 1.0, 1.0, None), (3, 15.0, 1.0, None), (4, 11.0, 1.0, None),
                          (5, 13.0, 1.0, None)])
    got = sorted((r["unique_key"], r["geo_id"]) for r in spatial_join(pts, zones, cell_size=1.0).collect())
    # 1 sits in the U's notch; 2 is in the U and in the overlapping zone; 3 and 4 are in the two parts.
    assert got == [(2, "over"), (2, "u"), (3, "parts"), (4, "parts")]


def test_salted_sort_merge_path_matches_broadcast_path(spark, sf_mid):
    current = current_from(spark, sf_mid).select("unique_key", "longitude", "latitude")
    zones = read_zones(spark, sf_mid)
    index = build_zone_index(zones)
    broadcast = spatial_join(current, index)
    shuffled = spatial_join(current, index, broadcast_bytes=0)
    salted = spatial_join(current, index, broadcast_bytes=0, salts=4)
    a = sorted(tuple(r) for r in broadcast.select("unique_key", "geo_id").collect())
    b = sorted(tuple(r) for r in shuffled.select("unique_key", "geo_id").collect())
    c = sorted(tuple(r) for r in salted.select("unique_key", "geo_id").collect())
    assert a == b == c and len(a) > 0
    assert "SortMergeJoin" in shuffled._jdf.queryExecution().executedPlan().toString() or \
        "ShuffledHashJoin" in shuffled._jdf.queryExecution().executedPlan().toString()


def test_plan_has_no_nested_loop_cartesian_or_python(spark, sf_small):
    df = incident_zone_assignment(current_from(spark, sf_small), read_zones(spark, sf_small))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_left_join_keeps_unmatched_points_once(spark):
    zones = _zones(spark, [("holed", HOLED), ("dup", [_square(2.5, 2.5, 3.5, 3.5)])])
    pts = _points(spark, POINTS)
    for rows, salts in ((10**9, 1), (0, 1), (0, 3)):
        got = spatial_join(pts, zones, cell_size=1.0, how="left", broadcast_bytes=rows, salts=salts).collect()
        by_key = {}
        for r in got:
            by_key.setdefault(r["unique_key"], []).append(r["geo_id"])
        assert sorted(by_key) == [k for k, *_ in POINTS]
        assert sorted(by_key[1]) == ["dup", "holed"]
        assert by_key[2] == ["holed"]
        for k in (3, 4, 5, 6, 7, 8):
            assert by_key[k] == [None]


def test_crowded_cell_is_split_by_adaptive_skew_handling(spark, sf_mid):
    """One block holds a tenth of all incidents; its cell's partition must be split, not run as one task."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        pts = current_from(spark, sf_mid).select("unique_key", "longitude", "latitude")
        df = spatial_join(pts, read_zones(spark, sf_mid), broadcast_bytes=0).groupBy("geo_id").count()
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert "SortMergeJoin(skew=true)" in plan


def test_rings_from_wkt(spark):
    from zonecast.functions.geometry import rings_from_wkt

    # Made-up WKT: a square with a square hole, and a two-part multipolygon.
    rows = [("a", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"),
            ("b", "MULTIPOLYGON (((10 0, 12 0, 12 2, 10 2, 10 0)), ((14 0, 16 0, 16 2, 14 2, 14 0)))"),
            ("c", None)]
    df = spark.createDataFrame(rows, "geo_id string, geometry string").select(
        "geo_id", rings_from_wkt("geometry").alias("blockgroup_geom"))
    got = {r["geo_id"]: r["blockgroup_geom"] for r in df.collect()}
    assert [[(p["x"], p["y"]) for p in ring] for ring in got["a"]] == [
        [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0), (0.0, 0.0)],
        [(1.0, 1.0), (2.0, 1.0), (2.0, 2.0), (1.0, 2.0), (1.0, 1.0)]]
    assert len(got["b"]) == 2 and got["c"] is None
    pts = _points(spark, [(1, 3.0, 3.0, None), (2, 1.5, 1.5, None), (3, 15.0, 1.0, None), (4, 13.0, 1.0, None)])
    matched = sorted((r["unique_key"], r["geo_id"]) for r in spatial_join(pts, df, cell_size=1.0).collect())
    assert matched == [(1, "a"), (3, "b")]


def test_zone_index_size_estimate(spark, sf_mid):
    index = build_zone_index(read_zones(spark, sf_mid))
    assert index.rows == index.cells.count() > 0
    # At least the doubles of every edge and vertex held by the index.
    edges, vertices = index.cells.select(F.sum(F.size("_edges")), F.sum(F.size(F.flatten("blockgroup_geom")))).first()
    assert index.bytes >= edges * 32 and index.geometry_bytes >= vertices * 16


def test_make_point_longitude_first_and_null_when_incomplete(spark):
    from zonecast.functions.geometry import make_point

    df = spark.createDataFrame([(-87.6, 41.8), (None, 41.8), (-87.6, None)], "lon double, lat double")
    got = [r["p"] for r in df.select(make_point("lon", "lat").alias("p")).collect()]
    assert (got[0]["x"], got[0]["y"]) == (-87.6, 41.8) and got[1] is None and got[2] is None


def test_geometry_travels_only_when_asked(spark):
    zones = _zones(spark, [("holed", HOLED)])
    pts = _points(spark, POINTS)
    assert "blockgroup_geom" not in spatial_join(pts, zones, cell_size=1.0).columns
    kept = spatial_join(pts, zones, cell_size=1.0, keep_geometry=True).collect()
    assert len(kept) == 2 and all(len(r["blockgroup_geom"]) == 2 for r in kept)


def test_wkt_zone_files_read_into_rings(spark, scratch_dir):
    from zonecast.sources.tables import read_zones_wkt

    # Made-up zones stored as WKT text.
    path = f"{scratch_dir}/zones_wkt"
    spark.createDataFrame(
        [("sq", "POLYGON ((0 0, 4 0, 4 4, 0 4, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"), ("gone", None)],
        "geo_id string, geometry string",
    ).write.parquet(path)
    zones = read_zones_wkt(spark, path)
    assert zones.schema["blockgroup_geom"].dataType == ZONE_SCHEMA["blockgroup_geom"].dataType
    matched = {r["unique_key"] for r in spatial_join(_points(spark, POINTS), zones, cell_size=1.0).collect()}
    assert matched == {k for k, _, _, want in POINTS if want}


def test_one_huge_zone_among_small_ones_keeps_the_index_small(spark):
    small = [(f"s{i}", [_square(i * 0.01, 0, i * 0.01 + 0.01, 0.01)]) for i in range(60)]
    index = build_zone_index(_zones(spark, [*small, ("huge", [_square(-1, -1, 9, 4)])]))
    assert index.rows < 2_000 and len(index.levels) == 2
    pts = _points(spark, [(1, 0.005, 0.005, None), (2, 8.0, 3.0, None), (3, 20.0, 3.0, None), (4, None, 3.0, None)])
    inner = sorted((r["unique_key"], r["geo_id"]) for r in spatial_join(pts, index).collect())
    assert inner == [(1, "huge"), (1, "s0"), (2, "huge")]
    for size in (10**9, 0):
        left = {(r["unique_key"], r["geo_id"]) for r in spatial_join(pts, index, how="left", broadcast_bytes=size).collect()}
        assert left == {*inner, (3, None), (4, None)}
