"""Point-in-polygon as a built-in column expression.

A polygon is an ``array<array<struct<x, y>>>``: a list of closed rings, with
x the longitude and y the latitude.  A point is inside when it lies strictly
inside an odd number of rings, which covers holes and zones made of several
parts; a point on any edge or vertex is never inside.  Edges are straight
lines in degrees.

The test uses only cross products and comparisons (no division), so it is
exact for points on vertices and on axis-parallel edges and cannot raise a
division-by-zero error under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_point(lon, lat) -> Column:
    """A point struct (x = longitude, y = latitude); NULL when either part is NULL."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(), F.struct(lon.alias("x"), lat.alias("y")))


def ring_edges(ring: Column) -> Column:
    """Array of (a, b) vertex pairs for consecutive vertices of a closed ring."""
    n = F.greatest(F.coalesce(F.size(ring), F.lit(0)) - 1, F.lit(0))
    return F.arrays_zip(
        F.slice(ring, F.lit(1), n).alias("a"),
        F.slice(ring, F.lit(2), n).alias("b"),
    )


def _cross(e: Column, px: Column, py: Column) -> Column:
    a, b = e["a"], e["b"]
    return (b["x"] - a["x"]) * (py - a["y"]) - (px - a["x"]) * (b["y"] - a["y"])


def _on_edge(e: Column, px: Column, py: Column) -> Column:
    a, b = e["a"], e["b"]
    return (
        (_cross(e, px, py) == 0)
        & (px >= F.least(a["x"], b["x"]))
        & (px <= F.greatest(a["x"], b["x"]))
        & (py >= F.least(a["y"], b["y"]))
        & (py <= F.greatest(a["y"], b["y"]))
    )


def _crosses_ray(e: Column, px: Column, py: Column) -> Column:
    """Edge crosses the ray from the point towards +x (half-open in y)."""
    a, b = e["a"], e["b"]
    straddles = (a["y"] > py) != (b["y"] > py)
    return straddles & ((_cross(e, px, py) > 0) == (b["y"] > a["y"]))


def on_ring_boundary(ring: Column, px: Column, py: Column) -> Column:
    return F.exists(ring_edges(ring), lambda e: _on_edge(e, px, py))


def ring_crossings(ring: Column, px: Column, py: Column) -> Column:
    return F.size(F.filter(ring_edges(ring), lambda e: _crosses_ray(e, px, py)))


def point_in_polygon(px, py, rings) -> Column:
    """True when (px, py) is strictly inside an odd number of the rings.

    False on any ring's boundary, and NULL (treated as no match by filters)
    for NULL coordinates or a NULL polygon.
    """
    px, py, rings = _col(px), _col(py), _col(rings)
    on_boundary = F.exists(rings, lambda r: on_ring_boundary(r, px, py))
    inside_rings = F.size(F.filter(rings, lambda r: ring_crossings(r, px, py) % 2 == 1))
    return ~on_boundary & (inside_rings % 2 == 1)


def polygon_bounds(rings) -> Column:
    """Bounding box of a polygon as struct(min_x, max_x, min_y, max_y)."""
    pts = F.flatten(_col(rings))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("min_x"),
        F.array_max(xs).alias("max_x"),
        F.array_min(ys).alias("min_y"),
        F.array_max(ys).alias("max_y"),
    )


def polygon_edges(rings) -> Column:
    """All edges of all rings as one flat ``array<struct<ax, ay, bx, by>>``.

    Built once per zone, so the per-point test walks a flat array instead of
    pairing up ring vertices again for every candidate point.
    """
    def ring_to_edges(r):
        return F.transform(ring_edges(r), lambda e: F.struct(
            e["a"]["x"].alias("ax"), e["a"]["y"].alias("ay"), e["b"]["x"].alias("bx"), e["b"]["y"].alias("by")))

    return F.flatten(F.transform(_col(rings), ring_to_edges))


def point_in_edges(px, py, edges) -> Column:
    """``point_in_polygon`` over a precomputed flat edge list.

    The parity of the total number of crossings over all rings equals the
    parity of the number of rings the point is inside, so one count over the
    flat list decides containment; any edge through the point rules it out.
    """
    px, py, edges = _col(px), _col(py), _col(edges)

    def cross(e):
        return (e["bx"] - e["ax"]) * (py - e["ay"]) - (px - e["ax"]) * (e["by"] - e["ay"])

    def on_edge(e):
        return (
            (cross(e) == 0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"]))
        )

    def crosses(e):
        return ((e["ay"] > py) != (e["by"] > py)) & ((cross(e) > 0) == (e["by"] > e["ay"]))

    return ~F.exists(edges, on_edge) & (F.size(F.filter(edges, crosses)) % 2 == 1)


def rings_from_wkt(text) -> Column:
    """Polygon rings from WKT text (``POLYGON`` or ``MULTIPOLYGON``), built-in functions only.

    Every innermost parenthesised coordinate list becomes one ring of
    ``struct<x, y>`` points.  The parts of a multipolygon are listed as further
    rings, which the odd-count containment rule treats correctly, since parts
    do not overlap and each hole lies inside its own part.  NULL text gives a
    NULL polygon.
    """
    rings = F.regexp_extract_all(_col(text), F.lit(r"\(([^()]+)\)"), 1)

    def to_point(p):
        xy = F.split(F.trim(p), r"\s+")
        return F.struct(xy[0].cast("double").alias("x"), xy[1].cast("double").alias("y"))

    return F.transform(rings, lambda r: F.transform(F.split(r, ","), to_point))
