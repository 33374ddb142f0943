"""The nearest zone of points that lie in none, however far away, without comparing every point with every zone.

Zone edges are listed in square grid cells, and the cells in coarser and coarser
grids up to a handful.  A point starts with the coarsest and goes down: a cell
that holds part of an edge bounds the distance from above by its far corner and
from below by its near side, so cells that begin behind another's far corner are
dropped before their own cells are looked at.  What is left are the edges in a
few small cells, whose distances are then measured.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.geometry import polygon_edges
from zonecast.operators.reuse import persist_for_reuse
from zonecast.operators.spatial import default_cell_size, valid_zones

METRES_PER_DEGREE = 111195.0
#: Zones that are less than this further away than the nearest one are as near.
TIE_METRES = 0.001
#: Cells are this many times wider from one grid to the next.
_SPAN = 4


def _usable(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value)


def edge_cells(zones: DataFrame, size: float) -> DataFrame:
    """``geo_id``, the ends of an edge, and each cell (``cx``, ``cy``) that one of its pieces, no longer than a cell, may touch."""
    edges = valid_zones(zones).select("geo_id", F.explode(polygon_edges("blockgroup_geom")).alias("e")).select("geo_id", "e.*")
    edges = edges.where(reduce(Column.__and__, [_usable(F.col(c)) for c in ("ax", "ay", "bx", "by")]))
    pieces = F.greatest(F.ceil(F.greatest(F.abs(F.col("bx") - F.col("ax")), F.abs(F.col("by") - F.col("ay"))) / size), F.lit(1))
    cut = edges.withColumn("pieces", pieces).withColumn("piece", F.explode(F.sequence(F.lit(1), "pieces")))

    def cells(a: str, b: str) -> Column:
        ends = [F.floor((F.col(a) + (F.col(b) - F.col(a)) * at / F.col("pieces")) / size) for at in (F.col("piece") - 1, F.col("piece"))]
        return F.explode(F.sequence(F.least(*ends), F.greatest(*ends)))

    return cut.withColumn("cx", cells("ax", "bx")).withColumn("cy", cells("ay", "by")).drop("pieces", "piece").distinct()


def _to_cell(width: float) -> tuple[Column, Column]:
    """Least and greatest distance in metres from a point to its candidate cell."""

    def along(point: str, cell: str, scale: Column) -> tuple[Column, Column]:
        low, high = F.col(cell) * width - F.col(point), (F.col(cell) + 1) * width - F.col(point)
        return F.greatest(low, -high, F.lit(0.0)) * scale, F.greatest(F.abs(low), F.abs(high)) * scale

    near_x, far_x = along("lon", "cx", F.col("per_lon"))
    near_y, far_y = along("lat", "cy", F.lit(METRES_PER_DEGREE))
    return F.hypot(near_x, near_y), F.hypot(far_x, far_y)


def _to_edge() -> Column:
    """Distance in metres from a point to an edge, on the plane around the point."""
    scale = {"x": F.col("per_lon"), "y": F.lit(METRES_PER_DEGREE)}
    ax, bx = ((F.col(c) - F.col("lon")) * scale["x"] for c in ("ax", "bx"))
    ay, by = ((F.col(c) - F.col("lat")) * scale["y"] for c in ("ay", "by"))
    dx, dy = bx - ax, by - ay
    length = dx * dx + dy * dy
    at = F.when(length > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), -(ax * dx + ay * dy) / length))).otherwise(0.0)
    return F.hypot(ax + at * dx, ay + at * dy)


def nearest_zone(points: DataFrame, zones: DataFrame) -> DataFrame:
    """``lon``, ``lat``, ``geo_id`` and ``distance_m`` for each different pair of coordinates of ``points`` (``lon``, ``lat``).

    Points with a NULL or NaN coordinate have no row, and there are no rows
    when no zone has an edge.
    """
    size = default_cell_size(zones)
    edges = persist_for_reuse(edge_cells(zones, size))
    extent = edges.agg(F.min("cx"), F.max("cx"), F.min("cy"), F.max("cy")).first()
    places = points.where(_usable(F.col("lon")) & _usable(F.col("lat"))).select("lon", "lat").distinct()
    places = places.withColumn("per_lon", F.cos(F.radians("lat")) * METRES_PER_DEGREE)
    if extent[0] is None:
        return places.where("false").select("lon", "lat", F.lit("").alias("geo_id"), F.lit(0.0).alias("distance_m"))

    wider = lambda grid: grid.select(F.floor(F.col("cx") / _SPAN).alias("cx"), F.floor(F.col("cy") / _SPAN).alias("cy")).distinct()
    grids, width = [edges.select("cx", "cy").distinct()], max(extent[1] - extent[0], extent[3] - extent[2])
    while width >= _SPAN:
        grids.append(wider(grids[-1]))
        width //= _SPAN
    top = [F.struct(F.lit(row.cx).alias("cx"), F.lit(row.cy).alias("cy")) for row in grids[-1].collect()]  # a few cells
    near = places.select("*", F.inline(F.array(*top)))
    for level in range(len(grids) - 1, -1, -1):
        least, most = _to_cell(size * _SPAN**level)
        bounded = near.withColumn("least", least).withColumn("most", most)
        reach = bounded.groupBy("lon", "lat").agg((F.min("most") + TIE_METRES).alias("reach"))
        near = bounded.join(reach, ["lon", "lat"]).where("least <= reach").select("lon", "lat", "per_lon", "cx", "cy")
        if level:
            finer = grids[level - 1].select(F.floor(F.col("cx") / _SPAN).alias("px"), F.floor(F.col("cy") / _SPAN).alias("py"), F.col("cx").alias("x"), F.col("cy").alias("y"))
            near = near.join(finer, (near.cx == finer.px) & (near.cy == finer.py)).select("lon", "lat", "per_lon", F.col("x").alias("cx"), F.col("y").alias("cy"))
            near = persist_for_reuse(near)
    measured = near.join(edges, ["cx", "cy"]).groupBy("lon", "lat", "geo_id").agg(F.min(_to_edge()).alias("d"))
    measured = persist_for_reuse(measured)
    nearest = measured.groupBy("lon", "lat").agg(F.min("d").alias("distance"))
    tied = measured.join(nearest, ["lon", "lat"]).where(F.col("d") < F.col("distance") + TIE_METRES)
    return tied.groupBy("lon", "lat").agg(F.min("geo_id").alias("geo_id"), F.first("distance").alias("d")).select(
        "lon", "lat", "geo_id", F.when(F.col("d") < TIE_METRES, 0.0).otherwise(F.col("d")).alias("distance_m"))
