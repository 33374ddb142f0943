"""Distributed point-in-polygon join of incidents to census zones.

Catalyst has no spatial join strategy: a join on ``point_in_polygon`` alone
plans as a nested-loop join over every (incident, zone) pair.  Instead the
plane is cut into square grid cells.  Each zone is listed once per cell its
bounding box touches and each point belongs to exactly one cell, so the join
becomes an equi-join on the cell id with a cheap box test and the exact
containment test in the join condition.  Each zone's edges are flattened
once, on the zone side, so the per-point test is a single pass over a short
array.  A point never meets the same zone twice, so no de-duplication is
needed.  Zones far larger than most are listed in a coarser grid, whose cells
are eight times wider from one level to the next, so a zone never takes more
than 81 cells; a point then looks in one cell of each level in use.

Size and skew:

* The zone side is broadcast only when its exploded size, measured with a
  small job over the zones alone (cells, vertices and edges counted), is
  under ``broadcast_bytes``.  Then the incidents are never shuffled for the
  join, and a crowded cell costs no more than any other.
* Otherwise both sides are hash-partitioned on the cell in a sort-merge join
  (hinted, so a low size estimate cannot turn it into a broadcast).  A cell
  crowded with points (one block can hold a tenth of all incidents) is then
  split by adaptive execution's skew-join handling, which cuts the crowded
  partition into pieces sized from the actual shuffle statistics and gives
  each piece a copy of that cell's few zones.  ``salts > 1`` adds a fixed
  salt instead: points take a hash of their key and every zone cell is
  replicated once per salt value, which spreads every cell but multiplies
  the zone side.  The salt is a hash, not a random number, so a recomputed
  task after an executor loss sees the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.geometry import point_in_edges, polygon_bounds, polygon_edges

# Largest zone index broadcast to every task, in estimated bytes.
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024
# Estimated bytes per cell row and per stored vertex or edge (doubles plus overhead).
_ROW_BYTES = 96
_EDGE_BYTES = 40
_VERTEX_BYTES = 24
# Cells are this many times wider from one level to the next, and a zone spans at most as many of its level.
GRID_STEP = 8
DEFAULT_SALTS = 1


@dataclass(frozen=True)
class ZoneIndex:
    """Zones exploded to grid cells, with the cell size, row count and estimated bytes.

    ``bytes`` covers what the join needs (ids, boxes, edges); ``geometry_bytes``
    is the extra cost of carrying the polygons along.
    """

    cells: DataFrame
    cell_size: float
    rows: int
    bytes: int
    geometry_bytes: int = 0
    levels: tuple[int, ...] = (0,)


def _cell_size(base: float, level) -> F.Column:
    return F.lit(base) * F.pow(F.lit(float(GRID_STEP)), level)


def valid_zones(zones: DataFrame) -> DataFrame:
    """Zones that can match a point: non-NULL id and non-empty polygon."""
    return zones.where(
        F.col("geo_id").isNotNull()
        & F.col("blockgroup_geom").isNotNull()
        & (F.size("blockgroup_geom") > 0)
    )


def default_cell_size(zones: DataFrame) -> float:
    """About the median zone width or height, from one small job over the zones."""
    b = polygon_bounds("blockgroup_geom")
    row = (
        valid_zones(zones)
        .select(b.alias("b"))
        .select(F.greatest(F.col("b.max_x") - F.col("b.min_x"), F.col("b.max_y") - F.col("b.min_y")).alias("w"))
        .where(F.col("w") > 0)
        .agg(F.percentile_approx("w", 0.5, 1000).alias("median"))
        .first()
    )
    median = row["median"] if row is not None else None
    return float(median) if median else 1.0


def build_zone_index(zones: DataFrame, cell_size: float | None = None) -> ZoneIndex:
    """Explode every matchable zone to the grid cells its bounding box covers."""
    if cell_size is None:
        cell_size = default_cell_size(zones)
    width = F.greatest(F.col("bbox.max_x") - F.col("bbox.min_x"), F.col("bbox.max_y") - F.col("bbox.min_y"))
    size = _cell_size(float(cell_size), F.col("_level"))
    cells = (
        valid_zones(zones)
        .withColumn("bbox", polygon_bounds("blockgroup_geom"))
        .withColumn("_edges", polygon_edges("blockgroup_geom"))
        .where(F.col("bbox.min_x").isNotNull() & F.col("bbox.min_y").isNotNull())
        .withColumn("_level", F.greatest(F.lit(0), F.ceil(F.log(float(GRID_STEP), width / cell_size)) - 1).cast("int"))
        .withColumn(
            "cx",
            F.explode(F.sequence(F.floor(F.col("bbox.min_x") / size), F.floor(F.col("bbox.max_x") / size))),
        )
        .withColumn(
            "cy",
            F.explode(F.sequence(F.floor(F.col("bbox.min_y") / size), F.floor(F.col("bbox.max_y") / size))),
        )
    )
    stats = cells.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.size("_edges")).alias("edges"),
        F.sum(F.size(F.flatten("blockgroup_geom"))).alias("vertices"),
        F.sum(F.length("geo_id")).alias("id_bytes"),
        F.array_sort(F.collect_set("_level")).alias("levels"),
    ).first()
    rows = int(stats["rows"] or 0)
    size_bytes = rows * _ROW_BYTES + int(stats["edges"] or 0) * _EDGE_BYTES + int(stats["id_bytes"] or 0)
    geometry_bytes = int(stats["vertices"] or 0) * _VERTEX_BYTES
    return ZoneIndex(cells=cells, cell_size=float(cell_size), rows=rows, bytes=size_bytes,
                     geometry_bytes=geometry_bytes, levels=tuple(stats["levels"]) or (0,))


def spatial_join(
    points: DataFrame,
    zones: DataFrame | ZoneIndex,
    lon: str = "longitude",
    lat: str = "latitude",
    salt_key: str = "unique_key",
    cell_size: float | None = None,
    broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
    salts: int = DEFAULT_SALTS,
    keep_geometry: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Pair each point with every zone strictly containing it.

    Returns the point columns plus the zone columns (``blockgroup_geom`` only
    when ``keep_geometry``).  Points with a NULL coordinate, zones with a NULL id
    or polygon, and points on a zone boundary never match; a point inside
    overlapping zones yields one row per zone.  With ``how="left"`` every
    point is kept, and a point inside no zone gives exactly one row with NULL
    zone columns, because the containment test is part of the join
    condition.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be 'inner' or 'left'")
    index = zones if isinstance(zones, ZoneIndex) else build_zone_index(zones, cell_size)
    if how == "left" and len(index.levels) > 1:
        # Points inside a zone of any level, then those inside none.
        options = {"lon": lon, "lat": lat, "salt_key": salt_key, "broadcast_bytes": broadcast_bytes, "salts": salts, "keep_geometry": keep_geometry}
        inside, outside = spatial_join(points, index, **options), points
        for level in index.levels:
            one = replace(index, cells=index.cells.where(F.col("_level") == level), levels=(level,))
            outside = spatial_join(outside, one, how="left", **options).where(F.col("geo_id").isNull()).select(*points.columns)
        return inside.unionByName(outside, allowMissingColumns=True)
    pts = points.withColumn("_at", F.lit(index.levels[0]))
    if how == "inner":
        pts = pts.where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
        if len(index.levels) > 1:
            pts = pts.withColumn("_at", F.explode(F.array(*map(F.lit, index.levels))))
    size = _cell_size(index.cell_size, F.col("_at"))
    pts = pts.withColumn("_cx", F.floor(F.col(lon) / size)).withColumn("_cy", F.floor(F.col(lat) / size))
    # The polygon itself travels only when asked for: the test needs the edges.
    skip = ("cx", "cy") if keep_geometry else ("cx", "cy", "blockgroup_geom")
    zone_cols = [c for c in index.cells.columns if c not in skip]
    payload = index.bytes + (index.geometry_bytes if keep_geometry else 0)
    cells = index.cells.select(F.col("cx").alias("_zcx"), F.col("cy").alias("_zcy"), *zone_cols)
    px, py = F.col(lon), F.col(lat)
    cond = (
        (F.col("_at") == F.col("_level"))
        & (F.col("_cx") == F.col("_zcx"))
        & (F.col("_cy") == F.col("_zcy"))
        & (px > F.col("bbox.min_x"))
        & (px < F.col("bbox.max_x"))
        & (py > F.col("bbox.min_y"))
        & (py < F.col("bbox.max_y"))
        & point_in_edges(px, py, F.col("_edges"))
    )
    if payload <= broadcast_bytes:
        joined = pts.join(F.broadcast(cells), cond, how)
    elif salts <= 1:
        joined = pts.join(cells.hint("shuffle_merge"), cond, how)
    else:
        pts = pts.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_key)), F.lit(salts)))
        cells = cells.withColumn("_zsalt", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))))
        joined = pts.join(cells.hint("shuffle_merge"), cond & (F.col("_salt") == F.col("_zsalt")), how)
        joined = joined.drop("_salt", "_zsalt")
    return joined.drop("_at", "_level", "_cx", "_cy", "_zcx", "_zcy", "bbox", "_edges")
