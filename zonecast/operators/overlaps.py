"""How much zones overlap, by cutting the edges of two zones into horizontal strips."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.operators.spatial import GRID_STEP, build_zone_index, valid_zones


def _edges(polygons: list) -> tuple[np.ndarray, np.ndarray]:
    """Edges (x1, y1, x2, y2) that are not level, and which polygon each belongs to."""
    rows, owner = [], []
    for number, rings in enumerate(polygons):
        for ring in rings:
            points = np.array([(p["x"], p["y"]) for p in ring], float).reshape(-1, 2)
            rows.append(np.hstack([points[:-1], points[1:]]))
            owner += [number] * max(0, len(points) - 1)
    edges = np.vstack(rows) if rows else np.zeros((0, 4))
    kept = np.isfinite(edges).all(1) & (edges[:, 1] != edges[:, 3])
    return edges[kept], np.array(owner, int)[kept]


def _crossings(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The heights at which edges of ``a`` cross edges of ``b``."""
    ax, ay, bx, by = (a[:, None, i] for i in range(4))
    cx, cy, dx, dy = (b[None, :, i] for i in range(4))
    across = (bx - ax) * (dy - cy) - (by - ay) * (dx - cx)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = ((cx - ax) * (dy - cy) - (cy - ay) * (dx - cx)) / across
        t = ((cx - ax) * (by - ay) - (cy - ay) * (bx - ax)) / across
    hit = (across != 0) & (s >= 0) & (s <= 1) & (t >= 0) & (t <= 1)
    return (ay + s * (by - ay))[hit]


def areas(first: list, second: list) -> tuple[float, float, float]:
    """Area common to two zones, and of each; a zone is a list of polygons, and a point is in it when an odd number of rings of any holds it.

    Between two neighbouring heights at which edges begin, end or cross, no
    edges cross, so each strip is a row of trapezoids.
    """
    a, of_a = _edges(first)
    b, of_b = _edges(second)
    both, owner = np.vstack([a, b]), np.r_[of_a, of_b + len(first)]
    if not len(both):
        return 0.0, 0.0, 0.0
    heights = np.unique(np.r_[both[:, 1], both[:, 3], _crossings(both, both)])
    total = np.zeros(3)
    for low in range(0, len(heights) - 1, 256):
        at = heights[low : low + 257]
        middle, tall = (at[:-1] + at[1:]) / 2, np.diff(at)
        spans = (np.minimum(both[:, 1], both[:, 3]) < middle[:, None]) & (np.maximum(both[:, 1], both[:, 3]) > middle[:, None])
        x = both[:, 0] + (middle[:, None] - both[:, 1]) * (both[:, 2] - both[:, 0]) / (both[:, 3] - both[:, 1])
        order = np.argsort(np.where(spans, x, np.inf), 1)
        x = np.take_along_axis(np.where(spans, x, 0), order, 1)
        spans = np.take_along_axis(spans, order, 1)
        inside = np.zeros((2, *x.shape), bool)
        for polygon in range(len(first) + len(second)):
            odd = np.cumsum(spans & (owner[order] == polygon), 1) % 2 == 1
            inside[int(polygon >= len(first))] |= odd
        wide = np.where(spans[:, 1:], np.diff(x, axis=1), 0) * tall[:, None]
        total += [wide[part[:, :-1]].sum() for part in (inside[0] & inside[1], inside[0], inside[1])]
    return tuple(total.tolist())


def zone_overlaps(zones: DataFrame, least_share: float = 1e-4) -> DataFrame:
    """Pairs of zones that share more than ``least_share`` of the smaller one: ``area`` in square degrees, and its share of each.

    Only zones whose boxes meet in a grid cell are compared.  All polygons with
    one id are one zone.
    """
    index = build_zone_index(zones)
    listed = index.cells.select("geo_id", "bbox", F.col("_level").alias("level"), "cx", "cy")
    # A zone looks for others in its own grid and, for larger ones, in the coarser grids.
    level = F.explode(F.array(*map(F.lit, index.levels)))
    size = F.lit(index.cell_size) * F.pow(F.lit(float(GRID_STEP)), F.col("level"))
    boxes = index.cells.select("geo_id", "bbox", "_level").distinct().withColumn("level", level).where("level >= _level")
    cells = lambda axis: F.explode(F.sequence(F.floor(F.col(f"bbox.min_{axis}") / size), F.floor(F.col(f"bbox.max_{axis}") / size)))
    looking = boxes.withColumn("cx", cells("x")).withColumn("cy", cells("y")).select(F.col("geo_id").alias("one"), F.col("bbox").alias("box"), "level", "cx", "cy")
    meets = " AND ".join(f"box.min_{c} < bbox.max_{c} AND bbox.min_{c} < box.max_{c}" for c in "xy")
    pairs = looking.join(listed, ["level", "cx", "cy"]).where(f"one <> geo_id AND {meets}").select(F.least("one", "geo_id").alias("geo_id"), F.greatest("one", "geo_id").alias("other_geo_id")).distinct()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([areas(*pair) for pair in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]).reshape(-1, 3)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, found.T.copy())], ["geo_id", "other_geo_id", "area", "own", "other"])

    shapes = valid_zones(zones).groupBy("geo_id").agg(F.collect_list("blockgroup_geom").alias("polygons"))
    compared = pairs.join(shapes, "geo_id").join(shapes.toDF("other_geo_id", "other_polygons"), "other_geo_id").select("geo_id", "other_geo_id", "polygons", "other_polygons")
    measured = compared.mapInArrow(measure, "geo_id string, other_geo_id string, area double, own double, other double")
    return measured.where(F.col("area") > least_share * F.least("own", "other")).select(
        "geo_id", "other_geo_id", "area", (F.col("area") / F.col("own")).alias("share"), (F.col("area") / F.col("other")).alias("other_share"))
