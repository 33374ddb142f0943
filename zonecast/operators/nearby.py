"""How many points lie within a distance of each place, without comparing all that are near each other."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Points compared with places at once; they should fit the processor's cache.
_PAIRS = 100_000


def near_ranges(start: np.ndarray, end: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """All j with ``start[i] <= j < end[i]``, in pieces: a slice of the i, how many j each has, and these j."""
    size = np.maximum(end - start, 0)
    before = np.cumsum(size) - size
    low = 0
    while low < len(size):
        high = max(low + 1, int(np.searchsorted(before, before[low] + _PAIRS)))
        some = size[low:high]
        shift = start[low:high] - before[low:high] + before[low]
        yield slice(low, high), some, np.arange(some.sum()) + np.repeat(shift, some)
        low = high


def weights_within(px: np.ndarray, py: np.ndarray, x: np.ndarray, y: np.ndarray, n: np.ndarray, reach: float) -> np.ndarray:
    """The sum of ``n`` over the points (``x``, ``y``) within ``reach`` of each place (``px``, ``py``).

    Points lie in rows, sorted along each.  The circle around a place holds one
    stretch of a row for certain, which a running total adds up; only points
    at the ends of the stretch are measured.
    """
    total = np.zeros(len(px), np.int64)
    if not len(px) or not len(x):
        return total
    height = 2 * reach / np.clip(int(np.sqrt(len(x) / 50)), 1, 512)
    row = np.floor(y / height)
    order = np.lexsort([x, row])
    x, y, row, sums = x[order], y[order], row[order], np.r_[0, np.cumsum(n[order])]
    n = n[order]
    places = np.argsort(py, kind="stable")
    sorted_y, slack = py[places], reach * 1e-6
    first = np.flatnonzero(np.r_[True, np.diff(row) != 0])
    for low, high in zip(first, np.r_[first[1:], len(x)]):
        own, bottom, top = x[low:high], y[low:high].min(), y[low:high].max()
        at = places[np.searchsorted(sorted_y, bottom - reach - slack) : np.searchsorted(sorted_y, top + reach + slack, "right")]
        at = at[np.argsort(px[at])]
        least = np.maximum(np.maximum(bottom - py[at], py[at] - top), 0)
        most = np.maximum(np.abs(py[at] - bottom), np.abs(py[at] - top))
        outer = np.sqrt(np.maximum(reach**2 - least**2, 0)) + slack
        inner = np.sqrt(np.maximum(reach**2 - most**2, 0)) - slack
        start, end = low + np.searchsorted(own, px[at] - outer), low + np.searchsorted(own, px[at] + outer, "right")
        sure = low + np.searchsorted(own, px[at] - inner)
        until = np.where(inner > 0, low + np.searchsorted(own, px[at] + inner, "right"), sure)
        sure, until = np.clip(sure, start, end), np.clip(until, start, end)
        total[at] += sums[until] - sums[sure]
        for one, other in ((start, sure), (until, end)):
            for some, size, j in near_ranges(one, other):
                dx, dy = np.repeat(px[at[some]], size) - x[j], np.repeat(py[at[some]], size) - y[j]
                found = np.r_[0, np.cumsum(np.where(dx * dx + dy * dy <= reach * reach, n[j], 0))]
                total[at[some]] += np.diff(found[np.r_[0, np.cumsum(size)]])
    return total


def _square(place: str, side: float, reach: float) -> Column:
    """The squares that hold a coordinate or lie within ``reach`` of it."""
    return F.explode(F.sequence(F.floor((F.col(place) - reach) / side), F.floor((F.col(place) + reach) / side)))


def covered_by(candidates: DataFrame, victims: DataFrame, feet: float) -> DataFrame:
    """``x``, ``y`` and ``covers``: the sum of ``n`` over ``victims`` (``x``, ``y``, ``n``) within ``feet`` of each candidate."""
    side = 4 * feet
    there = victims.select("x", "y", "n", _square("x", side, feet * 1.001).alias("cx")).select("x", "y", "n", "cx", _square("y", side, feet * 1.001).alias("cy"))
    here = candidates.select("x", "y", F.lit(None).cast("long").alias("n"), F.floor(F.col("x") / side).alias("cx"), F.floor(F.col("y") / side).alias("cy"))

    def count(table: pa.Table) -> pa.Table:
        asked = table.column("n").is_null().to_numpy()
        x, y = table.column("x").to_numpy(), table.column("y").to_numpy()
        n = table.column("n").fill_null(0).to_numpy()
        covers = weights_within(x[asked], y[asked], x[~asked], y[~asked], n[~asked], feet)
        return pa.table({"x": x[asked], "y": y[asked], "covers": covers})

    return here.union(there.select(here.columns)).groupBy("cx", "cy").applyInArrow(count, "x double, y double, covers long").where("covers > 0")
