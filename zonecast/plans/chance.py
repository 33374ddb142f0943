"""Whether homicides follow each other, or gather in space and time, more than chance would have it."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.temporal import local_date, to_local_time
from zonecast.operators.nearby import covered_by, near_ranges
from zonecast.operators.reuse import persist_for_reuse
from zonecast.operators.shuffling import redrawn, shuffled
from zonecast.operators.spatial import spatial_join
from zonecast.plans.analysis import neighbouring_zones
from zonecast.plans.common import HOMICIDE, current_from, of_category
from zonecast.plans.places import located
from zonecast.sources.tables import read_zones

SHUFFLINGS = 99
_DAY = 86_400 * 1_000_000


def first_of_case(homicides: DataFrame) -> DataFrame:
    """Of the victims of one case the earliest, so that a case counts once; a NULL case number is a case too."""
    earliest = Window.partitionBy("case_number").orderBy("date", "unique_key")
    return homicides.withColumn("_victim", F.row_number().over(earliest)).where("_victim = 1").drop("_victim")


# ---------------------------------------------------------------- near repeats

#: The events of so many of the longest delays meet in one task,
_SLAB = 8
#: unless they are more than this: then several tasks share them.
_TILE = 500_000


def _near_pairs(feet: list[int], days: list[int]):
    """Counts pairs of events by distance band and delay band, each for its later event, which must be the task's ``own``.

    Squares as wide as the farthest distance hold their events by time, so an
    event meets only those of the squares around it within the longest delay.
    """
    ends, delays = np.square(np.array(feet, float)), np.array(days, np.int64) * _DAY

    def count(table: pa.Table) -> pa.Table:
        at, x, y, number, own = (table.column(name).to_numpy() for name in ("at", "x", "y", "number", "own"))
        order = np.lexsort([number, at])
        at, x, y, own = at[order], x[order], y[order], own[order]
        # Squares in a frame one wider on each side, numbered row by row.
        cx, cy = (np.unique(np.r_[c - 1, c, c + 1], return_inverse=True)[1][len(c) : 2 * len(c)] for c in (np.floor(x / feet[-1]), np.floor(y / feet[-1])))
        wide = int(cx.max()) + 2
        square = cy * wide + cx
        held = np.argsort(square, kind="stable")
        key = square[held] * len(at) + held
        there = x[held], y[held], at[held]
        own = held[own[held]]
        since = np.searchsorted(at, at[own] - delays[-1])
        total = np.zeros(len(feet) * len(days), np.int64)
        for step in (down * wide + right for down in (-1, 0, 1) for right in (-1, 0, 1)):
            first = (square[own] + step) * len(at)
            for some, size, j in near_ranges(np.searchsorted(key, first + since), np.searchsorted(key, first + own)):
                dx, dy = (np.repeat(c[own[some]], size) - other[j] for c, other in zip((x, y), there))
                distance = dx * dx + dy * dy
                near = np.flatnonzero(distance <= ends[-1])
                distance, delay = distance[near], np.repeat(at[own[some]], size)[near] - there[2][j[near]]
                band = np.zeros(len(near), np.int64)
                for values, limits, weight in ((distance, ends, len(days)), (delay, delays, 1)):
                    for end in limits[:-1]:
                        band += (values > end) * weight
                total += np.bincount(band, minlength=len(total))
        some = np.flatnonzero(total)
        return pa.table({"draw": pa.array(np.full(len(some), table.column("draw")[0].as_py())), "distance": some // len(days), "delay": some % len(days), "n": total[some]})

    return count


def _delay_pairs(days: list[int]):
    """Counts pairs of times in delay bands; ``period`` is 0 for the times a group counts from, 1 for those before."""
    delays = np.array(days, np.int64) * _DAY

    def count(table: pa.Table) -> pa.Table:
        at, earlier = table.column("at").to_numpy(), table.column("earlier").to_numpy()
        own, before = np.sort(at[~earlier]), np.sort(at[earlier])
        rank = np.arange(len(own))
        reach = [np.sum(rank - np.searchsorted(own, own - d)) + np.sum(len(before) - np.searchsorted(before, own - d)) for d in delays]
        return pa.table({"delay": pa.array(np.arange(len(days))), "n": pa.array(np.diff([0, *reach]).astype(np.int64))})

    return count


def near_repeats(current: DataFrame, feet: tuple[int, ...] = (1320, 2640, 3960, 5280), days: tuple[int, ...] = (14, 28, 42, 56), shufflings: int = SHUFFLINGS) -> DataFrame:
    """Pairs of homicide cases by distance and delay, how many chance would give, and how often shuffled dates give as many.

    Pairs of any delay are counted by place, once, as shuffling leaves them.
    For each shuffling, events meet only those close in time and place.
    """
    spark = current.sparkSession
    events = first_of_case(located(of_category(current))).select("unique_key", F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y"), F.unix_micros("date").alias("at"))
    events = persist_for_reuse(events)
    n = events.count()

    places = persist_for_reuse(events.groupBy("x", "y").agg(F.count("*").alias("n")))
    within = [places.join(covered_by(places, places, reach), ["x", "y"]).agg(F.sum(F.col("n") * F.col("covers"))).first()[0] or n for reach in feet]
    by_distance = np.diff([n, *within]) // 2  # an event is near itself, and a pair counts from both sides

    slab = lambda at: F.floor(at / (_SLAB * days[-1] * _DAY))
    # Shuffled or not, a slab of time has the same number of events.
    parts = events.groupBy(slab(F.col("at")).alias("slab")).agg(F.ceil(F.count("*") / _TILE).alias("parts"))
    drawn = redrawn(events, "at", ["unique_key"], shufflings).drop("unique_key")
    here, after = slab(F.col("at")), slab(F.col("at") + days[-1] * _DAY)
    met = drawn.select("*", F.explode(F.when(here < after, F.array(here, after)).otherwise(F.array(here))).alias("slab")).join(F.broadcast(parts), "slab")
    met = met.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    met = met.withColumn("own", (F.col("slab") == here) & (F.pmod("number", "parts") == F.col("part"))).drop("parts")
    near = met.groupBy("draw", "slab", "part").applyInArrow(_near_pairs(list(feet), list(days)), "draw long, distance long, delay long, n long")
    # At most one row for each draw and pair of bands.
    found = np.zeros((shufflings + 1, len(feet), len(days)), np.int64)
    for row in near.groupBy("draw", "distance", "delay").agg(F.sum("n").alias("n")).collect():
        found[row.draw, row.distance, row.delay] = row.n

    period = F.floor(F.col("at") / (days[-1] * _DAY))
    times = events.select("at", F.inline(F.array(F.struct(period.alias("period"), F.lit(False).alias("earlier")), F.struct((period + 1).alias("period"), F.lit(True).alias("earlier")))))
    late = np.zeros(len(days), np.int64)
    for row in times.groupBy("period").applyInArrow(_delay_pairs(list(days)), "delay long, n long").groupBy("delay").agg(F.sum("n").alias("n")).collect():
        late[row.delay] = row.n

    pairs = n * (n - 1) // 2
    rows = []
    for i, farthest in enumerate(feet):
        for j, latest in enumerate(days):
            seen = int(found[0, i, j])
            expected = int(by_distance[i]) * int(late[j]) / pairs if pairs else 0.0
            rows.append((farthest, latest, seen, float(expected), (1 + int((found[1:, i, j] >= seen).sum())) / (shufflings + 1)))
    return spark.createDataFrame(rows, "max_feet int, max_days int, pairs bigint, expected double, p_value double")


def run_near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_repeats(current_from(spark, data_dir, category=HOMICIDE))


# ---------------------------------------------------------------- clusters

LONGEST = 12


def _excess(c: np.ndarray, e: np.ndarray, total: int) -> np.ndarray:
    """Log likelihood ratio of ``c`` events where ``e`` of ``total`` are expected; 0 unless there are more."""
    with np.errstate(divide="ignore", invalid="ignore"):
        rest = np.where(total > c, (total - c) * np.log((total - c) / (total - e)), 0.0)
        return np.where(c > e, c * np.log(c / e) + rest, 0.0)


def _best_cylinder(months: np.ndarray, draws: int):
    """For one centre zone, from the counts of the zones around it: its own best cylinder, and the greatest ratio in every shuffling."""
    total, span = int(months.sum()), len(months)

    def search(table: pa.Table) -> pa.Table:
        rings = np.zeros((3, draws * span))
        for batch in table.select(["steps", "cells", "n"]).to_batches():
            steps, cells, n = batch.columns
            cell, number = cells.values.to_numpy(), n.values.to_numpy()
            for step, low, high, at in zip(steps.to_pylist(), cells.offsets.to_numpy(), cells.offsets.to_numpy()[1:], n.offsets.to_numpy()):
                rings[step, cell[low:high]] += number[at : at + high - low]  # a zone has each cell once
        best, most = None, np.zeros(draws)
        for reach, counts in enumerate(np.cumsum(rings, 0).reshape(3, draws, span)):
            here = counts[0].sum()
            running, expected = np.pad(np.cumsum(counts, 1), ((0, 0), (1, 0))), np.r_[0, np.cumsum(months)]
            for length in range(1, min(LONGEST, span) + 1):
                c, e = running[:, length:] - running[:, :-length], here * (expected[length:] - expected[:-length]) / total
                ratio = _excess(c, e, total)
                most = np.maximum(most, ratio.max(1))
                start = int(np.flatnonzero(ratio[0] >= ratio[0].max() - 1e-9)[0])
                found = (ratio[0, start], reach, start, length, c[0, start], e[start])
                if best is None or found[0] > best[0] + 1e-9 or (found[0] >= best[0] - 1e-9 and found[1:4] < best[1:4]):
                    best = found
        names = ("ratio", "steps", "start", "months", "crimes", "expected")
        return pa.table({"geo_id": table.column("geo_id")[:1], **{name: pa.array([value]) for name, value in zip(names, map(float, best))}, "most": pa.array([most[1:].tolist()], pa.list_(pa.float64()))})

    return search


def space_time_clusters(current: DataFrame, zones: DataFrame, shufflings: int = SHUFFLINGS) -> DataFrame:
    """For each zone, the surroundings and months around it in which homicide cases most exceed what both totals explain.

    Cases are counted per zone, month and shuffling before zones meet their
    neighbours, so a zone with a large share of all cases weighs no more than
    any other.  The counts of a zone travel as one row, and those around a
    centre are added up in place.  A cluster's ``p_value`` says how often shuffled months have a
    cluster as strong anywhere.
    """
    cases = first_of_case(of_category(current)).select("unique_key", "date", "longitude", "latitude")
    month = F.trunc(local_date(to_local_time("date")), "month")
    counted = spatial_join(cases, zones).select("unique_key", "geo_id", (F.year(month) * 12 + F.month(month) - 1).alias("month"))
    # A zone with several polygons can hold an incident more than once.
    counted = counted.groupBy("unique_key", "geo_id", "month").agg(F.count("*").alias("copies")).select("unique_key", "geo_id", "month", F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    drawn = persist_for_reuse(shuffled(counted, "month", ["unique_key", "geo_id", "copy"], shufflings))
    by_month = {row.month: row.n for row in drawn.groupBy("month").agg(F.count("*").alias("n")).collect()}  # one row per calendar month
    schema = "geo_id string, steps int, month_start date, months int, crimes bigint, expected double, ratio double, p_value double"
    if not by_month:
        return current.sparkSession.createDataFrame([], schema)
    first = min(by_month)
    months = np.array([by_month.get(m, 0) for m in range(first, max(by_month) + 1)])

    cell = (F.col("draw") * len(months) + F.col("month") - first).cast("int")
    counts = drawn.select("geo_id", F.posexplode("draws").alias("draw", "month")).groupBy("geo_id", cell.alias("cell")).agg(F.count("*").alias("n"))
    counts = counts.groupBy("geo_id").agg(F.collect_list("cell").alias("cells"), F.collect_list("n").alias("n"))
    near = persist_for_reuse(neighbouring_zones(zones))
    further = near.join(near.toDF("neighbour", "beyond"), "neighbour").select("geo_id", F.col("beyond").alias("neighbour"), F.lit(2).alias("steps"))
    steps = F.when(F.col("geo_id") == F.col("neighbour"), 0).otherwise(1)
    around = near.withColumn("steps", steps).union(further).groupBy("geo_id", "neighbour").agg(F.min("steps").alias("steps"))
    met = around.join(counts.withColumnRenamed("geo_id", "neighbour"), "neighbour").select("geo_id", "steps", "cells", "n")
    fields = "geo_id string, ratio double, steps double, start double, months double, crimes double, expected double, most array<double>"
    best = persist_for_reuse(met.groupBy("geo_id").applyInArrow(_best_cylinder(months, shufflings + 1), fields))
    chance = [row.most for row in best.select(F.posexplode("most").alias("draw", "ratio")).groupBy("draw").agg(F.max("ratio").alias("most")).collect()]
    reached = F.size(F.filter(F.array(*map(F.lit, chance)), lambda most: most >= F.col("ratio") - 1e-9)) if chance else F.lit(0)
    at = (F.col("start") + first).cast("int")
    start = F.make_date(F.floor(at / 12).cast("int"), at % 12 + 1, F.lit(1))
    return best.where("ratio > 0.000001").select(
        "geo_id", F.col("steps").cast("int").alias("steps"), start.alias("month_start"), F.col("months").cast("int").alias("months"),
        F.col("crimes").cast("bigint").alias("crimes"), "expected", "ratio", ((1 + reached) / F.lit(shufflings + 1.0)).alias("p_value"))


def run_space_time_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return space_time_clusters(current_from(spark, data_dir, category=HOMICIDE), read_zones(spark, data_dir))
