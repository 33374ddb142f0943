"""Monthly homicides of each police district: forecasts from level and season, and months in which the level changed."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.temporal import DEFAULT_TZ, local_date, to_local_time
from zonecast.operators.reuse import persist_for_reuse
from zonecast.plans.common import HOMICIDE, current_from, of_category


def _month_number(day) -> F.Column:
    return F.year(day) * 12 + F.month(day) - 1


def _month_start(number) -> F.Column:
    return F.make_date(F.floor(number / 12).cast("int"), (number % 12 + 1).cast("int"), F.lit(1))


def district_months(current: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``district``, ``month`` (months since year 0) and ``n``, for months with homicides; a NULL district is one too."""
    month = _month_number(local_date(to_local_time("date", tz)))
    return persist_for_reuse(of_category(current).groupBy("district", month.alias("month")).agg(F.count("*").alias("n")))


def _span(counts: DataFrame) -> tuple[int, np.ndarray]:
    """The first month, and all districts' homicides in it and every later month up to the last."""
    by_month = {row.month: row.n for row in counts.groupBy("month").agg(F.sum("n").alias("n")).collect()}  # one row per calendar month
    first = min(by_month, default=0)
    return first, np.array([by_month.get(month, 0) for month in range(first, max(by_month, default=-1) + 1)], float)


def _series(table: pa.Table, first: int, length: int) -> np.ndarray:
    return np.bincount(table.column("month").to_numpy() - first, table.column("n").to_numpy(), length)


def _of_district(table: pa.Table, **columns: np.ndarray) -> pa.Table:
    """``columns`` beside the district of ``table``, which may be NULL."""
    size = len(next(iter(columns.values())))
    return pa.table({"district": table.column("district").take(pa.array([0] * size)), **{name: pa.array(values) for name, values in columns.items()}})


# ---------------------------------------------------------------- forecast

def district_forecast(current: DataFrame, ahead: int = 12) -> DataFrame:
    """Homicides expected in each district in the ``ahead`` months after the last month with any.

    A district's level follows its counts, each divided among the city's
    seasons, at the speed that would have forecast its own past best.  Needs
    twelve months of history.
    """
    counts = district_months(current)
    first, city = _span(counts)
    if len(city) < 12:
        return current.sparkSession.createDataFrame([], "district bigint, month_start date, crimes double")
    calendar = (first + np.arange(len(city) + ahead)) % 12
    season = np.array([city[calendar[: len(city)] == month].mean() for month in range(12)]) / city.mean()
    speeds = np.arange(101) / 100

    def follow(table: pa.Table) -> pa.Table:
        y = _series(table, first, len(city))
        level, missed = np.full(len(speeds), y[:12].mean()), np.zeros(len(speeds))
        for month in range(12, len(y)):
            error = y[month] - level * season[calendar[month]]
            missed += error * error
            level += speeds * error
        best = int(np.flatnonzero(missed <= missed.min() * (1 + 1e-9))[0])
        months = np.arange(len(y), len(y) + ahead)
        return _of_district(table, month=first + months, crimes=np.maximum(level[best] * season[calendar[months]], 0))

    forecast = counts.groupBy("district").applyInArrow(follow, "district bigint, month bigint, crimes double")
    return forecast.select("district", _month_start(F.col("month")).alias("month_start"), "crimes")


def run_district_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return district_forecast(current_from(spark, data_dir, category=HOMICIDE))


# ---------------------------------------------------------------- change points

def segments(series: np.ndarray, shortest: int = 12) -> list[int]:
    """Where the segments of least total cost begin; each has at least ``shortest`` months.

    A segment's cost is its Poisson deviance plus a price of 2 ln n for having
    it.  Among equal costs fewer segments win, then earlier cuts.
    """
    n = len(series)
    if n < 2 * shortest:
        return [0]
    total = np.r_[0, np.cumsum(series)]
    best: list[tuple[float, int, int]] = [(math.inf, 0, 0)] * n + [(0.0, 0, 0)]  # cost, segments and next cut from each month on
    for start in range(n - shortest, -1, -1):
        stops = np.arange(start + shortest, n + 1)
        held, months = total[stops] - total[start], stops - start
        rate = np.where(held > 0, held / months, 1)
        cost = 2 * math.log(n) - 2 * held * np.log(rate) + np.array([best[stop][0] for stop in stops])
        near = stops[cost <= cost.min() + 1e-9]
        stop = min(near.tolist(), key=lambda s: (best[s][1], s))
        best[start] = (float(cost[stop - start - shortest]), best[stop][1] + 1, stop)
    cuts = [0]
    while best[cuts[-1]][2] < n:
        cuts.append(best[cuts[-1]][2])
    return cuts


def change_points(current: DataFrame, shortest: int = 12) -> DataFrame:
    """Stretches of months in which a district's homicides kept one level: its start, length, homicides and mean per month."""
    counts = district_months(current)
    first, city = _span(counts)

    def cut(table: pa.Table) -> pa.Table:
        y = _series(table, first, len(city))
        start = np.array(segments(y, shortest))
        return _of_district(table, month=first + start, months=np.diff(np.r_[start, len(y)]), crimes=np.add.reduceat(y, start).astype(np.int64))

    found = counts.groupBy("district").applyInArrow(cut, "district bigint, month bigint, months bigint, crimes bigint")
    return found.select("district", _month_start(F.col("month")).alias("month_start"), F.col("months").cast("int").alias("months"), "crimes", (F.col("crimes") / F.col("months")).alias("per_month"))


def run_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return change_points(current_from(spark, data_dir, category=HOMICIDE))
