"""District forecasts, change points, forecast intervals and zone risk against plain versions and their laws."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pytest

from zonecast.plans import districts, forecast, history, risk
from zonecast.plans.common import current_from


def district_series(spark, folder):
    """Homicides by district and month, in every month from the first to the last."""
    found = defaultdict(Counter)
    for r in current_from(spark, folder).where("primary_type = 'HOMICIDE'").selectExpr("district", "unix_micros(date) AS at").collect():
        local = dt.datetime.fromtimestamp(r["at"] / 1e6, ZoneInfo("America/Chicago"))
        found[r.district][local.year * 12 + local.month - 1] += 1
    first, last = min(m for c in found.values() for m in c), max(m for c in found.values() for m in c)
    return first, {d: [c[m] for m in range(first, last + 1)] for d, c in found.items()}


@pytest.mark.parametrize("tables", ["sf_mid", "odd_dir"])
def test_district_forecast_follows_level_and_season(spark, request, tables):
    folder = request.getfixturevalue(tables)
    first, series = district_series(spark, folder)
    n = len(next(iter(series.values())))
    city = [sum(y[m] for y in series.values()) for m in range(n)]
    season = [np.mean([city[m] for m in range(n) if (first + m) % 12 == k]) / np.mean(city) for k in range(12)]
    got = {(r.district, r.month_start): r.crimes for r in districts.run_district_forecast(spark, folder).collect()}
    assert len(got) == 12 * len(series)
    for district, y in series.items():
        tried = []
        for a in range(101):
            level, missed = sum(y[:12]) / 12, 0.0
            for m in range(12, n):
                d = y[m] - level * season[(first + m) % 12]
                missed, level = missed + d * d, level + a / 100 * d
            tried.append((missed, level))
        level = next(level for missed, level in tried if missed <= min(tried)[0] * (1 + 1e-9))
        for month in range(first + n, first + n + 12):
            assert got[district, dt.date(month // 12, month % 12 + 1, 1)] == pytest.approx(max(0, level * season[month % 12]), rel=1e-6, abs=1e-9)


def plain_segments(y, shortest):
    """Tries every way to cut the series."""
    n = len(y)
    price = lambda a, b: 2 * math.log(n) - (2 * sum(y[a:b]) * math.log(sum(y[a:b]) / (b - a)) if sum(y[a:b]) else 0)

    def ways(start):
        yield [start] if n - start >= shortest or not start else None
        for cut in range(start + shortest, n - shortest + 1):
            yield from ([start, *rest] for rest in ways(cut) if rest)

    costs = [(sum(price(a, b) for a, b in zip(w, [*w[1:], n])), len(w), w) for w in ways(0) if w]
    least = min(costs)[0]
    return min((c[1:] for c in costs if c[0] <= least + 1e-9))[1]


def test_segments_equal_an_exhaustive_search():
    random = np.random.default_rng(6)
    for _ in range(60):
        y = random.poisson(np.repeat(random.choice([0, 1, 4, 9], 4), random.integers(1, 6, 4)))
        assert districts.segments(y, 3) == plain_segments(y.tolist(), 3)
    assert districts.segments(np.zeros(40)) == [0] and districts.segments(np.r_[np.full(20, 1.0), np.full(20, 9.0)]) == [0, 20]


def test_change_points_cover_every_month(spark, odd_dir):
    first, series = district_series(spark, odd_dir)
    found = defaultdict(list)
    for r in districts.run_change_points(spark, odd_dir).orderBy("month_start").collect():
        found[r.district].append(r)
    assert set(found) == set(series)
    for district, rows in found.items():
        y, at = series[district], 0
        for r in rows:
            assert r.month_start == dt.date((first + at) // 12, (first + at) % 12 + 1, 1) and (r.months >= 12 or len(rows) == 1)
            assert r.crimes == sum(y[at : at + r.months]) and r.per_month == pytest.approx(r.crimes / r.months)
            at += r.months
        assert at == len(y)
    none = current_from(spark, odd_dir).where("false")
    assert districts.change_points(none).count() == 0 and districts.district_forecast(none).count() == 0


def test_forecast_intervals_hold_the_latest_years(spark, sf_mid):
    counts = history.monthly_counts(current_from(spark, sf_mid, category="HOMICIDE"))
    got = {r.available_months: r for r in forecast.forecast_intervals(counts, 2027).collect()}
    assert len(got) == 12 and {r.year for r in got.values()} == {"2027"}
    widths = {round(r.high - r.crimes, 6) for r in got.values()}
    assert len(widths) == 1 and all(r.low == pytest.approx(max(0, r.crimes - widths.copy().pop()), abs=1e-6) for r in got.values())
    rows = counts.collect()
    years = sorted({r.year for r in rows})
    held = [r for r in rows if r.year in years[-math.ceil(0.2 * len(years)) :]]
    inside = [got[r.available_months].low - 1e-9 <= r.crimes <= got[r.available_months].high + 1e-9 for r in held]
    assert sum(inside) >= 0.9 * len(held) and sum(inside) < len(held)
    assert forecast.forecast_intervals(counts.where("year = 2010")).count() == 0
