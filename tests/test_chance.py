"""Tests against chance: counts equal plain ones, planted patterns are found and shuffled ones are not."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict
from zoneinfo import ZoneInfo

import numpy as np
import pyarrow as pa
import pytest

from zonecast.operators.shuffling import shuffled
from zonecast.plans import analysis, chance, places
from zonecast.plans.common import current_from
from zonecast.plans.zones import run_incident_zone_assignment
from zonecast.sources.tables import INCIDENT_SCHEMA, ZONE_SCHEMA, read_zones

START = dt.datetime(2015, 1, 15, 12, tzinfo=dt.timezone.utc)


def incidents(spark, rows):
    given = {"updated_on": START, "primary_type": "HOMICIDE"}
    return spark.createDataFrame([tuple((given | {"unique_key": i, "case_number": str(i)} | row).get(name) for name in INCIDENT_SCHEMA.names) for i, row in enumerate(rows)], INCIDENT_SCHEMA)


def test_every_shuffling_holds_every_value_once(spark):
    rows = spark.range(500).selectExpr("id", "id * id as value")
    got = np.array([r.draws for r in shuffled(rows, "value", ["id"], 20).orderBy("id").collect()])
    assert (np.sort(got, 0) == (np.arange(500) ** 2)[:, None]).all() and (got[:, 0] == np.arange(500) ** 2).all()
    assert len({tuple(c) for c in got.T}) == 21
    assert shuffled(rows.where("id < 1"), "value", ["id"], 3).first().draws == [0] * 4 and shuffled(rows.where("false"), "value", ["id"], 3).count() == 0


def first_of_cases(rows):
    cases = {}
    for r in sorted(rows, key=lambda r: (r.date, r.unique_key)):
        cases.setdefault(r.case_number, r)
    return list(cases.values())


@pytest.mark.parametrize("tile", [2000, 3])
def test_near_repeats_equal_all_pairs(spark, sf_mid, monkeypatch, tile):
    monkeypatch.setattr(chance, "_TILE", tile)
    current = current_from(spark, sf_mid).where("primary_type = 'HOMICIDE'")
    events = first_of_cases(places.located(current).collect())
    x, y = np.array([(r.x_coordinate, r.y_coordinate) for r in events]).T
    days = np.array([r.date.timestamp() for r in events]) / 86400
    one, two = np.triu_indices(len(events), 1)
    distance, delay = (x[one] - x[two]) ** 2 + (y[one] - y[two]) ** 2, np.abs(days[one] - days[two])
    got = chance.near_repeats(current, shufflings=19).collect()
    assert len(got) == 16
    for r in got:
        far = (distance <= r.max_feet**2) & ((distance > (r.max_feet - 1320) ** 2) | (r.max_feet == 1320))
        late = (delay <= r.max_days) & ((delay > r.max_days - 14) | (r.max_days == 14))
        assert r.pairs == (far & late).sum() and r.expected == pytest.approx(far.sum() * late.sum() / len(one))
        assert 0.05 <= r.p_value <= 1


def test_events_far_apart_in_time_are_not_compared(monkeypatch):
    measured, plain = [], chance.near_ranges
    monkeypatch.setattr(chance, "near_ranges", lambda start, end: (measured.append(len(piece[2])) or piece for piece in plain(start, end)))
    day = 86_400 * 1_000_000
    random = np.random.default_rng(2)
    at, x, y = random.integers(0, 4000, 2000) * day, *random.uniform(0, 2000, (2, 2000))
    events = pa.table({"draw": np.zeros(2000, np.int64), "at": at, "x": x, "y": y, "number": np.arange(2000), "own": np.full(2000, True)})
    got = {(r["distance"], r["delay"]): r["n"] for r in chance._near_pairs([500, 1000], [10, 20])(events).to_pylist()}
    one, two = np.triu_indices(2000, 1)
    distance, delay = np.hypot(x[one] - x[two], y[one] - y[two]), np.abs(at[one] - at[two]) // day
    bands = [(distance <= 500, distance <= 1000), (delay <= 10, delay <= 20)]
    assert got == {(i, j): ((bands[0][i] & (i == 0 or ~bands[0][0])) & (bands[1][j] & (j == 0 or ~bands[1][0]))).sum() for i in (0, 1) for j in (0, 1)}
    assert sum(measured) < len(one) / 50


def test_planted_repeats_stand_out(spark):
    random = np.random.default_rng(4)
    rows = []
    for _ in range(150):
        x, y, day = random.uniform(1, 60_000), random.uniform(1, 60_000), float(random.uniform(0, 3000))
        rows += [{"x_coordinate": x, "y_coordinate": y, "date": START + dt.timedelta(days=day)}, {"x_coordinate": x + 300, "y_coordinate": y, "date": START + dt.timedelta(days=day + 5)}]
    got = {(r.max_feet, r.max_days): r for r in chance.near_repeats(incidents(spark, rows)).collect()}
    assert got[1320, 14].pairs >= 150 and got[1320, 14].p_value == 0.01 and got[5280, 56].p_value > 0.01
    nothing = chance.near_repeats(incidents(spark, rows[:1])).collect()
    assert [(r.pairs, r.expected, r.p_value) for r in nothing] == [(0, 0, 1)] * 16


def plain_clusters(counts, near):
    """The best cylinder of each zone by trying all of them; ``counts`` maps (zone, month) to cases."""
    total, months, zones = sum(counts.values()), defaultdict(int), defaultdict(int)
    for (zone, month), n in counts.items():
        months[month] += n
        zones[zone] += n
    second = {z: {b for a in around for b in near[a]} for z, around in near.items()}
    out = {}
    for centre in near:
        best = None
        for steps, around in enumerate(({centre}, near[centre], second[centre])):
            here = sum(zones[z] for z in around)
            for start in range(min(months), max(months) + 1):
                for length in range(1, min(12, max(months) - start + 1) + 1):
                    c = sum(counts.get((z, m), 0) for z in around for m in range(start, start + length))
                    e = here * sum(months[m] for m in range(start, start + length)) / total
                    ratio = 0 if c <= e else c * math.log(c / e) + ((total - c) * math.log((total - c) / (total - e)) if total > c else 0)
                    if best is None or ratio > best[0] + 1e-9 or (ratio > best[0] - 1e-9 and (steps, start, length) < best[1:4]):
                        best = (ratio, steps, start, length, c, e)
        if best[0] > 1e-6:
            out[centre] = best
    return out


def test_clusters_equal_a_full_search(spark, sf_small):
    current = current_from(spark, sf_small)
    chosen = {r.unique_key: r for r in first_of_cases(current.where("primary_type = 'HOMICIDE'").collect())}
    counts = defaultdict(int)
    for r in run_incident_zone_assignment(spark, sf_small).collect():
        if r.unique_key in chosen:
            local = chosen[r.unique_key].date.astimezone(ZoneInfo("America/Chicago"))
            if local.year >= 2023:
                counts[r.geo_id, local.year * 12 + local.month - 1] += 1
    near = defaultdict(set)
    for r in analysis.neighbouring_zones(read_zones(spark, sf_small)).collect():
        near[r.geo_id].add(r.neighbour)
    recent = current.where("date >= '2023-01-01 06:00:00'")
    kept = {k for k, r in chosen.items() if r.date.replace(tzinfo=r.date.tzinfo or dt.timezone.utc) >= dt.datetime(2023, 1, 1, 6, tzinfo=dt.timezone.utc)}
    got = {r.geo_id: r for r in chance.space_time_clusters(recent.where(recent.unique_key.isin(list(kept)) | (recent.primary_type != "HOMICIDE")), read_zones(spark, sf_small), shufflings=9).collect()}
    want = plain_clusters(counts, near)
    assert set(got) == set(want) and len(got) > 3
    for zone, (ratio, steps, start, length, c, e) in want.items():
        r = got[zone]
        assert (r.steps, r.month_start.year * 12 + r.month_start.month - 1, r.months, r.crimes) == (steps, start, length, c)
        assert r.ratio == pytest.approx(ratio) and r.expected == pytest.approx(e) and 0.1 <= r.p_value <= 1


def test_a_planted_cluster_is_significant(spark):
    square = lambda i: [[(float(i), 0.0), (i + 1.0, 0.0), (i + 1.0, 1.0), (float(i), 1.0), (float(i), 0.0)]]
    zones = spark.createDataFrame([(f"z{i}", square(i)) for i in range(8)], ZONE_SCHEMA)
    random = np.random.default_rng(5)
    place = lambda zone, month: {"longitude": zone + 0.5, "latitude": 0.5, "date": dt.datetime(2015 + month // 12, month % 12 + 1, 15, 12, tzinfo=dt.timezone.utc)}
    spread = [place(int(random.integers(0, 8)), int(random.integers(0, 48))) for _ in range(300)]
    planted = spread + [place(6, 20 + i % 3) for i in range(40)]
    got = {r.geo_id: r for r in chance.space_time_clusters(incidents(spark, planted), zones).collect()}
    assert (got["z6"].steps, got["z6"].month_start, got["z6"].months, got["z6"].p_value) == (0, dt.date(2016, 9, 1), 3, 0.01)
    assert min(r.p_value for r in chance.space_time_clusters(incidents(spark, spread), zones).collect()) > 0.02
    assert chance.space_time_clusters(incidents(spark, spread).where("false"), zones).count() == 0


def test_counts_of_a_zone_arrive_as_one_row():
    months = np.array([2, 1, 1, 4])
    around = pa.table({"geo_id": ["a", "a"], "steps": pa.array([0, 1], pa.int32()), "cells": pa.array([[0, 7], [3, 7]], pa.list_(pa.int32())), "n": [[2, 2], [1, 1]]})
    best = chance._best_cylinder(months, 2)(around).to_pylist()[0]
    assert (best["steps"], best["start"], best["months"], best["crimes"], best["expected"]) == (0, 0, 1, 2, 0.5)
    assert best["ratio"] == pytest.approx(2 * np.log(4) + 6 * np.log(6 / 7.5))
    assert best["most"] == pytest.approx([3 * np.log(2) + 5 * np.log(5 / 6.5)])
