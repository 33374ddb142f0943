"""Counts of what lies near each other equal full comparisons, with few pairs measured."""

from __future__ import annotations

import numpy as np
import pytest

from zonecast.operators import nearby


@pytest.fixture()
def measured(monkeypatch):
    """Sizes of the pieces of pairs that were measured."""
    sizes, plain = [], nearby.near_ranges

    def counted(start, end):
        for piece in plain(start, end):
            sizes.append(len(piece[2]))
            yield piece

    monkeypatch.setattr(nearby, "near_ranges", counted)
    return sizes


@pytest.mark.parametrize("size, width", [(1, 1), (300, 3000), (6000, 4000)])
def test_weights_within_equal_a_full_comparison(measured, size, width):
    random = np.random.default_rng(size)
    x, y = np.floor(random.uniform(-width, width, (2, size)))
    n = random.integers(1, 5, size)
    near = (x[:, None] - x) ** 2 + (y[:, None] - y) ** 2 <= 1000**2
    assert (nearby.weights_within(x, y, x, y, n, 1000) == (near * n).sum(1)).all()
    assert size < 6000 or sum(measured) < near.sum() / 4


def test_covers_of_places_in_many_squares(spark):
    x, y = np.random.default_rng(1).integers(-3000, 3000, (2, 800)).astype(float)
    places = spark.createDataFrame(sorted({(a, b, 2) for a, b in zip(x.tolist(), y.tolist())} | {(9000.0, 0.0, 1), (9000.0, 250.0, 1)}), "x double, y double, n long")
    rows = places.collect()
    want = {(p.x, p.y): sum(q.n for q in rows if (p.x - q.x) ** 2 + (p.y - q.y) ** 2 <= 250**2) for p in rows}
    assert {(r.x, r.y): r.covers for r in nearby.covered_by(places, places, 250).collect()} == want
