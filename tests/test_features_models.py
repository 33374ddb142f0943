"""Encoding, exact split and the two forests: sizes, invariants and repeatability."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from zonecast.plans import forecast
from zonecast.plans.history import monthly_counts
from zonecast.plans.common import current_from
from zonecast.sources.tables import read_zones


def _seasonal_history(spark):
    """229 months from January 2001: crimes = 20 + 3 * (i % 12) + (7 * i) % 5."""
    names = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
             "November", "December"]
    rows = [(20 + 3 * (i % 12) + (7 * i) % 5, names[i % 12], 2001 + i // 12) for i in range(229)]
    return spark.createDataFrame(rows, "crimes long, available_months string, year long")


def test_forecast_on_seasonal_history(spark):
    out = forecast.forecast(_seasonal_history(spark), 2020).collect()
    assert [r["available_months"] for r in out] == [
        "January", "February", "March", "April", "May", "June", "July", "August", "September", "October",
        "November", "December"]
    assert {r["year"] for r in out} == {"2020"}
    values = [r["crimes"] for r in out]
    assert all(20 <= v <= 57 for v in values)
    assert len(set(round(v, 9) for v in values)) > 1


def test_absent_month_scores_as_all_zero_indicators(spark):
    history = _seasonal_history(spark).where(F.col("available_months") != "March")
    fm = forecast.fit_forecast(history)
    cal = fm.encoding.model.transform(forecast.forecast_calendar(spark, 2020))
    march = cal.where(F.col("available_months") == "March").first()["features"]
    assert march.toArray().sum() == 0.0


def test_forecast_from_tables_reruns_agree(spark, sf_mid):
    history = monthly_counts(current_from(spark, sf_mid))
    a = [r["crimes"] for r in forecast.forecast(history, 2020).collect()]
    b = [r["crimes"] for r in forecast.forecast(history, 2020).collect()]
    lo, hi = history.agg(F.min("crimes"), F.max("crimes")).first()
    assert a == b and len(a) == 12 and all(lo <= v <= hi for v in a)


def test_forecast_backtest_on_seasonal_history(spark):
    rows = forecast.forecast_backtest(_seasonal_history(spark)).collect()
    # 229 months from January 2001 end in January 2020, so 2019 is the last complete year.
    assert len(rows) == 12 and {r["year"] for r in rows} == {"2019"}
    for r in rows:
        assert 20 <= r["predicted"] <= 57
        assert abs(r["abs_error"] - abs(r["predicted"] - r["actual"])) < 1e-9


def test_forest_summaries_follow_their_settings(spark, sf_mid):
    tuned = forecast.run_forest_model_tuned(spark, sf_mid).collect()
    assert len(tuned) == 20 and all(r["depth"] <= 10 for r in tuned)


def test_empty_inputs_keep_their_schema(spark, sf_small):
    from zonecast.plans import refresh
    from zonecast.sources.tables import INCIDENT_SCHEMA, read_zone_attributes

    empty = spark.createDataFrame([], INCIDENT_SCHEMA)
    monthly = monthly_counts(empty)
    assert monthly.columns == ["crimes", "available_months", "year"] and monthly.count() == 0
    detail = refresh.enriched_incidents(empty, read_zones(spark, sf_small), read_zone_attributes(spark, sf_small))
    assert len(detail.columns) == 67 and detail.count() == 0
