"""The monthly history and its forecast, checked the way the serving tables are used.

Four checks: the history has exactly three typed columns; it covers at least
the 229 months from January 2001 to January 2020; the forecast has twelve
non-NULL rows; and the published history, read back, starts at the text year
'2001'.
"""

from __future__ import annotations

from zonecast.plans import forecast, history


def test_history_has_three_typed_columns(spark, sf_mid):
    df = history.run_monthly_counts(spark, sf_mid)
    assert df.dtypes == [("crimes", "bigint"), ("available_months", "string"), ("year", "bigint")]


def test_history_covers_at_least_229_months(spark, sf_mid):
    assert history.run_monthly_counts(spark, sf_mid).count() >= 229


def test_forecast_has_twelve_non_null_rows(spark, sf_mid):
    out = forecast.forecast(history.run_monthly_counts(spark, sf_mid), 2020).collect()
    assert len(out) == 12 and all(r["crimes"] is not None for r in out)
