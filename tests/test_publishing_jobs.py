"""Jobs that publish tables or keep models run again over the same folder and leave whole, equal tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonecast.plans import forecast, refresh


@pytest.fixture()
def serving(spark, scratch_dir):
    spark.conf.set("spark.zonecast.serving.dir", scratch_dir)
    yield scratch_dir
    spark.conf.unset("spark.zonecast.serving.dir")


def rows_of(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_forecast_is_published_again(spark, sf_small, sf_mid, serving):
    first = forecast.run_forecast_and_publish(spark, sf_small)
    assert first.count() == 12 and rows_of(first) == rows_of(forecast.run_forecast_and_publish(spark, sf_small))
    assert forecast.run_forecast_backtest(spark, sf_mid).count() == 12


def test_text_detail_has_the_same_rows(spark, sf_small):
    text, typed = refresh.run_detail_table_text(spark, sf_small), refresh.run_enriched_incidents(spark, sf_small)
    assert {kind for _, kind in text.dtypes} == {"string"} and text.columns == typed.columns
    back = text.select(*[F.col(f.name).cast(f.dataType) for f in typed.schema])
    assert sorted(map(repr, typed.collect())) == sorted(map(repr, back.collect()))
