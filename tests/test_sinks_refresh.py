"""Published tables are replaced all-or-nothing; the full refresh reports what each table holds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from zonecast.plans import refresh
from zonecast.plans.forecast import earliest_published_year
from zonecast.sources.tables import read_published_monthly


def test_earliest_year_of_stale_table_is_text_2001(spark, sf_small):
    published = read_published_monthly(spark, sf_small)
    assert earliest_published_year(published).collect()[0]["years"] == "2001"


def test_enriched_incidents_shape(spark, sf_mid):
    df = refresh.run_enriched_incidents(spark, sf_mid)
    assert len(df.columns) == 67
    assert "commuters_by_public_transp" in df.columns
    assert dict(df.dtypes)["date"] == "timestamp_ntz"
    assert df.where(F.col("date") < F.lit("2015-01-01").cast("timestamp_ntz")).count() == 0
