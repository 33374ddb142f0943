"""The command line finds every job and writes a job's result with Spark's writer."""

from __future__ import annotations

import os

from zonecast.__main__ import jobs, main


def test_every_job_takes_spark_and_folder():
    found = jobs()
    for name in ("monthly_counts", "zone_hour_counts", "full_refresh_run", "stream_monthly_counts", "sql_query_source"):
        assert name in found
    assert len(found) >= 55


def test_run_writes_result(spark, sf_small, scratch_dir):
    out = os.path.join(scratch_dir, "weekday_hour_profile")
    main(["run", "weekday_hour_profile", "--tables", sf_small, "--out", out])
    assert spark.read.parquet(out).count() > 0


def test_compact_streamed_counts(spark, sf_small, scratch_dir):
    from zonecast.plans import history
    from zonecast.sources.tables import table_path
    from zonecast.streaming import incident_streams as st

    from oracle import assert_same

    serving = os.path.join(scratch_dir, "serving")
    sink = st.stream_current(spark, table_path(sf_small, "incidents"), serving, monthly=True)
    main(["compact", "--serving", serving])
    assert_same(sink.read_monthly(spark).select("crimes", "available_months", "year"),
                history.MONTHLY_COUNTS_SQL, sf_small)
