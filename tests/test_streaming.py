"""Streaming jobs end where their batch versions are, across several files, late versions and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from oracle import assert_same
from zonecast.plans import feed, history, zones
from zonecast.sources.tables import INCIDENT_COLUMNS, read_incidents, read_zones
from zonecast.streaming import incident_streams as st


def _write_feed_files(spark, sf_dir, folder, parts, first=0):
    """Split the feed into ``parts`` files; the newest versions go into the first files,
    so older versions of the same incidents arrive later and must not win."""
    order = Window.orderBy(F.desc("updated_on"), "unique_key")
    raw = read_incidents(spark, sf_dir).withColumn("_part", F.ntile(parts).over(order) - 1)
    for p in range(first, parts):
        (raw.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("errorifexists").parquet(os.path.join(folder, f"part={p:03d}")))


def test_streamed_current_table_and_counts_match_batch(spark, sf_mid, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    _write_feed_files(spark, sf_mid, feed_dir, 4)
    files = sorted(
        os.path.join(dp, f) for dp, _, fs in os.walk(feed_dir) for f in fs if f.endswith(".parquet")
    )
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    for i, f in enumerate(files):
        os.link(f, os.path.join(flat, f"{i:03d}.parquet"))
    root = os.path.join(scratch_dir, "serving")
    sink = st.stream_current(spark, flat, root, zones=read_zones(spark, sf_mid), monthly=True, zone_hours=True)
    current = sink.read_current(spark).select(*INCIDENT_COLUMNS)
    assert_same(current, feed.INCIDENT_LATEST_VERSION_SQL, sf_mid)
    monthly = sink.read_monthly(spark).select("crimes", "available_months", "year")
    assert_same(monthly, history.MONTHLY_COUNTS_SQL, sf_mid)
    zh = sink.read_zone_hours(spark)
    zh = zh.select("crimes", "geo_id", F.date_format("local_date", "EEEE").alias("dow"),
                   F.date_format("local_date", "MMMM").alias("month"),
                   F.date_format("local_date", "yyyy-MM-dd").alias("dates"),
                   F.col("local_hour").cast("string").alias("hours"))
    assert_same(zh, zones.ZONE_HOUR_COUNTS_SQL, sf_mid)


def test_restart_resumes_without_loss_or_repeat(spark, sf_mid, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    _write_feed_files(spark, sf_mid, feed_dir, 3)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(feed_dir) for f in fs if f.endswith(".parquet"))
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    os.link(files[0], os.path.join(flat, "000.parquet"))
    root = os.path.join(scratch_dir, "serving")
    st.stream_current(spark, flat, root, monthly=True)
    clean, _ = st.stream_validated(spark, flat, root)
    first_clean = clean.count()
    for i, f in enumerate(files[1:], start=1):
        os.link(f, os.path.join(flat, f"{i:03d}.parquet"))
    sink = st.stream_current(spark, flat, root, monthly=True)
    clean, quarantine = st.stream_validated(spark, flat, root)
    monthly = sink.read_monthly(spark).select("crimes", "available_months", "year")
    assert_same(monthly, history.MONTHLY_COUNTS_SQL, sf_mid)
    assert_same(clean.drop("batch_id"), feed.INCIDENT_INGEST_VALIDATED_SQL, sf_mid)
    assert clean.count() > first_clean
    assert clean.count() + quarantine.count() == read_incidents(spark, sf_mid).count()


def test_retried_batch_counts_once(spark, sf_small, scratch_dir):
    """Calling the batch handler twice with one batch id, as Spark does after a failure."""
    raw = read_incidents(spark, sf_small)
    sink = st.CurrentSink(current_dir=os.path.join(scratch_dir, "cur"), monthly_dir=os.path.join(scratch_dir, "m"))
    first = raw.where(F.col("updated_on") < F.lit("2012-01-01").cast("timestamp"))
    rest = raw.where(F.col("updated_on") >= F.lit("2012-01-01").cast("timestamp"))
    sink(first, 0)
    sink(rest, 1)
    sink(rest, 1)
    monthly = sink.read_monthly(spark).select("crimes", "available_months", "year")
    assert_same(monthly, history.MONTHLY_COUNTS_SQL, sf_small)
    assert_same(sink.read_current(spark).select(*INCIDENT_COLUMNS), feed.INCIDENT_LATEST_VERSION_SQL, sf_small)


def test_streams_on_odd_rows_match_batch(spark, odd_dir):
    assert_same(st.run_stream_current_incidents(spark, odd_dir), feed.INCIDENT_LATEST_VERSION_SQL, odd_dir)
    assert_same(st.run_stream_zone_hour_counts(spark, odd_dir), zones.ZONE_HOUR_COUNTS_SQL, odd_dir)
    assert_same(st.run_stream_ingest_validated(spark, odd_dir), feed.INCIDENT_INGEST_VALIDATED_SQL, odd_dir)


def test_long_running_stream_picks_up_new_files(spark, sf_small, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    _write_feed_files(spark, sf_small, feed_dir, 2)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(feed_dir) for f in fs if f.endswith(".parquet"))
    flat = os.path.join(scratch_dir, "flat")
    os.makedirs(flat)
    os.link(files[0], os.path.join(flat, "000.parquet"))
    query, sink = st.start_current_stream(spark, flat, os.path.join(scratch_dir, "serving"), trigger_seconds=1)
    try:
        query.processAllAvailable()
        for i, f in enumerate(files[1:], start=1):
            os.link(f, os.path.join(flat, f"{i:03d}.parquet"))
        query.processAllAvailable()
    finally:
        query.stop()
    monthly = sink.read_monthly(spark).select("crimes", "available_months", "year")
    assert_same(monthly, history.MONTHLY_COUNTS_SQL, sf_small)


def test_compacted_counts_equal_the_log(spark, sf_small, scratch_dir):
    raw = read_incidents(spark, sf_small)
    sink = st.CurrentSink(current_dir=os.path.join(scratch_dir, "cur"), monthly_dir=os.path.join(scratch_dir, "m"))
    cut1, cut2 = F.lit("2008-01-01").cast("timestamp"), F.lit("2016-01-01").cast("timestamp")
    sink(raw.where(F.col("updated_on") < cut1), 0)
    sink(raw.where((F.col("updated_on") >= cut1) & (F.col("updated_on") < cut2)), 1)
    before = sorted(tuple(r) for r in sink.read_monthly(spark).collect())
    assert st.compact_counts(spark, sink.monthly_dir, st.MONTHLY_SCHEMA, st.MONTHLY_KEYS) == 1
    assert sorted(tuple(r) for r in sink.read_monthly(spark).collect()) == before
    sink(raw.where(F.col("updated_on") >= cut2), 2)
    monthly = sink.read_monthly(spark).select("crimes", "available_months", "year")
    assert_same(monthly, history.MONTHLY_COUNTS_SQL, sf_small)
    assert st.compact_counts(spark, sink.monthly_dir, st.MONTHLY_SCHEMA, st.MONTHLY_KEYS) == 2
    assert_same(sink.read_monthly(spark).select("crimes", "available_months", "year"),
                history.MONTHLY_COUNTS_SQL, sf_small)


def test_a_folder_with_a_file_name_is_streamed_whole(spark, sf_small, scratch_dir):
    read_incidents(spark, sf_small).repartition(3).write.parquet(os.path.join(scratch_dir, "incidents.parquet"))
    got = st.run_stream_ingest_validated(spark, scratch_dir)
    assert got.count() == st.run_stream_ingest_validated(spark, sf_small).count() > 0


def test_a_batch_stopped_before_its_commit_loses_nothing(spark, sf_small, scratch_dir, monkeypatch):
    raw = read_incidents(spark, sf_small)
    cut = F.lit("2012-01-01").cast("timestamp")
    sink = st.CurrentSink(current_dir=os.path.join(scratch_dir, "cur"), monthly_dir=os.path.join(scratch_dir, "m"))
    sink(raw.where(F.col("updated_on") < cut), 0)
    publish = st.publish_batch

    def stop_at_current_table(df, table_dir, batch_id):
        if table_dir == sink.current_dir:
            raise OSError("stopped")
        return publish(df, table_dir, batch_id)

    monkeypatch.setattr(st, "publish_batch", stop_at_current_table)
    with pytest.raises(OSError):
        sink(raw.where(F.col("updated_on") >= cut), 1)
    monkeypatch.setattr(st, "publish_batch", publish)
    sink(raw.where(F.col("updated_on") >= cut), 1)
    assert st.compact_current(spark, sink.current_dir) == 1
    assert_same(sink.read_current(spark).select(*INCIDENT_COLUMNS), feed.INCIDENT_LATEST_VERSION_SQL, sf_small)
    assert_same(sink.read_monthly(spark).select("crimes", "available_months", "year"), history.MONTHLY_COUNTS_SQL, sf_small)


def test_streaming_jobs_run_again_in_any_order(spark, sf_small):
    for _ in range(2):
        assert_same(st.run_stream_current_incidents(spark, sf_small), feed.INCIDENT_LATEST_VERSION_SQL, sf_small)
        assert_same(st.run_stream_monthly_counts(spark, sf_small), history.MONTHLY_COUNTS_SQL, sf_small)
