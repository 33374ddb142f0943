"""Batch ingest keeps every row exactly once across retries; the current-table merge is idempotent."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from oracle import assert_same
from zonecast.plans import feed
from zonecast.sources.tables import INCIDENT_SCHEMA, read_incidents, table_path
from zonecast.streaming.incident_streams import stream_validated


def test_ingest_retry_and_next_batch(spark, odd_dir, scratch_dir):
    clean_dir, quarantine_dir = os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine")
    source = table_path(odd_dir, "incidents")
    total = read_incidents(spark, odd_dir).count()
    clean, quarantine = feed.ingest_incidents(spark, source, clean_dir, quarantine_dir, "b1")
    assert clean.count() + quarantine.count() == total
    # A retried batch replaces its own partition instead of appending again.
    clean, quarantine = feed.ingest_incidents(spark, source, clean_dir, quarantine_dir, "b1")
    assert clean.count() + quarantine.count() == total
    assert_same(clean.drop("ingest_batch"), feed.INCIDENT_INGEST_VALIDATED_SQL, odd_dir)
    assert set(quarantine.select("reason").distinct().toPandas()["reason"]) <= set(feed.RULES)
    # A new batch adds its own rows and leaves the first batch untouched.
    clean, _ = feed.ingest_incidents(spark, source, clean_dir, quarantine_dir, "b2")
    counts = {r["ingest_batch"]: r["count"] for r in clean.groupBy("ingest_batch").count().collect()}
    assert counts["b1"] == counts["b2"]


def test_clean_empty_and_corrected_feeds(spark, scratch_dir):
    """A feed may have no invalid row or no row at all, and a corrected one leaves nothing in quarantine."""
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    row = lambda key, kind: tuple({"unique_key": key, "date": at, "updated_on": at, "primary_type": kind}.get(n) for n in INCIDENT_SCHEMA.names)

    def ingest(name, rows):
        source = os.path.join(scratch_dir, name)
        spark.createDataFrame(rows, INCIDENT_SCHEMA).write.parquet(source)
        halves = feed.ingest_incidents(spark, source, f"{scratch_dir}/clean", f"{scratch_dir}/quarantine", "b")
        return [sorted(r.unique_key for r in half.collect()) for half in halves]

    assert ingest("dirty", [row(1, "THEFT"), row(2, "theft"), row(3, None)]) == [[1], [2, 3]]
    assert ingest("corrected", [row(1, "THEFT"), row(2, "THEFT"), row(3, "THEFT")]) == [[1, 2, 3], []]
    assert ingest("emptied", []) == [[], []]

    tables = os.path.join(scratch_dir, "tables")
    spark.createDataFrame([row(1, "THEFT")], INCIDENT_SCHEMA).write.parquet(f"{tables}/incidents.parquet")
    assert feed.run_incident_ingest_validated(spark, tables).count() == 1
    assert feed.run_incident_feed_load(spark, tables).count() == 1
    clean, quarantine = stream_validated(spark, f"{tables}/incidents.parquet", f"{scratch_dir}/streamed")
    assert clean.count() == 1 and quarantine.count() == 0


def test_merge_into_current_table(spark, sf_small, scratch_dir):
    raw = read_incidents(spark, sf_small)
    first = feed.merge_latest_versions(spark, raw.where(F.col("updated_on") < F.lit("2015-01-01").cast("timestamp")),
                                       os.path.join(scratch_dir, "none"), os.path.join(scratch_dir, "v1"))
    second = feed.merge_latest_versions(spark, raw, os.path.join(scratch_dir, "v1"), os.path.join(scratch_dir, "v2"))
    assert_same(second, feed.INCIDENT_LATEST_VERSION_SQL, sf_small)
    third = feed.merge_latest_versions(spark, raw, os.path.join(scratch_dir, "v2"), os.path.join(scratch_dir, "v3"))
    assert sorted(tuple(r) for r in third.collect()) == sorted(tuple(r) for r in second.collect())
    assert first.count() < second.count()
