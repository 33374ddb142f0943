"""Latest-version selection: both plans agree, late and reclassified versions are handled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from zonecast.operators.versions import current_incidents, current_where, latest_version_merge
from zonecast.sources.tables import INCIDENT_COLUMNS, read_incidents

T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)


def _rows(spark, rows):
    """Made-up versions: (unique_key, updated_on offset in hours, primary_type, arrest)."""
    data = [(k, T0 + dt.timedelta(hours=h), t, a) for k, h, t, a in rows]
    return spark.createDataFrame(data, "unique_key long, updated_on timestamp, primary_type string, arrest boolean")


def test_later_version_wins_and_copies_collapse(spark):
    df = _rows(spark, [
        (1, 0, "BATTERY", False), (1, 5, "HOMICIDE", False),       # becomes a homicide
        (2, 0, "HOMICIDE", False), (2, 3, "ASSAULT", True),        # stops being one
        (3, 1, "HOMICIDE", False), (3, 1, "HOMICIDE", False),      # exact copy
        (4, 9, "HOMICIDE", True), (4, 2, "HOMICIDE", False),       # older version delivered later
    ])
    cur = {r["unique_key"]: (r["primary_type"], r["arrest"]) for r in current_incidents(df).collect()}
    assert cur == {1: ("HOMICIDE", False), 2: ("ASSAULT", True), 3: ("HOMICIDE", False), 4: ("HOMICIDE", True)}
    hom = sorted(r["unique_key"] for r in current_where(df, F.col("primary_type") == "HOMICIDE").collect())
    assert hom == [1, 3, 4]


def test_pushed_plan_equals_window_plan_on_odd_rows(spark, odd_dir):
    raw = read_incidents(spark, odd_dir)
    cond = (F.col("primary_type") == "HOMICIDE") & (F.col("date") >= F.lit("2012-01-01").cast("timestamp"))
    a = sorted(tuple(r) for r in current_incidents(raw).where(cond).collect())
    b = sorted(tuple(r) for r in current_where(raw, cond).collect())
    assert a == b and len(a) > 0


def test_merge_is_idempotent_and_keeps_newer_rows(spark):
    first = _rows(spark, [(1, 5, "HOMICIDE", True), (2, 0, "THEFT", False)])
    late = _rows(spark, [(1, 2, "BATTERY", False), (3, 1, "ROBBERY", False)])
    full = lambda df: df.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in INCIDENT_COLUMNS])
    once = latest_version_merge(full(first), full(late))
    twice = latest_version_merge(once, full(late))
    rows = sorted((r["unique_key"], r["primary_type"]) for r in twice.collect())
    assert rows == [(1, "HOMICIDE"), (2, "THEFT"), (3, "ROBBERY")]
    assert sorted(tuple(r) for r in once.collect()) == sorted(tuple(r) for r in twice.collect())


def test_hot_copy_group_is_combined_before_the_shuffle(spark):
    """A third of the rows are copies of one version; they must collapse map-side."""
    hot = spark.range(30_000).select(F.lit(7).cast("long").alias("unique_key"),
                                     F.lit(T0).alias("updated_on"), F.lit("THEFT").alias("primary_type"),
                                     F.lit(False).alias("arrest"))
    rest = spark.range(60_000).select((F.col("id") + 100).alias("unique_key"),
                                      F.lit(T0).alias("updated_on"), F.lit("BATTERY").alias("primary_type"),
                                      F.lit(True).alias("arrest"))
    df = hot.unionByName(rest).repartition(8)
    cur = current_incidents(df)
    assert cur.count() == 60_001
    assert cur.where("unique_key = 7").count() == 1
    # In the plan text a child is printed after its parent, so the map-side
    # limit of one row per key must follow the hash exchange on the key.
    plan = cur._jdf.queryExecution().executedPlan().toString()
    exchange = plan.find("Exchange hashpartitioning(unique_key")
    partial = plan.find(", 1, Partial", plan.find("WindowGroupLimit", exchange))
    assert exchange != -1 and partial != -1
