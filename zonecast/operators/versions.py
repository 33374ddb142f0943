"""Operators over the versioned incident feed.

The feed holds every delivered version of an incident: revisions carry a
strictly later ``updated_on``, and re-deliveries repeat a version exactly.
The *current* incident is the version with the greatest ``updated_on``.
Every operator here combines rows map-side before shuffling, so neither a key
with many versions nor a large group of identical copies can overload a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.sources.tables import INCIDENT_COLUMNS


def _latest_of(rows: DataFrame, all_rows: DataFrame, key: str, version: str) -> DataFrame:
    """Rows of ``rows`` holding their key's greatest version in ``all_rows``, one per key.

    1. ``dropDuplicates([key, version])`` collapses exact copies; its partial
       aggregation runs before the shuffle, so a group of copies, however
       large, leaves each map task as one row.
    2. The greatest version per key is a two-column hash aggregate, also
       combined map-side.
    3. A join on (key, version) keeps the latest row.  The wide side is
       already hash-partitioned on (key, version) by step 1, so it is not
       shuffled again, and distinct versions of one key spread over tasks.
    """
    versioned = F.col(key).isNotNull() & F.col(version).isNotNull()
    distinct_versions = rows.where(versioned).dropDuplicates([key, version])
    latest = all_rows.where(versioned).groupBy(F.col(key).alias("_key")).agg(F.max(version).alias("_latest"))
    # An inner join against one row per key keeps the same rows as a semi
    # join, but Catalyst keeps it above the de-duplication, so copies are
    # combined before any shuffle of the wide rows.
    joined = distinct_versions.join(
        latest, (distinct_versions[key] == latest["_key"]) & (distinct_versions[version] == latest["_latest"])
    )
    return joined.drop("_key", "_latest")


def current_incidents(incidents: DataFrame, key: str = "unique_key", version: str = "updated_on") -> DataFrame:
    """One row per incident key: its latest version, all columns unchanged.

    Exact copies of a version collapse to one row; rows without a key or a
    publication time are dropped because they cannot be versioned.  The feed
    is scanned once, and each map task keeps one row per key before the
    shuffle (Spark's window group limit), so a key with many versions or
    copies does not crowd a task.
    """
    newest = Window.partitionBy(key).orderBy(F.desc(version))
    versioned = incidents.where(F.col(key).isNotNull() & F.col(version).isNotNull())
    return versioned.withColumn("_newest", F.row_number().over(newest)).where("_newest = 1").drop("_newest")


def current_where(incidents: DataFrame, condition, key: str = "unique_key", version: str = "updated_on") -> DataFrame:
    """Current incidents whose latest version satisfies ``condition``.

    Equivalent to ``current_incidents(incidents).where(condition)`` for a
    condition on the incident's own columns, but the condition reaches the
    Parquet scan: only rows passing it (a few percent for one category) are
    de-duplicated and shuffled, while the latest version per key comes from
    a two-column scan of every row.
    """
    return _latest_of(incidents.where(condition), incidents, key, version)


def exact_duplicate_deliveries(incidents: DataFrame) -> DataFrame:
    """Versions delivered more than once: (unique_key, updated_on, copies)."""
    return (
        incidents.groupBy("unique_key", "updated_on")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def reclassified_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents whose category differs between first and latest version.

    NULL differs from any text.  ``versions`` counts distinct publication
    times, so exact re-deliveries do not add versions.
    """
    versions = incidents.select("unique_key", "updated_on", "primary_type").dropDuplicates(
        ["unique_key", "updated_on"]
    )
    per_key = versions.groupBy("unique_key").agg(
        F.min_by("primary_type", "updated_on").alias("first_type"),
        F.max_by("primary_type", "updated_on").alias("last_type"),
        F.count("updated_on").alias("versions"),
    )
    return per_key.where(~F.col("first_type").eqNullSafe(F.col("last_type"))).select(
        "unique_key", "first_type", "last_type", "versions"
    )


def late_reported_incidents(incidents: DataFrame, days: int = 365) -> DataFrame:
    """Incidents first published more than ``days`` days after they happened."""
    first = incidents.groupBy("unique_key").agg(
        F.min_by("date", "updated_on").alias("date"),
        F.min("updated_on").alias("first_updated_on"),
    )
    delay_us = F.unix_micros("first_updated_on") - F.unix_micros("date")
    day_us = 86_400 * 1_000_000
    return first.where(delay_us > F.lit(days * day_us)).select(
        "unique_key",
        "date",
        "first_updated_on",
        F.floor(delay_us / F.lit(day_us)).cast("bigint").alias("delay_days"),
    )


def merge_newer(current: DataFrame, updates: DataFrame, key: str = "unique_key",
                version: str = "updated_on") -> DataFrame:
    """Merge two tables that each hold at most one row per key.

    One full outer join on the key: a key only in one side keeps its row; a
    key in both keeps the row with the later version (equal versions are
    copies, so either row will do).  No aggregation over the existing table.
    """
    cols = current.columns
    old = current.select(*[F.col(c).alias(f"_old_{c}") for c in cols])
    new = updates.select(*[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = old.join(new, old[f"_old_{key}"] == new[f"_new_{key}"], "full")
    o_key, n_key = F.col(f"_old_{key}"), F.col(f"_new_{key}")
    take_new = n_key.isNotNull() & (o_key.isNull() | (F.col(f"_new_{version}") >= F.col(f"_old_{version}")))
    return joined.select(*[F.when(take_new, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in cols])


def latest_version_merge(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge a batch of versions into a current-incident table (one row per key).

    New keys are inserted and an existing row is replaced only by a strictly
    later ``updated_on``; applying the same batch twice changes nothing.  Only
    the batch is de-duplicated; the table is joined, not re-aggregated.
    """
    return merge_newer(current.select(*INCIDENT_COLUMNS), current_incidents(updates.select(*INCIDENT_COLUMNS)))
