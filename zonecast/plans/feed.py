"""Jobs over the raw incident feed: validation, versions and delivery audits.

``validate_incidents`` tags each raw row with the first rule it breaks; the
clean and quarantine outputs are its two halves, so together they hold every
input row exactly once.  ``ingest_incidents`` publishes both halves as new
versions of the batch: running a batch again, after a failure or after its files
were corrected, replaces all its earlier rows instead of adding to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.operators import versions
from zonecast.operators.reuse import persist_for_reuse
from zonecast.plans.history import CURRENT_LOCAL_SQL
from zonecast.sources.sinks import committed_versions, path_exists, publish_table, read_published, serving_root, subfolders
from zonecast.sources.tables import INCIDENT_COLUMNS, INCIDENT_SCHEMA, read_incidents, read_table, table_path

# Validation rules, in the order they are checked.
RULES = ("missing_key_or_time", "bad_primary_type", "bad_coordinates")

CLEAN_SCHEMA = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("ingest_batch", T.StringType())])
QUARANTINE_SCHEMA = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("ingest_batch", T.StringType())])


def _normalised_type(c):
    return F.upper(F.regexp_replace(c, r"^\s+|\s+$", ""))


def validation_reason(df: DataFrame) -> F.Column:
    """Name of the first rule a row breaks, NULL for a valid row."""
    pt, lat, lon = F.col("primary_type"), F.col("latitude"), F.col("longitude")
    missing = F.col("unique_key").isNull() | F.col("date").isNull() | F.col("updated_on").isNull()
    bad_type = pt.isNull() | (pt != _normalised_type(pt))
    one_missing = lat.isNull() != lon.isNull()
    out_of_range = (lat < -90) | (lat > 90) | (lon < -180) | (lon > 180)
    bad_coords = one_missing | F.coalesce(out_of_range, F.lit(False))
    return (
        F.when(missing, F.lit(RULES[0]))
        .when(bad_type, F.lit(RULES[1]))
        .when(bad_coords, F.lit(RULES[2]))
    )


def validate_incidents(raw: DataFrame) -> DataFrame:
    """The raw rows with a ``reason`` column (NULL when valid)."""
    return raw.select(*INCIDENT_COLUMNS).withColumn("reason", validation_reason(raw))


def valid_incidents(raw: DataFrame) -> DataFrame:
    """Valid raw rows, unchanged; repeated versions and exact copies are kept."""
    return validate_incidents(raw).where(F.col("reason").isNull()).drop("reason")


def quarantined_incidents(raw: DataFrame) -> DataFrame:
    """Invalid raw rows, unchanged, with the first rule each breaks."""
    return validate_incidents(raw).where(F.col("reason").isNotNull())


_QUARANTINE_CASE = r"""
CASE WHEN unique_key IS NULL OR date IS NULL OR updated_on IS NULL THEN 'missing_key_or_time'
     WHEN primary_type IS NULL OR primary_type <> upper(regexp_replace(primary_type, '^\s+|\s+$', '', 'g'))
       THEN 'bad_primary_type'
     WHEN (latitude IS NULL) <> (longitude IS NULL)
       OR coalesce(latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180, false)
       THEN 'bad_coordinates'
END"""

INCIDENT_QUARANTINE_SQL = (
    "SELECT * FROM (SELECT *, " + _QUARANTINE_CASE + " AS reason FROM incidents) WHERE reason IS NOT NULL"
)
INCIDENT_INGEST_VALIDATED_SQL = (
    "SELECT * EXCLUDE (reason) FROM (SELECT *, " + _QUARANTINE_CASE + " AS reason FROM incidents) WHERE reason IS NULL"
)


def run_incident_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantined_incidents(read_incidents(spark, data_dir))


def run_incident_ingest_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the clean table and the quarantine; returns the clean table."""
    root = serving_root(spark, "ingest", data_dir)
    clean, _ = ingest_incidents(spark, table_path(data_dir, "incidents"), f"{root}/clean", f"{root}/quarantine", "feed")
    return clean.select(*INCIDENT_COLUMNS)


def ingest_incidents(spark: SparkSession, source_path: str, clean_path: str, quarantine_path: str,
                     batch_id: str, fmt: str = "parquet") -> tuple[DataFrame, DataFrame]:
    """Validate raw files and publish both halves as the tables of batch ``batch_id``.

    The files are read with the declared schema, never an inferred one.  The
    validated rows are checkpointed (or kept) once so the two writes read the
    source a single time.  A batch that is run again gets new versions of both
    tables, also where one of them has no rows any more.  Returns the clean and
    the quarantined rows of all batches.
    """
    raw = read_table(spark, source_path, INCIDENT_SCHEMA, fmt)
    tagged = persist_for_reuse(validate_incidents(raw).withColumn("ingest_batch", F.lit(str(batch_id))))
    publish_table(tagged.where(F.col("reason").isNull()).drop("reason"), f"{clean_path}/batch={batch_id}")
    publish_table(tagged.where(F.col("reason").isNotNull()), f"{quarantine_path}/batch={batch_id}")
    return read_batches(spark, clean_path, CLEAN_SCHEMA), read_batches(spark, quarantine_path, QUARANTINE_SCHEMA)


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of the newest version of every batch published under ``path``; none is an empty table."""
    newest = [committed_versions(spark, folder)[-1:] for folder in subfolders(spark, path, "batch=")]
    found = [version for one in newest for version in one]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


# ---------------------------------------------------------------- versions

def run_incident_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merges the feed into the current-incident table and returns the table."""
    return upsert_incidents(read_incidents(spark, data_dir), f"{serving_root(spark, 'latest', data_dir)}/current")


def run_incident_feed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validates the feed into a clean table and a quarantine, merges the clean rows into the current-incident table and returns that."""
    root = serving_root(spark, "load", data_dir)
    clean, _ = ingest_incidents(spark, table_path(data_dir, "incidents"), f"{root}/clean", f"{root}/quarantine", "feed")
    return upsert_incidents(clean, f"{root}/current")


INCIDENT_FEED_LOAD_SQL = (
    "SELECT * EXCLUDE (reason) FROM (SELECT *, " + _QUARANTINE_CASE + " AS reason FROM incidents) WHERE reason IS NULL"
    " QUALIFY row_number() OVER (PARTITION BY unique_key ORDER BY updated_on DESC) = 1"
)

INCIDENT_LATEST_VERSION_SQL = CURRENT_LOCAL_SQL + "SELECT * EXCLUDE (lt) FROM cur"


def upsert_incidents(feed: DataFrame, table_dir: str) -> DataFrame:
    """Merge versions into the published current-incident table and return it.

    The merged table is a new version beside the old one, which readers keep
    until the new one is complete; a merge stopped halfway changes nothing.
    """
    spark = feed.sparkSession
    publish_table(versions.latest_version_merge(read_published(spark, table_dir, INCIDENT_SCHEMA), feed), table_dir)
    return read_published(spark, table_dir, INCIDENT_SCHEMA)


def merge_latest_versions(spark: SparkSession, feed: DataFrame, table_path: str, output_path: str) -> DataFrame:
    """Upsert a batch of versions into the current-incident table at ``table_path``.

    Writes the merged table to ``output_path``, which must not exist yet (a
    new version of the table; ``zonecast.sources.sinks.publish_table`` is the
    versioned way to swap it in).  Re-running
    with the same batch gives the same table, because an existing row is only
    replaced by a strictly later ``updated_on`` and copies collapse.
    """
    if path_exists(spark, table_path):
        current = read_table(spark, table_path, INCIDENT_SCHEMA)
    else:
        current = spark.createDataFrame([], INCIDENT_SCHEMA)
    merged = versions.latest_version_merge(current, feed)
    merged.write.mode("errorifexists").parquet(output_path)
    return spark.read.schema(INCIDENT_SCHEMA).parquet(output_path)


def run_exact_duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.exact_duplicate_deliveries(read_incidents(spark, data_dir))


EXACT_DUPLICATE_DELIVERIES_SQL = """
SELECT unique_key, updated_on, count(*) AS copies FROM incidents GROUP BY 1, 2 HAVING count(*) >= 2
"""


def run_reclassified_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.reclassified_incidents(read_incidents(spark, data_dir))


RECLASSIFIED_INCIDENTS_SQL = """
WITH v AS (SELECT DISTINCT unique_key, updated_on, primary_type FROM incidents),
k AS (SELECT unique_key, arg_min_null(primary_type, updated_on) AS first_type,
             arg_max_null(primary_type, updated_on) AS last_type, count(DISTINCT updated_on) AS versions
      FROM v GROUP BY 1)
SELECT * FROM k WHERE first_type IS DISTINCT FROM last_type
"""


def run_late_reported_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return versions.late_reported_incidents(read_incidents(spark, data_dir))


LATE_REPORTED_INCIDENTS_SQL = """
WITH f AS (SELECT unique_key, arg_min_null(date, updated_on) AS date, min(updated_on) AS first_updated_on
           FROM incidents GROUP BY 1)
SELECT unique_key, date, first_updated_on,
       CAST(floor((epoch_us(first_updated_on) - epoch_us(date)) / 86400000000) AS BIGINT) AS delay_days
FROM f WHERE epoch_us(first_updated_on) - epoch_us(date) > 365 * 86400000000
"""
