"""Run SQL text over the incident, zone and census tables.

The tables of a folder are registered as temporary views (``incidents`` as
delivered, ``current_incidents`` with the latest version per incident,
``zones`` and ``zone_attributes``), and the text goes to ``spark.sql``: the
result is a lazy DataFrame that Catalyst optimises like any other, with
filters and column lists reaching the Parquet scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonecast.operators.versions import current_incidents
from zonecast.sources.tables import read_incidents, read_zone_attributes, read_zones

# Monthly homicide history written as SQL over the registered views.  Local time is
# taken from the instant itself, whatever the session's time zone.
MONTHLY_HISTORY_QUERY = """
SELECT count(unique_key) AS crimes,
       date_format(convert_timezone('UTC', 'America/Chicago', TIMESTAMP_NTZ '1970-01-01 00:00:00'
           + make_dt_interval(0, 0, 0, CAST(unix_micros(date) / 1000000BD AS DECIMAL(18, 6)))), 'MMMM') AS available_months,
       year
FROM current_incidents
WHERE primary_type = 'HOMICIDE'
GROUP BY 2, 3
"""


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register the folder's tables as temporary views under their names."""
    incidents = read_incidents(spark, data_dir)
    incidents.createOrReplaceTempView("incidents")
    current_incidents(incidents).createOrReplaceTempView("current_incidents")
    read_zones(spark, data_dir).createOrReplaceTempView("zones")
    read_zone_attributes(spark, data_dir).createOrReplaceTempView("zone_attributes")


def query_source(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """The result of ``query`` over the folder's tables, as a DataFrame."""
    register_views(spark, data_dir)
    return spark.sql(query)


def run_sql_query_source(spark: SparkSession, data_dir: str) -> DataFrame:
    return query_source(spark, data_dir, MONTHLY_HISTORY_QUERY)


def jdbc_query_source(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                      timeout_seconds: int = 600, fetch_size: int = 10_000) -> DataFrame:
    """The result of ``query`` run by a relational database, read with Spark's JDBC source.

    The database runs the query; each statement waits at most
    ``timeout_seconds``.  The result arrives as a DataFrame, never through the
    driver; for large results, read a table with ``partitionColumn`` instead
    (see ``zonecast.sources.sinks.read_jdbc_table``).
    """
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", query)
        .option("queryTimeout", str(timeout_seconds))
        .option("fetchsize", str(fetch_size))
        .options(**(properties or {}))
        .load()
    )
