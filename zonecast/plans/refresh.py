"""The enriched detail table and the full refresh of all serving tables.

``full_refresh_run`` is the production entry point.  It first writes the
current-incident table (latest version per incident) as Parquet, so the three
flows below read a pruned, pushed-down scan of it instead of re-deduplicating
the raw feed three times.  It then

1. joins the homicides since 2010 to their zones, once for both steps below,
   and publishes those since 2015 as the enriched detail table (zone,
   local-time fields and census measures),
2. fits the explanatory forest and computes its holdout MAE and importances,
3. publishes the monthly history and then its twelve-month forecast.

Each publication is all-or-nothing (see ``zonecast.sources.sinks``); the first
failure raises and later tables keep their previous versions, and a rerun
starts over from the feed and yields the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.temporal import DEFAULT_TZ, month_name, since_local, weekday_name
from zonecast.operators.reuse import persist_for_reuse
from zonecast.operators.versions import current_incidents
from zonecast.plans import explain, forecast
from zonecast.plans.common import HOMICIDE, current_from
from zonecast.plans.zones import ZONE_MATCH_SQL, count_zone_hours, located_since
from zonecast.sources.sinks import committed_versions, publish_table, read_published, serving_root, stringify_all
from zonecast.sources.tables import (
    INCIDENT_COLUMNS,
    INCIDENT_SCHEMA,
    MEASURES,
    read_incidents,
    read_published_monthly,
    read_zone_attributes,
    read_zones,
)

# Published name of one measure, shortened in the detail table.
DETAIL_RENAMES = {"commuters_by_public_transportation": "commuters_by_public_transp"}
# Incident columns that only the detail table needs of a located incident.
OTHER_COLUMNS = tuple(c for c in INCIDENT_COLUMNS if c not in ("unique_key", "date", "longitude", "latitude"))


def enriched_incidents(current: DataFrame, zones: DataFrame, attributes: DataFrame, category: str = HOMICIDE,
                       since: str = "2015-01-01", tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents of a category since a local date with zone id, local time fields and measures.

    67 columns: ``geo_id``; the 22 incident columns with ``date`` as local
    wall-clock time; ``hour``, ``day`` (weekday name) and ``month`` (month
    name); the 41 measures.  Attribute rows are made distinct first, so exact
    copies do not multiply incidents, while two different rows for one zone
    give two rows per incident.
    """
    return with_measures(located_since(current, zones, since, category, tz, OTHER_COLUMNS), attributes)


def with_measures(located: DataFrame, attributes: DataFrame) -> DataFrame:
    """``enriched_incidents`` of incidents that are joined to their zones."""
    attrs = attributes.select("geo_id", *MEASURES).distinct()
    joined = located.join(attrs, "geo_id", "left")
    incident_cols = [F.col("local_time").alias("date") if c == "date" else F.col(c) for c in INCIDENT_COLUMNS]
    return joined.select(
        "geo_id",
        *incident_cols,
        F.col("local_hour").alias("hour"),
        weekday_name("local_date").alias("day"),
        month_name("local_date").alias("month"),
        *[F.col(m).alias(DETAIL_RENAMES.get(m, m)) for m in MEASURES],
    )


ENRICHED_INCIDENTS_SQL = (
    ZONE_MATCH_SQL
    + ", attrs AS (SELECT DISTINCT geo_id, " + ", ".join(MEASURES) + " FROM zone_attributes)\n"
    + "SELECT m.geo_id, "
    + ", ".join("h.lt AS date" if c == "date" else f"h.{c}" for c in INCIDENT_COLUMNS)
    + ", CAST(hour(h.lt) AS INTEGER) AS hour, strftime(h.lt, '%A') AS day, strftime(h.lt, '%B') AS month, "
    + ", ".join(f"a.{m} AS {DETAIL_RENAMES.get(m, m)}" for m in MEASURES)
    + "\nFROM matched m JOIN hom h USING (unique_key) LEFT JOIN attrs a ON a.geo_id = m.geo_id"
    + "\nWHERE h.lt >= TIMESTAMP '2015-01-01 00:00:00'"
)


def run_detail_table_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched incidents with every cell as text, for relational stores whose columns are text; NULL stays NULL."""
    return stringify_all(run_enriched_incidents(spark, data_dir))


def run_enriched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched_incidents(
        current_from(spark, data_dir, category=HOMICIDE, since="2015-01-01"),
        read_zones(spark, data_dir),
        read_zone_attributes(spark, data_dir),
    )


@dataclass
class RefreshResult:
    """Where each table was published and what the run computed."""

    tables: dict[str, str]
    mae: float | None
    importances: DataFrame
    report: DataFrame


def full_refresh(spark: SparkSession, incidents: DataFrame, zones: DataFrame, attributes: DataFrame,
                 serving_dir: str, year: int | None = None, text_detail: bool = False) -> RefreshResult:
    """Run enrich-and-publish, explain and forecast-and-publish in order.

    ``text_detail`` publishes every detail cell as text (NULL kept as NULL),
    for serving stores whose detail columns are all text.
    """
    root = serving_dir.rstrip("/")
    tables = {name: f"{root}/{name}" for name in ("current_incidents", "detail", "monthly", "forecast")}

    # Sorted within partitions (no extra shuffle) so Parquet row-group
    # statistics on category and date let the flows below skip data.
    publish_table(current_incidents(incidents).sortWithinPartitions("primary_type", "date"),
                  tables["current_incidents"])
    current = read_published(spark, tables["current_incidents"], INCIDENT_SCHEMA)

    located = persist_for_reuse(located_since(current, zones, "2010-01-01", extra=OTHER_COLUMNS))
    detail = with_measures(located.where(since_local("date", "local_time", "2015-01-01")), attributes)
    publish_table(stringify_all(detail) if text_detail else detail, tables["detail"])

    run = explain.fit_explain(explain.with_zone_profiles(count_zone_hours(located), zones, attributes))
    mae_row = explain.explain_counts_mae(run).first()
    importances = explain.explain_counts_importances(spark, run)

    forecast.forecast_and_publish(current, tables["monthly"], tables["forecast"], year)

    counts = [
        (name, read_published(spark, tables[key]).count())
        for name, key in (("detail", "detail"), ("monthly", "monthly"), ("forecast", "forecast"))
    ]
    report = spark.createDataFrame(counts, "table_name string, rows_written bigint")
    return RefreshResult(tables, mae_row["mae"] if mae_row else None, importances, report)


def run_full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full refresh of the serving tables; before the first one, the monthly table is the one published earlier."""
    root = serving_root(spark, "refresh", data_dir)
    if not committed_versions(spark, f"{root}/monthly"):
        publish_table(read_published_monthly(spark, data_dir), f"{root}/monthly")
    result = full_refresh(
        spark, read_incidents(spark, data_dir), read_zones(spark, data_dir),
        read_zone_attributes(spark, data_dir), root,
    )
    return result.report
