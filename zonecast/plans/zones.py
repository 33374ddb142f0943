"""Zone-level reports built on the point-in-polygon join.

Every report first reduces incidents to the columns and rows it needs
(current version, category, date bound), then joins points to zones once
(see ``zonecast.operators.spatial``) and aggregates.  Aggregating after the
join keeps the aggregation keyed on (zone, ...) with map-side combining, so a
zone holding a large share of all incidents still leaves each task with one
partial row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.temporal import (
    DEFAULT_TZ,
    hour_text,
    iso_date,
    month_name,
    since_local,
    weekday_name,
    with_local_fields,
)
from zonecast.operators.spatial import spatial_join
from zonecast.plans.common import HOMICIDE, current_from, of_category
from zonecast.plans.history import CURRENT_LOCAL_SQL
from zonecast.sources.tables import MEASURES, read_zone_attributes, read_zones

# DuckDB reference: (unique_key, geo_id) for every current incident strictly
# inside a zone, by an even-odd crossing count per ring with boundary points
# excluded.  Candidate pairs are limited to strict bounding-box hits.
ZONE_MATCH_SQL = CURRENT_LOCAL_SQL + """
, z AS (
  SELECT geo_id, hash(geo_id, blockgroup_geom) AS zid, blockgroup_geom AS g,
         list_min(list_transform(flatten(blockgroup_geom), lambda p: p.x)) AS x0,
         list_max(list_transform(flatten(blockgroup_geom), lambda p: p.x)) AS x1,
         list_min(list_transform(flatten(blockgroup_geom), lambda p: p.y)) AS y0,
         list_max(list_transform(flatten(blockgroup_geom), lambda p: p.y)) AS y1
  FROM zones WHERE geo_id IS NOT NULL AND blockgroup_geom IS NOT NULL AND len(blockgroup_geom) > 0
), zr AS (
  SELECT z.*, unnest(range(1, len(g) + 1)) AS ri FROM z
), ze AS (
  SELECT zr.geo_id, zr.zid, zr.x0, zr.x1, zr.y0, zr.y1, ri, g[ri][e] AS a, g[ri][e + 1] AS b
  FROM zr, LATERAL (SELECT unnest(range(1, len(g[ri]))) AS e)
), pairs AS (
  SELECT c.unique_key, c.longitude AS px, c.latitude AS py, ze.geo_id, ze.zid, ze.ri, ze.a, ze.b
  FROM cur c JOIN ze ON c.longitude > ze.x0 AND c.longitude < ze.x1 AND c.latitude > ze.y0 AND c.latitude < ze.y1
), per_ring AS (
  SELECT unique_key, geo_id, zid, ri,
    bool_or((b.x - a.x) * (py - a.y) - (px - a.x) * (b.y - a.y) = 0
            AND px BETWEEN least(a.x, b.x) AND greatest(a.x, b.x)
            AND py BETWEEN least(a.y, b.y) AND greatest(a.y, b.y)) AS on_edge,
    sum(CASE WHEN ((a.y > py) <> (b.y > py))
              AND (((b.x - a.x) * (py - a.y) - (px - a.x) * (b.y - a.y) > 0) = (b.y > a.y))
             THEN 1 ELSE 0 END) AS crossings
  FROM pairs GROUP BY unique_key, geo_id, zid, ri
), matched AS (
  SELECT unique_key, geo_id, zid FROM per_ring GROUP BY unique_key, geo_id, zid
  HAVING NOT bool_or(on_edge) AND sum(CASE WHEN crossings % 2 = 1 THEN 1 ELSE 0 END) % 2 = 1
)
"""


def _zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, data_dir)


# ---------------------------------------------------------------- assignment audits

def incident_zone_assignment(current: DataFrame, zones: DataFrame) -> DataFrame:
    """(unique_key, geo_id) for every current incident and each zone containing it."""
    pts = current.select("unique_key", "longitude", "latitude")
    return spatial_join(pts, zones).select("unique_key", "geo_id")


INCIDENT_ZONE_ASSIGNMENT_SQL = ZONE_MATCH_SQL + "SELECT unique_key, geo_id FROM matched"


def run_incident_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_zone_assignment(current_from(spark, data_dir), _zones(spark, data_dir))


def unmatched_incidents(current: DataFrame, zones: DataFrame) -> DataFrame:
    """Current incidents inside no zone, with the reason, for auditing join losses.

    One left spatial join: the containment test is part of the join
    condition, so an incident inside no zone comes out as a single row with
    a NULL zone, and the current incidents are computed and scanned once.
    """
    base = current.select("unique_key", "primary_type", "latitude", "longitude")
    missing = spatial_join(base, zones, how="left").where(F.col("geo_id").isNull())
    reason = F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("no_location")).otherwise(
        F.lit("outside_all_zones")
    )
    return missing.select("unique_key", "primary_type", "latitude", "longitude", reason.alias("reason"))


UNMATCHED_INCIDENTS_SQL = ZONE_MATCH_SQL + """
SELECT unique_key, primary_type, latitude, longitude,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_location' ELSE 'outside_all_zones' END AS reason
FROM cur WHERE unique_key NOT IN (SELECT unique_key FROM matched)
"""


def run_unmatched_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_incidents(current_from(spark, data_dir), _zones(spark, data_dir))


def multi_zone_incidents(current: DataFrame, zones: DataFrame) -> DataFrame:
    """Current incidents inside two or more zones, with the number of zones."""
    return (
        incident_zone_assignment(current, zones)
        .groupBy("unique_key")
        .agg(F.count(F.lit(1)).cast("int").alias("zones_matched"))
        .where(F.col("zones_matched") >= 2)
    )


MULTI_ZONE_INCIDENTS_SQL = ZONE_MATCH_SQL + """
SELECT unique_key, CAST(count(*) AS INTEGER) AS zones_matched FROM matched GROUP BY 1 HAVING count(*) >= 2
"""


def run_multi_zone_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    return multi_zone_incidents(current_from(spark, data_dir), _zones(spark, data_dir))


# ---------------------------------------------------------------- counts per zone

def zone_category_counts(current: DataFrame, zones: DataFrame) -> DataFrame:
    """Current incidents per zone and stored category, over the whole history."""
    pts = current.select("unique_key", "primary_type", "longitude", "latitude")
    return spatial_join(pts, zones).groupBy("geo_id", "primary_type").agg(F.count(F.lit(1)).alias("incidents"))


ZONE_CATEGORY_COUNTS_SQL = ZONE_MATCH_SQL + """
SELECT m.geo_id, c.primary_type, count(*) AS incidents FROM matched m JOIN cur c USING (unique_key) GROUP BY 1, 2
"""


def run_zone_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_category_counts(current_from(spark, data_dir), _zones(spark, data_dir))


def located_since(current: DataFrame, zones: DataFrame, since: str | None, category: str | None = HOMICIDE,
                  tz: str = DEFAULT_TZ, extra: tuple[str, ...] = ()) -> DataFrame:
    """Current incidents (of a category, on or after a local date) joined to their zones.

    Category and date filters run before the spatial join, so only the rows a
    report counts are shuffled or probed.
    """
    df = current if category is None else of_category(current, category)
    df = with_local_fields(df.select("unique_key", "date", "longitude", "latitude", *extra), "date", tz)
    if since is not None:
        df = df.where(since_local("date", "local_time", since, tz))
    return spatial_join(df, zones)


def zone_hour_counts(current: DataFrame, zones: DataFrame, category: str = HOMICIDE, since: str = "2010-01-01",
                     tz: str = DEFAULT_TZ, ordered: bool = False) -> DataFrame:
    """Incidents per zone, local date and local hour, with weekday and month names.

    Only observed cells appear.  The names are derived after aggregation, from
    the (date, hour) key, so they cost nothing per incident.  ``ordered``
    adds a final sort by count, most first, for reports that show the table
    as is; leave it off when the result feeds further work, since the sort
    costs a range shuffle.
    """
    return count_zone_hours(located_since(current, zones, since, category, tz), ordered)


def count_zone_hours(located: DataFrame, ordered: bool = False) -> DataFrame:
    """``zone_hour_counts`` of incidents that ``located_since`` has joined to their zones."""
    counts = located.groupBy("geo_id", "local_date", "local_hour").agg(F.count("unique_key").alias("crimes"))
    out = counts.select(
        "crimes",
        "geo_id",
        weekday_name("local_date").alias("dow"),
        month_name("local_date").alias("month"),
        iso_date("local_date").alias("dates"),
        hour_text("local_hour").alias("hours"),
    )
    return out.orderBy(F.desc("crimes"), "geo_id", "dates", "hours") if ordered else out


ZONE_HOUR_COUNTS_SELECT = """
SELECT count(*) AS crimes, m.geo_id, strftime(h.lt, '%A') AS dow, strftime(h.lt, '%B') AS month,
       strftime(h.lt, '%Y-%m-%d') AS dates, CAST(hour(h.lt) AS VARCHAR) AS hours
FROM matched m JOIN hom h USING (unique_key)
WHERE h.lt >= TIMESTAMP '2010-01-01 00:00:00'
GROUP BY m.geo_id, 3, 4, 5, 6
"""
ZONE_HOUR_COUNTS_SQL = ZONE_MATCH_SQL + ZONE_HOUR_COUNTS_SELECT


def run_zone_hour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hour_counts(current_from(spark, data_dir, category=HOMICIDE, since="2010-01-01"), _zones(spark, data_dir))


def zone_hour_counts_all_types(current: DataFrame, zones: DataFrame, since: str = "2010-01-01",
                               tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents of every stored category per zone, local date and hour."""
    counts = (
        located_since(current, zones, since, None, tz, extra=("primary_type",))
        .groupBy("primary_type", "geo_id", "local_date", "local_hour")
        .agg(F.count("unique_key").alias("crimes"))
    )
    return counts.select(
        "crimes",
        "primary_type",
        "geo_id",
        weekday_name("local_date").alias("dow"),
        month_name("local_date").alias("month"),
        iso_date("local_date").alias("dates"),
        hour_text("local_hour").alias("hours"),
    )


ZONE_HOUR_COUNTS_ALL_TYPES_SQL = ZONE_MATCH_SQL + """
SELECT count(*) AS crimes, c.primary_type, m.geo_id, strftime(c.lt, '%A') AS dow, strftime(c.lt, '%B') AS month,
       strftime(c.lt, '%Y-%m-%d') AS dates, CAST(hour(c.lt) AS VARCHAR) AS hours
FROM matched m JOIN cur c USING (unique_key)
WHERE c.lt >= TIMESTAMP '2010-01-01 00:00:00'
GROUP BY c.primary_type, m.geo_id, 4, 5, 6, 7
"""


def run_zone_hour_counts_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hour_counts_all_types(current_from(spark, data_dir, since="2010-01-01"), _zones(spark, data_dir))


def zone_day_counts(current: DataFrame, zones: DataFrame, category: str = HOMICIDE, since: str = "2010-01-01",
                    tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents per zone and local date since a local date: the daily map layer."""
    return (
        located_since(current, zones, since, category, tz)
        .groupBy("geo_id", "local_date")
        .agg(F.count("unique_key").alias("crimes"))
    )


ZONE_DAY_COUNTS_SQL = ZONE_MATCH_SQL + """
SELECT m.geo_id, CAST(h.lt AS DATE) AS local_date, count(*) AS crimes
FROM matched m JOIN hom h USING (unique_key)
WHERE h.lt >= TIMESTAMP '2010-01-01 00:00:00' GROUP BY 1, 2
"""


def run_zone_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_day_counts(current_from(spark, data_dir, category=HOMICIDE, since="2010-01-01"), _zones(spark, data_dir))


def zone_month_counts(current: DataFrame, zones: DataFrame, category: str = HOMICIDE,
                      tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents per zone, local year and local month number, whole history."""
    return (
        located_since(current, zones, None, category, tz)
        .groupBy("geo_id", F.year("local_date").alias("year"), F.month("local_date").alias("month"))
        .agg(F.count("unique_key").alias("crimes"))
    )


ZONE_MONTH_COUNTS_SQL = ZONE_MATCH_SQL + """
SELECT m.geo_id, CAST(year(h.lt) AS INTEGER) AS year, CAST(month(h.lt) AS INTEGER) AS month, count(*) AS crimes
FROM matched m JOIN hom h USING (unique_key) GROUP BY 1, 2, 3
"""


def run_zone_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_month_counts(current_from(spark, data_dir, category=HOMICIDE), _zones(spark, data_dir))


def top_zone_hour_cells(current: DataFrame, zones: DataFrame, top: int = 20, category: str = HOMICIDE,
                        since: str = "2010-01-01", tz: str = DEFAULT_TZ) -> DataFrame:
    """The ``top`` (zone, local hour) cells by incident count, ranked.

    The ranking runs on the aggregated cells through a bounded top-k
    (per-partition heaps merged on one task), never a global sort of rows.
    """
    cells = (
        located_since(current, zones, since, category, tz)
        .groupBy("geo_id", F.col("local_hour").alias("hour"))
        .agg(F.count("unique_key").alias("crimes"))
    )
    order = [F.desc("crimes"), F.asc("geo_id"), F.asc("hour")]
    best = cells.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "geo_id", "hour", "crimes")


TOP_ZONE_HOUR_CELLS_SQL = ZONE_MATCH_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, m.geo_id, hour(h.lt)) AS INTEGER) AS rank,
       m.geo_id, CAST(hour(h.lt) AS INTEGER) AS hour, count(*) AS crimes
FROM matched m JOIN hom h USING (unique_key)
WHERE h.lt >= TIMESTAMP '2010-01-01 00:00:00'
GROUP BY m.geo_id, hour(h.lt) ORDER BY rank LIMIT 20
"""


def run_top_zone_hour_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_zone_hour_cells(current_from(spark, data_dir, category=HOMICIDE, since="2010-01-01"), _zones(spark, data_dir))


def zone_arrest_domestic_shares(current: DataFrame, zones: DataFrame, category: str = HOMICIDE,
                                since: str = "2015-01-01", tz: str = DEFAULT_TZ) -> DataFrame:
    """Per zone: incidents since a local date and the shares with arrest and domestic true."""
    joined = located_since(current, zones, since, category, tz, extra=("arrest", "domestic"))
    n = F.count(F.lit(1))
    return joined.groupBy("geo_id").agg(
        n.alias("homicides"),
        (F.count(F.when(F.col("arrest"), 1)) / n).alias("arrest_share"),
        (F.count(F.when(F.col("domestic"), 1)) / n).alias("domestic_share"),
    )


ZONE_ARREST_DOMESTIC_SHARES_SQL = ZONE_MATCH_SQL + """
SELECT m.geo_id, count(*) AS homicides,
       count(*) FILTER (WHERE h.arrest) / count(*) AS arrest_share,
       count(*) FILTER (WHERE h.domestic) / count(*) AS domestic_share
FROM matched m JOIN hom h USING (unique_key)
WHERE h.lt >= TIMESTAMP '2015-01-01 00:00:00' GROUP BY 1
"""


def run_zone_arrest_domestic_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_arrest_domestic_shares(current_from(spark, data_dir, category=HOMICIDE, since="2015-01-01"), _zones(spark, data_dir))


def zone_incident_counts(current: DataFrame, zones: DataFrame, category: str) -> DataFrame:
    """Every matchable zone row with its incident count, 0 when none.

    Zone rows are keyed by a hash of id and polygon, so two rows sharing an
    id stay two rows; the counts come from an aggregate keyed by (id, hash).
    """
    # Every zone with an id and a polygon gets a row; an empty ring list
    # simply never contains a point.
    zs = zones.where(F.col("geo_id").isNotNull() & F.col("blockgroup_geom").isNotNull()).withColumn(
        "_zone_row", F.xxhash64("geo_id", "blockgroup_geom")
    )
    counts = (
        spatial_join(
            of_category(current, category).select("unique_key", "longitude", "latitude"),
            zs.select("geo_id", "blockgroup_geom", "_zone_row"),
        )
        .groupBy("geo_id", "_zone_row")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return zs.select("_zone_row", "geo_id").join(counts, ["geo_id", "_zone_row"], "left").select(
        "_zone_row", "geo_id", F.coalesce("c", F.lit(0)).cast("bigint").alias("c")
    )


def approx_zone_count_quantiles(current: DataFrame, zones: DataFrame, category: str = HOMICIDE,
                                quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of incidents per zone (zones with none count as 0).

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task, so
    the cost does not grow with the number of zones; ``accuracy`` 10,000 gives
    a rank error of at most 0.01% of the zones, well within 1%.
    """
    counts = zone_incident_counts(current, zones, category)
    qs = list(quantiles)
    arr = counts.agg(F.percentile_approx("c", qs, accuracy).alias("v"))
    rows = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("quantile"), F.col("v").alias("value"))
    return arr.select(F.explode(rows).alias("r")).select(
        F.col("r.quantile").alias("quantile"), F.col("r.value").cast("bigint").alias("value")
    )


def run_approx_zone_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_zone_count_quantiles(current_from(spark, data_dir, category=HOMICIDE), _zones(spark, data_dir))


def zone_homicide_rate(current: DataFrame, zones: DataFrame, attributes: DataFrame, category: str = HOMICIDE) -> DataFrame:
    """Incidents per 1,000 residents for every zone and each distinct attribute row.

    NULL, NaN or zero population gives a NULL rate.  Attribute rows are made
    distinct over all columns (NULL equals NULL, NaN equals NaN, as Spark's
    grouping already treats them).
    """
    counts = zone_incident_counts(current, zones, category)
    attrs = attributes.select("geo_id", *MEASURES).distinct().select("geo_id", "total_pop")
    joined = counts.join(attrs, "geo_id", "left")
    pop = F.col("total_pop")
    rate = F.when(pop.isNull() | F.isnan(pop) | (pop == 0), F.lit(None).cast("double")).otherwise(
        F.col("c") * F.lit(1000.0) / pop
    )
    return joined.select("geo_id", F.col("c").alias("homicides"), "total_pop", rate.alias("per_1000"))


ZONE_HOMICIDE_RATE_SQL = ZONE_MATCH_SQL + """
, zc AS (
  SELECT z.geo_id, (SELECT count(*) FROM matched m JOIN hom h USING (unique_key)
                    WHERE m.geo_id = z.geo_id AND m.zid = hash(z.geo_id, z.blockgroup_geom)) AS c
  FROM zones z WHERE z.geo_id IS NOT NULL AND z.blockgroup_geom IS NOT NULL
), za AS (SELECT DISTINCT * FROM zone_attributes)
SELECT zc.geo_id, zc.c AS homicides, za.total_pop,
       CASE WHEN za.total_pop IS NULL OR isnan(za.total_pop) OR za.total_pop = 0 THEN NULL
            ELSE zc.c * 1000.0 / za.total_pop END AS per_1000
FROM zc LEFT JOIN za ON zc.geo_id = za.geo_id
"""


def run_zone_homicide_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_homicide_rate(
        current_from(spark, data_dir, category=HOMICIDE), _zones(spark, data_dir), read_zone_attributes(spark, data_dir)
    )


def zone_year_trend(current: DataFrame, zones: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents per zone and local year, with the previous year's count and the change.

    One row per (zone, local year) with at least one incident inside the
    zone; ``previous_year`` is the same zone's count for the year before (0
    when it had none), ``change`` the difference.  Both sides of the
    year-over-year join are the small per-(zone, year) aggregate.
    """
    counts = (
        located_since(current, zones, None, category, tz)
        .groupBy("geo_id", F.year("local_date").alias("year"))
        .agg(F.count("unique_key").alias("homicides"))
    )
    shifted = counts.select("geo_id", (F.col("year") + 1).alias("year"), F.col("homicides").alias("previous_year"))
    joined = counts.join(shifted, ["geo_id", "year"], "left")
    previous = F.coalesce("previous_year", F.lit(0)).cast("bigint")
    return joined.select("geo_id", "year", "homicides", previous.alias("previous_year"),
                         (F.col("homicides") - previous).alias("change"))


ZONE_YEAR_TREND_SQL = ZONE_MATCH_SQL + """
, zy AS (SELECT m.geo_id, CAST(year(h.lt) AS INTEGER) AS year, count(*) AS homicides
         FROM matched m JOIN hom h USING (unique_key) GROUP BY 1, 2)
SELECT a.geo_id, a.year, a.homicides, CAST(coalesce(b.homicides, 0) AS BIGINT) AS previous_year,
       a.homicides - coalesce(b.homicides, 0) AS change
FROM zy a LEFT JOIN zy b ON a.geo_id = b.geo_id AND b.year = a.year - 1
"""


def run_zone_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_year_trend(current_from(spark, data_dir, category=HOMICIDE), _zones(spark, data_dir))
