"""What goes with homicides: places, census measures, earlier incidents, and the history of the counts themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.temporal import DEFAULT_TZ, local_date, month_name, to_local_time
from zonecast.operators.reuse import persist_for_reuse
from zonecast.plans.census import distinct_zone_attributes
from zonecast.plans.common import HOMICIDE, current_from, of_category
from zonecast.plans.history import CURRENT_LOCAL_SQL
from zonecast.plans.zones import ZONE_MATCH_SQL, located_since
from zonecast.sources.tables import MEASURES, read_incidents, read_zone_attributes, read_zones

SINCE = "2010-01-01"
_DAY_MICROS = 86_400 * 1_000_000


def _homicides_since(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_from(spark, data_dir, category=HOMICIDE, since=SINCE)


# ---------------------------------------------------------------- zones

def zone_hour_rate(current: DataFrame, zones: DataFrame, attributes: DataFrame) -> DataFrame:
    """Homicides since 2010 per 1,000 residents, for each zone and local hour that has any.

    A zone with two different attribute rows gives two rows an hour; without
    a population above zero the rate is NULL.
    """
    counts = located_since(current, zones, SINCE).groupBy("geo_id", F.col("local_hour").alias("hour")).agg(F.count("unique_key").alias("crimes"))
    population = distinct_zone_attributes(attributes).select("geo_id", "total_pop")
    known = F.col("total_pop").isNotNull() & ~F.isnan("total_pop") & (F.col("total_pop") != 0)
    rate = F.when(known, F.col("crimes") * F.lit(1000.0) / F.col("total_pop"))
    return counts.join(population, "geo_id", "left").select("geo_id", "hour", "crimes", "total_pop", rate.alias("per_1000"))


ZONE_HOUR_RATE_SQL = ZONE_MATCH_SQL + """
, cells AS (
  SELECT m.geo_id, CAST(hour(h.lt) AS INTEGER) AS hour, count(*) AS crimes FROM matched m JOIN hom h USING (unique_key)
  WHERE h.lt >= TIMESTAMP '2010-01-01 00:00:00' GROUP BY 1, 2
), za AS (SELECT DISTINCT * FROM zone_attributes)
SELECT c.geo_id, c.hour, c.crimes, za.total_pop,
       CASE WHEN za.total_pop <> 0 AND NOT isnan(za.total_pop) THEN c.crimes * 1000.0 / za.total_pop END AS per_1000
FROM cells c LEFT JOIN za ON za.geo_id = c.geo_id
"""


def run_zone_hour_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hour_rate(_homicides_since(spark, data_dir), read_zones(spark, data_dir), read_zone_attributes(spark, data_dir))


def zone_totals(current: DataFrame, zones: DataFrame) -> DataFrame:
    """Every zone id with a polygon, and its homicides since 2010 (0 when none)."""
    ids = zones.where(F.col("geo_id").isNotNull() & F.col("blockgroup_geom").isNotNull()).select("geo_id").distinct()
    counts = located_since(current, zones, SINCE).groupBy("geo_id").agg(F.count("unique_key").alias("crimes"))
    return ids.join(counts, "geo_id", "left").select("geo_id", F.coalesce("crimes", F.lit(0)).alias("crimes"))


_ZONE_TOTALS_SQL = ZONE_MATCH_SQL + """
, totals AS (
  SELECT i.geo_id, count(m.lt) AS crimes
  FROM (SELECT DISTINCT geo_id FROM zones WHERE geo_id IS NOT NULL AND blockgroup_geom IS NOT NULL) i
  LEFT JOIN (SELECT m.geo_id, h.lt FROM matched m JOIN hom h USING (unique_key)
             WHERE h.lt >= TIMESTAMP '2010-01-01 00:00:00') m ON m.geo_id = i.geo_id
  GROUP BY 1
)"""


def neighbouring_zones(zones: DataFrame) -> DataFrame:
    """``geo_id`` and ``neighbour``: every zone with itself and with each zone that shares a polygon vertex with it."""
    named = zones.where(F.col("geo_id").isNotNull() & F.col("blockgroup_geom").isNotNull())
    corners = (
        named.select("geo_id", F.explode(F.flatten("blockgroup_geom")).alias("p"))
        .select("geo_id", "p.x", "p.y").where("x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y)").distinct()
    )
    touching = corners.join(corners.withColumnRenamed("geo_id", "neighbour"), ["x", "y"]).select("geo_id", "neighbour")
    return touching.union(named.select("geo_id", "geo_id")).distinct()


def zone_hot_spots(current: DataFrame, zones: DataFrame) -> DataFrame:
    """How far homicides in a zone and its neighbours exceed chance (the Getis-Ord statistic).

    Zones that share a polygon vertex are neighbours, so only zones that touch
    are ever paired.  The score is NULL when a neighbourhood is the whole city
    or when all zones have the same count.
    """
    totals = persist_for_reuse(zone_totals(current, zones))
    city = totals.agg(F.count("*").alias("n"), F.avg("crimes").alias("mean"), F.stddev_pop("crimes").alias("deviation"),
                      F.min("crimes").alias("least"), F.max("crimes").alias("most")).first()
    pairs = neighbouring_zones(zones)
    around = (
        pairs.join(totals.toDF("neighbour", "near"), "neighbour")
        .groupBy("geo_id").agg(F.count("*").alias("neighbourhood_zones"), F.sum("near").alias("near"))
    )
    score = F.lit(None).cast("double")
    if city["n"] > 1 and city["least"] < city["most"]:
        n, total = F.col("neighbourhood_zones"), F.lit(float(city["n"]))
        spread = F.lit(city["deviation"]) * F.sqrt((total * n - n * n) / (total - 1))
        score = F.when(n < total, (F.col("near") - n * F.lit(city["mean"])) / spread)
    return totals.join(around, "geo_id").select("geo_id", "crimes", "neighbourhood_zones", score.alias("z_score"))


ZONE_HOT_SPOTS_SQL = _ZONE_TOTALS_SQL + """
, corners AS (
  SELECT DISTINCT geo_id, p.x AS x, p.y AS y FROM (SELECT geo_id, unnest(flatten(blockgroup_geom)) AS p FROM zones WHERE geo_id IS NOT NULL)
  WHERE NOT isnan(p.x) AND NOT isnan(p.y)
), touching AS (
  SELECT a.geo_id, b.geo_id AS neighbour FROM corners a JOIN corners b ON a.x = b.x AND a.y = b.y UNION SELECT geo_id, geo_id FROM totals
), around AS (
  SELECT p.geo_id, count(*) AS n, sum(t.crimes) AS near FROM touching p JOIN totals t ON t.geo_id = p.neighbour GROUP BY 1
), city AS (SELECT count(*) AS total, avg(crimes) AS m, stddev_pop(crimes) AS s FROM totals)
SELECT t.geo_id, t.crimes, a.n AS neighbourhood_zones,
       CASE WHEN a.n < total AND s > 0 THEN (near - a.n * m) / (s * sqrt((total * a.n - a.n * a.n) / (total - 1))) END AS z_score
FROM totals t JOIN around a ON a.geo_id = t.geo_id, city
"""


def run_zone_hot_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_hot_spots(_homicides_since(spark, data_dir), read_zones(spark, data_dir))


def census_measure_correlations(current: DataFrame, zones: DataFrame, attributes: DataFrame) -> DataFrame:
    """Linear and rank correlation of each census measure with homicides since 2010, over the zones.

    Equal values share their mean rank.  Both are NULL with fewer than two
    observations or when one side never varies.  Ranking sorts one measure's
    zones at a time; incidents are counted before that.
    """
    seen = zone_totals(current, zones).join(distinct_zone_attributes(attributes), "geo_id")
    rows = seen.unpivot("crimes", list(MEASURES), "measure", "value").where("value IS NOT NULL AND NOT isnan(value)")

    def mean_rank(column: str):
        ties = Window.partitionBy("measure", column)
        return F.rank().over(Window.partitionBy("measure").orderBy(column)) + (F.count("*").over(ties) - 1) / 2

    ranked = rows.select("measure", "value", F.col("crimes").cast("double").alias("crimes"), mean_rank("value").alias("value_rank"), mean_rank("crimes").alias("crimes_rank"))
    varies = (F.min("value") < F.max("value")) & (F.min("crimes") < F.max("crimes"))
    found = ranked.groupBy("measure").agg(
        F.count("*").alias("observations"),
        F.when(varies, F.corr("value", "crimes")).alias("pearson"),
        F.when(varies, F.corr("value_rank", "crimes_rank")).alias("spearman"),
    )
    every = current.sparkSession.createDataFrame([(m,) for m in MEASURES], "measure string")
    return every.join(found, "measure", "left").select("measure", F.coalesce("observations", F.lit(0)).alias("observations"), "pearson", "spearman")


CENSUS_MEASURE_CORRELATIONS_SQL = _ZONE_TOTALS_SQL + """
, za AS (SELECT DISTINCT * FROM zone_attributes)
, wide AS (SELECT t.crimes, za.* EXCLUDE (geo_id) FROM totals t JOIN za ON za.geo_id = t.geo_id)
, long AS (SELECT * FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (crimes)) INTO NAME measure VALUE value) WHERE NOT isnan(value))
, placed AS (
  SELECT *, rank() OVER (PARTITION BY measure ORDER BY value) + (count(*) OVER (PARTITION BY measure, value) - 1) / 2 AS rv,
         rank() OVER (PARTITION BY measure ORDER BY crimes) + (count(*) OVER (PARTITION BY measure, crimes) - 1) / 2 AS rc
  FROM long
)
SELECT measure, count(*) AS observations,
       CASE WHEN min(value) < max(value) AND min(crimes) < max(crimes) THEN corr(value, crimes) END AS pearson,
       CASE WHEN min(value) < max(value) AND min(crimes) < max(crimes) THEN corr(rv, rc) END AS spearman
FROM placed GROUP BY 1
"""


def run_census_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return census_measure_correlations(_homicides_since(spark, data_dir), read_zones(spark, data_dir), read_zone_attributes(spark, data_dir))


# ---------------------------------------------------------------- earlier incidents

def homicide_precursors(current: DataFrame, feet: int = 1320, days: int = 30) -> DataFrame:
    """For each located homicide, the incidents of other cases within ``feet`` in the ``days`` before it.

    Incidents fall in cells of ``feet`` by ``feet`` by ``days``.  A homicide
    looks in the nine cells around it, in its own and the previous period, so
    a busy block is compared with itself for two periods, never for its whole
    history, and partial counts leave each task instead of pairs.
    """
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    located = current.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & ~((x == 0) & (y == 0))).select(
        "unique_key", "date", "case_number", x.alias("x"), y.alias("y"), "primary_type", F.unix_micros("date").alias("at"),
    )
    cells = [F.floor(F.col("x") / feet).alias("cx"), F.floor(F.col("y") / feet).alias("cy"), F.floor(F.col("at") / (days * _DAY_MICROS)).alias("period")]
    homicides = of_category(located)
    near = F.array(F.lit(-1), F.lit(0), F.lit(1))
    looking = (
        homicides.select("unique_key", "case_number", "x", "y", "at", *cells)
        .withColumn("cx", F.explode(F.transform(near, lambda d: F.col("cx") + d)))
        .withColumn("cy", F.explode(F.transform(near, lambda d: F.col("cy") + d)))
        .withColumn("period", F.explode(F.array(F.col("period") - 1, F.col("period"))))
    )
    earlier = located.select(F.col("case_number").alias("_case"), F.col("x").alias("_x"), F.col("y").alias("_y"), F.col("at").alias("_at"),
                             (F.col("primary_type").eqNullSafe(HOMICIDE)).alias("_homicide"), *cells)
    gap = F.col("at") - F.col("_at")
    dx, dy = F.col("x") - F.col("_x"), F.col("y") - F.col("_y")
    counts = (
        looking.join(earlier, ["cx", "cy", "period"])
        .where((gap > 0) & (gap <= days * _DAY_MICROS) & (dx * dx + dy * dy <= feet * feet) & ~F.col("case_number").eqNullSafe(F.col("_case")))
        .groupBy("unique_key").agg(F.count("*").alias("prior_incidents"), F.count_if("_homicide").alias("prior_homicides"))
    )
    return homicides.select("unique_key", "date").join(counts, "unique_key", "left").fillna(0, ["prior_incidents", "prior_homicides"])


HOMICIDE_PRECURSORS_SQL = CURRENT_LOCAL_SQL + """
, located AS (
  SELECT * FROM cur WHERE NOT isnan(x_coordinate) AND NOT isnan(y_coordinate) AND NOT (x_coordinate = 0 AND y_coordinate = 0)
)
SELECT h.unique_key, h.date, count(p.unique_key) AS prior_incidents, count(*) FILTER (WHERE p.primary_type = 'HOMICIDE') AS prior_homicides
FROM located h LEFT JOIN located p
  ON p.date < h.date AND epoch_us(h.date) - epoch_us(p.date) <= 30 * 86400000000 AND p.case_number IS DISTINCT FROM h.case_number
  AND (h.x_coordinate - p.x_coordinate) ** 2 + (h.y_coordinate - p.y_coordinate) ** 2 <= 1320 * 1320
WHERE h.primary_type = 'HOMICIDE' GROUP BY 1, 2
"""


def run_homicide_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    return homicide_precursors(current_from(spark, data_dir))


# ---------------------------------------------------------------- how the counts came about

def monthly_count_revisions(incidents: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each UTC day on which a month's homicide count changed, with the new count and the change.

    An incident's state at the end of a day is its latest version until then.
    Where the state moves, its old month loses one and its new month gains
    one.  Copies and several versions on one day shrink to one narrow row
    before the shuffle.
    """
    state = F.struct("updated_on", (F.col("primary_type").eqNullSafe(HOMICIDE)).alias("counts"),
                     month_name(local_date(to_local_time("date", tz))).alias("month"), "year")
    day = F.date_from_unix_date(F.floor(F.unix_micros("updated_on") / F.lit(_DAY_MICROS)).cast("int"))
    states = (
        incidents.where("unique_key IS NOT NULL AND updated_on IS NOT NULL")
        .groupBy("unique_key", day.alias("published_on")).agg(F.max(state).alias("new"))
        .withColumn("old", F.lag("new").over(Window.partitionBy("unique_key").orderBy("published_on")))
    )
    steps = F.array(F.struct(F.col("new").alias("state"), F.lit(1).alias("step")), F.struct(F.col("old").alias("state"), F.lit(-1).alias("step")))
    changes = (
        states.select("published_on", F.explode(steps).alias("s")).where("s.state.counts")
        .groupBy(F.col("s.state.month").alias("available_months"), F.col("s.state.year").alias("year"), "published_on")
        .agg(F.sum("s.step").alias("change")).where("change <> 0")
    )
    so_far = Window.partitionBy("available_months", "year").orderBy("published_on")
    return changes.select("available_months", "year", "published_on", F.sum("change").over(so_far).alias("crimes"), "change")


MONTHLY_COUNT_REVISIONS_SQL = """
WITH v AS (SELECT DISTINCT unique_key, updated_on, primary_type, year, strftime(timezone('America/Chicago', date), '%B') AS m
           FROM incidents WHERE unique_key IS NOT NULL AND updated_on IS NOT NULL),
n AS (SELECT *, lead(updated_on) OVER (PARTITION BY unique_key ORDER BY updated_on) AS replaced_on FROM v),
s AS (SELECT m, year, CAST(timezone('UTC', updated_on) AS DATE) AS d, 1 AS step FROM n WHERE primary_type = 'HOMICIDE'
      UNION ALL
      SELECT m, year, CAST(timezone('UTC', replaced_on) AS DATE), -1 FROM n WHERE primary_type = 'HOMICIDE' AND replaced_on IS NOT NULL),
c AS (SELECT m, year, d, CAST(sum(step) AS BIGINT) AS change FROM s GROUP BY ALL HAVING sum(step) <> 0)
SELECT m AS available_months, year, d AS published_on,
       CAST(sum(change) OVER (PARTITION BY m, year ORDER BY d) AS BIGINT) AS crimes, change FROM c
"""


def run_monthly_count_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_count_revisions(read_incidents(spark, data_dir))
