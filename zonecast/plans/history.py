"""Incident history reports that need no geometry.

Each report is a ``DataFrame -> DataFrame`` function over current incidents
plus a ``run_*`` wrapper that reads a folder of tables.  All of them are a
single aggregation after the one version shuffle, with map-side partial
aggregation, so the only data crossing the network besides that shuffle is
one partial row per group and task.

Reference SQL for DuckDB (tables registered as views under their names) sits
beside each report as a ``*_SQL`` constant; the tests compare the two.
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
from zonecast.operators.reuse import persist_for_reuse
from zonecast.plans.common import HOMICIDE, current_from, of_category

# DuckDB reference: current incidents with their local (US Central) time.
CURRENT_LOCAL_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY updated_on DESC NULLS LAST) AS rn
  FROM incidents WHERE unique_key IS NOT NULL
), cur AS (
  SELECT * EXCLUDE (rn), timezone('America/Chicago', date) AS lt FROM ranked WHERE rn = 1
), hom AS (
  SELECT * FROM cur WHERE primary_type = 'HOMICIDE'
)
"""


# ---------------------------------------------------------------- monthly history

def monthly_counts(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents of one category per local month name and *stored* year.

    The month comes from local time while the year is the stored column, so a
    late-December local event stored with the next year counts as December of
    that next year.  No date or location filter; months without incidents are
    absent.
    """
    df = with_local_fields(of_category(current, category), "date", tz)
    return (
        df.groupBy(month_name("local_date").alias("available_months"), F.col("year"))
        .agg(F.count("unique_key").alias("crimes"))
        .select("crimes", "available_months", "year")
    )


MONTHLY_COUNTS_SQL = CURRENT_LOCAL_SQL + """
SELECT count(unique_key) AS crimes, strftime(lt, '%B') AS available_months, year
FROM hom GROUP BY 2, 3
"""


def run_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(current_from(spark, data_dir, category=HOMICIDE))


def monthly_counts_local_year(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents per local month name and local year (ignores the stored year)."""
    df = with_local_fields(of_category(current, category), "date", tz)
    return (
        df.groupBy(month_name("local_date").alias("available_months"), F.year("local_date").alias("year"))
        .agg(F.count("unique_key").alias("crimes"))
        .select("crimes", "available_months", "year")
    )


MONTHLY_COUNTS_LOCAL_YEAR_SQL = CURRENT_LOCAL_SQL + """
SELECT count(unique_key) AS crimes, strftime(lt, '%B') AS available_months, CAST(year(lt) AS INTEGER) AS year
FROM hom GROUP BY 2, 3
"""


def run_monthly_counts_local_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts_local_year(current_from(spark, data_dir, category=HOMICIDE))


def monthly_counts_dense(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """A gap-free monthly series: every month from the first to the last, 0 when empty.

    The counts are aggregated first and kept (one row per month, so small),
    so the feed is read once; the calendar is generated from their min and
    max and joined back on the month.
    """
    df = with_local_fields(of_category(current, category), "date", tz)
    counts = df.groupBy(F.trunc("local_date", "month").alias("month_start")).agg(F.count("unique_key").alias("crimes"))
    counts = persist_for_reuse(counts)
    calendar = counts.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return calendar.join(counts, "month_start", "left").select(
        "month_start", F.coalesce("crimes", F.lit(0)).cast("bigint").alias("crimes")
    )


MONTHLY_COUNTS_DENSE_SQL = CURRENT_LOCAL_SQL + """
, c AS (SELECT CAST(date_trunc('month', lt) AS DATE) AS month_start, count(unique_key) AS crimes FROM hom GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) AS month_start FROM c)
SELECT cal.month_start, CAST(coalesce(c.crimes, 0) AS BIGINT) AS crimes FROM cal LEFT JOIN c USING (month_start)
"""


def run_monthly_counts_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts_dense(current_from(spark, data_dir, category=HOMICIDE))


def category_month_counts(current: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents of every stored category per local month name and stored year."""
    df = with_local_fields(current, "date", tz)
    return (
        df.groupBy("primary_type", month_name("local_date").alias("available_months"), "year")
        .agg(F.count("unique_key").alias("crimes"))
        .select("primary_type", "available_months", "year", "crimes")
    )


CATEGORY_MONTH_COUNTS_SQL = CURRENT_LOCAL_SQL + """
SELECT primary_type, strftime(lt, '%B') AS available_months, year, count(unique_key) AS crimes
FROM cur GROUP BY 1, 2, 3
"""


def run_category_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_month_counts(current_from(spark, data_dir))


# ---------------------------------------------------------------- calendar profiles

def weekday_hour_profile(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents per local weekday name and hour: the when-do-they-happen heat map."""
    df = with_local_fields(of_category(current, category), "date", tz)
    return (
        df.groupBy(weekday_name("local_date").alias("dow"), F.col("local_hour").alias("hour"))
        .agg(F.count("unique_key").alias("crimes"))
    )


WEEKDAY_HOUR_PROFILE_SQL = CURRENT_LOCAL_SQL + """
SELECT strftime(lt, '%A') AS dow, CAST(hour(lt) AS INTEGER) AS hour, count(unique_key) AS crimes
FROM hom GROUP BY 1, 2
"""


def run_weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekday_hour_profile(current_from(spark, data_dir, category=HOMICIDE))


def cases_vs_victims_by_year(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Victims and distinct cases per local year (several victims can share a case).

    The distinct count is computed as two aggregations: first one row per
    (year, case) with its victims, then per year.  Both are hash aggregates
    with map-side combining, so no year's cases ever sit in one buffer.
    """
    df = with_local_fields(of_category(current, category), "date", tz)
    per_case = df.groupBy(F.year("local_date").alias("year"), "case_number").agg(
        F.count("unique_key").alias("victims")
    )
    return per_case.groupBy("year").agg(
        F.sum("victims").cast("bigint").alias("victims"),
        F.count("case_number").alias("cases"),
    )


CASES_VS_VICTIMS_BY_YEAR_SQL = CURRENT_LOCAL_SQL + """
SELECT CAST(year(lt) AS INTEGER) AS year, count(unique_key) AS victims, count(DISTINCT case_number) AS cases
FROM hom GROUP BY 1
"""


def run_cases_vs_victims_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cases_vs_victims_by_year(current_from(spark, data_dir, category=HOMICIDE))


def approx_cases_by_year(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ,
                         rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cases per local year.

    ``rsd`` is the relative standard deviation of the sketch; 0.01 keeps the
    estimate well within 5% while the sketch stays a few kilobytes per year.
    """
    df = with_local_fields(of_category(current, category), "date", tz)
    return df.groupBy(F.year("local_date").alias("year")).agg(
        F.approx_count_distinct("case_number", rsd).alias("cases_approx")
    )


def run_approx_cases_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_cases_by_year(current_from(spark, data_dir, category=HOMICIDE))


def homicide_district_year_counts(current: DataFrame, category: str = HOMICIDE, tz: str = DEFAULT_TZ) -> DataFrame:
    """Per police district and local year: incidents, arrests and domestic cases."""
    df = with_local_fields(of_category(current, category), "date", tz)
    return df.groupBy("district", F.year("local_date").alias("year")).agg(
        F.count(F.lit(1)).alias("homicides"),
        F.count(F.when(F.col("arrest"), 1)).alias("arrests"),
        F.count(F.when(F.col("domestic"), 1)).alias("domestic"),
    )


HOMICIDE_DISTRICT_YEAR_COUNTS_SQL = CURRENT_LOCAL_SQL + """
SELECT district, CAST(year(lt) AS INTEGER) AS year, count(*) AS homicides,
       count(*) FILTER (WHERE arrest) AS arrests, count(*) FILTER (WHERE domestic) AS domestic
FROM hom GROUP BY 1, 2
"""


def run_homicide_district_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return homicide_district_year_counts(current_from(spark, data_dir, category=HOMICIDE))


def homicide_location_type_counts(current: DataFrame, category: str = HOMICIDE, since: str = "2015-01-01",
                                  tz: str = DEFAULT_TZ) -> DataFrame:
    """Incidents since a local date per kind of place, with arrests."""
    df = with_local_fields(of_category(current, category), "date", tz)
    df = df.where(since_local("date", "local_time", since, tz))
    return df.groupBy("location_description").agg(
        F.count(F.lit(1)).alias("homicides"),
        F.count(F.when(F.col("arrest"), 1)).alias("arrests"),
    )


HOMICIDE_LOCATION_TYPE_COUNTS_SQL = CURRENT_LOCAL_SQL + """
SELECT location_description, count(*) AS homicides, count(*) FILTER (WHERE arrest) AS arrests
FROM hom WHERE lt >= TIMESTAMP '2015-01-01 00:00:00' GROUP BY 1
"""


def run_homicide_location_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return homicide_location_type_counts(current_from(spark, data_dir, category=HOMICIDE, since="2015-01-01"))


def hot_block_counts(current: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` blocks with the most current incidents, ranked.

    The count is a hash aggregate with map-side combining, so the hot block
    (a tenth of all rows) is reduced to one partial row per task before any
    shuffle.  Ranking is a top-k over the per-block counts, not a sort of the
    whole table.
    """
    counts = current.where(F.col("block").isNotNull()).groupBy("block").agg(F.count(F.lit(1)).alias("incidents"))
    top_rows = counts.orderBy(F.desc("incidents"), F.asc("block")).limit(top)
    w = Window.orderBy(F.desc("incidents"), F.asc("block"))
    return top_rows.select(F.row_number().over(w).alias("rank"), "block", "incidents")


HOT_BLOCK_COUNTS_SQL = CURRENT_LOCAL_SQL + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, block ASC) AS INTEGER) AS rank, block, count(*) AS incidents
FROM cur WHERE block IS NOT NULL GROUP BY block ORDER BY incidents DESC, block ASC LIMIT 10
"""


def run_hot_block_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return hot_block_counts(current_from(spark, data_dir))


# ---------------------------------------------------------------- local time audit

def incident_local_time(current: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Local wall-clock time and its calendar fields for every current incident."""
    df = with_local_fields(current, "date", tz)
    return df.select(
        "unique_key",
        "local_time",
        "local_date",
        F.col("local_hour").alias("hour"),
        weekday_name("local_date").alias("weekday"),
        month_name("local_date").alias("month_name"),
        iso_date("local_date").alias("dates"),
        hour_text("local_hour").alias("hours"),
    )


INCIDENT_LOCAL_TIME_SQL = CURRENT_LOCAL_SQL + """
SELECT unique_key, lt AS local_time, CAST(lt AS DATE) AS local_date, CAST(hour(lt) AS INTEGER) AS hour,
       strftime(lt, '%A') AS weekday, strftime(lt, '%B') AS month_name, strftime(lt, '%Y-%m-%d') AS dates,
       CAST(hour(lt) AS VARCHAR) AS hours
FROM cur
"""


def run_incident_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_local_time(current_from(spark, data_dir))


def stored_local_year_mismatch(current: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Current incidents whose stored year differs from their local year."""
    df = with_local_fields(current, "date", tz).withColumn("local_year", F.year("local_date"))
    return df.where(F.col("year") != F.col("local_year")).select("unique_key", "date", "year", "local_year")


STORED_LOCAL_YEAR_MISMATCH_SQL = CURRENT_LOCAL_SQL + """
SELECT unique_key, date, year, CAST(year(lt) AS INTEGER) AS local_year FROM cur WHERE year <> year(lt)
"""


def run_stored_local_year_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_local_year_mismatch(current_from(spark, data_dir))
