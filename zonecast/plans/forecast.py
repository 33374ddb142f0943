"""Monthly history, its seasonal forecast and the monthly serving tables.

The history counts current homicides per local month name and stored year.
A 20-tree forest sees only month indicators, so its forecast is a seasonal
profile with no trend; it scores the twelve months of a chosen year.  The
history is small by construction (twelve rows per year), so the forest is
fitted on one partition in a fixed row order, which makes the seeded model
identical on every run.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.temporal import MONTH_NAMES, month_name
from zonecast.operators.features import Encoding, fit_encoding
from zonecast.operators.forest import (
    FORECAST_FOREST,
    FORECAST_MIN_SPLIT_ROWS,
    ForestParams,
    fit_forest,
    forest_summary,
    parent_rule_prediction,
    save_forest,
)
from zonecast.operators.reuse import persist_for_reuse
from zonecast.plans.common import HOMICIDE, current_from
from zonecast.plans.history import MONTHLY_COUNTS_SQL, monthly_counts
from zonecast.sources.sinks import publish_table, read_published, serving_root
from zonecast.sources.tables import FORECAST_SCHEMA, PUBLISHED_MONTHLY_SCHEMA, read_published_monthly

MONTH_COLUMNS = [f"available_months_{m}" for m in MONTH_NAMES]


def month_indicator_history(history: DataFrame) -> DataFrame:
    """The forecast model's training rows: the count and twelve month indicators."""
    return history.select(
        "crimes",
        *[F.when(F.col("available_months") == F.lit(m), 1).otherwise(0).cast("int").alias(c)
          for m, c in zip(MONTH_NAMES, MONTH_COLUMNS)],
    )


MONTH_INDICATOR_HISTORY_SQL = (
    MONTHLY_COUNTS_SQL.rstrip().replace("\nSELECT count(unique_key) AS crimes", "\n, mc AS (SELECT count(unique_key) AS crimes", 1)
    + ")\nSELECT crimes, "
    + ", ".join(f"CAST(available_months = '{m}' AS INTEGER) AS {c}" for m, c in zip(MONTH_NAMES, MONTH_COLUMNS))
    + " FROM mc"
)


def run_month_indicator_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_indicator_history(monthly_counts(current_from(spark, data_dir, category=HOMICIDE)))


def forecast_calendar(spark: SparkSession, year: int) -> DataFrame:
    """Twelve rows, January to December of ``year``: crimes 0, month name, year as text."""
    months = F.sequence(F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year), F.lit(12), F.lit(1)),
                        F.expr("INTERVAL 1 MONTH"))
    return spark.range(1).select(F.explode(months).alias("m")).select(
        F.lit(0).cast("bigint").alias("crimes"),
        month_name("m").alias("available_months"),
        F.date_format("m", "yyyy").alias("year"),
    )


@dataclass
class ForecastModel:
    encoding: Encoding
    model: object
    min_split_rows: int


def fit_forecast(history: DataFrame, params: ForestParams = FORECAST_FOREST,
                 min_split_rows: int = FORECAST_MIN_SPLIT_ROWS) -> ForecastModel:
    """Fit the month-only forest on every history row (no holdout)."""
    ordered = history.select("crimes", "available_months", "year").repartition(1).sortWithinPartitions(
        "year", "available_months", "crimes"
    )
    ordered = ordered.persist()
    encoding = fit_encoding(ordered, ["available_months"], [])
    n_features = len(encoding.feature_names)
    if params.feature_subset.isdigit() and int(params.feature_subset) > n_features:
        params = ForestParams(**{**params.__dict__, "feature_subset": str(max(n_features, 1))})
    train = encoding.model.transform(ordered).select("crimes", "features")
    model = fit_forest(train, params)
    ordered.unpersist()
    return ForecastModel(encoding, model, min_split_rows)


def score_calendar(fm: ForecastModel, calendar: DataFrame) -> DataFrame:
    """Predictions for the calendar rows; months unseen in history encode as all zeros."""
    encoded = fm.encoding.model.transform(calendar)
    pred = parent_rule_prediction(fm.model, "features", fm.min_split_rows)
    return encoded.select(pred.alias("crimes"), "available_months", "year")


def forecast(history: DataFrame, year: int | None = None) -> DataFrame:
    spark = history.sparkSession
    year = _dt.date.today().year if year is None else int(year)
    return score_calendar(fit_forecast(history), forecast_calendar(spark, year))


def forecast_backtest(history: DataFrame) -> DataFrame:
    """Score the month-only forecast against the last complete year of history.

    The holdout year is the latest stored year with all twelve months in the
    history; the forest is fitted on the years before it and predicts its
    twelve months.  One row per month: actual, predicted and absolute error.
    """
    spark = history.sparkSession
    complete = (
        history.groupBy("year").agg(F.countDistinct("available_months").alias("months"))
        .where(F.col("months") == 12).agg(F.max("year").alias("y")).first()
    )
    if complete is None or complete["y"] is None:
        return spark.createDataFrame([], "year string, available_months string, actual bigint, "
                                         "predicted double, abs_error double")
    holdout = int(complete["y"])
    predicted = forecast(history.where(F.col("year") < holdout), holdout)
    actual = history.where(F.col("year") == holdout).select("available_months", F.col("crimes").alias("actual"))
    joined = predicted.join(actual, "available_months")
    return joined.select(
        "year", "available_months", "actual", F.col("crimes").alias("predicted"),
        F.abs(F.col("crimes") - F.col("actual")).alias("abs_error"),
    )


def run_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_backtest(monthly_counts(current_from(spark, data_dir, category=HOMICIDE)))


def forecast_intervals(history: DataFrame, year: int | None = None, held_percent: int = 20, cover_percent: int = 90) -> DataFrame:
    """The monthly forecast with a range that held ``cover_percent`` of the homicide counts of the latest years.

    These years are kept from the forest; how far its predictions were from
    their counts says how wide the range is.  Needs two years of history.
    """
    spark = history.sparkSession
    year = _dt.date.today().year if year is None else int(year)
    history = persist_for_reuse(history)
    years = sorted(row.year for row in history.select("year").distinct().collect())  # one row per year
    if len(years) < 2:
        return spark.createDataFrame([], "available_months string, year string, crimes double, low double, high double")
    held_from = years[-len(years) * held_percent // 100]
    predicted = persist_for_reuse(score_calendar(fit_forecast(history.where(F.col("year") < held_from)), forecast_calendar(spark, year)))
    held = history.where(F.col("year") >= held_from).select("available_months", F.col("crimes").alias("actual")).join(predicted, "available_months")
    errors = held.agg(F.array_sort(F.collect_list(F.abs(F.col("actual") - F.col("crimes")))).alias("errors")).first().errors  # twelve a year
    width = errors[min(-(-(len(errors) + 1) * cover_percent // 100), len(errors)) - 1]
    return predicted.select("available_months", "year", "crimes", F.greatest(F.col("crimes") - width, F.lit(0.0)).alias("low"), (F.col("crimes") + width).alias("high"))


def run_forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast_intervals(monthly_counts(current_from(spark, data_dir, category=HOMICIDE)))


def run_forest_model_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the tuned monthly forest, save it for scoring, and describe its trees."""
    fm = fit_forecast(monthly_counts(current_from(spark, data_dir, category=HOMICIDE)))
    path = save_forest(fm.encoding.model, fm.model, f"{serving_root(spark, 'forecast_forest', data_dir)}")
    return forest_summary(spark, fm.model).withColumn("model_path", F.lit(path))


def history_for_publication(history: DataFrame) -> DataFrame:
    """History rows in the serving layout: crimes, available_months, years (text)."""
    return history.select("crimes", "available_months", F.col("year").cast("string").alias("years"))


def forecast_and_publish(current: DataFrame, monthly_dir: str, forecast_dir: str,
                         year: int | None = None) -> DataFrame:
    """Publish the history, then the forecast; each replacement is all-or-nothing.

    The history is published first; the forecast is computed from the
    published history version and published second.  Any failure raises, so
    a table not yet replaced keeps its previous version.
    """
    spark = current.sparkSession
    history = monthly_counts(current)
    publish_table(history_for_publication(history), monthly_dir)
    published = read_published(spark, monthly_dir, PUBLISHED_MONTHLY_SCHEMA).select(
        "crimes", "available_months", F.col("years").cast("bigint").alias("year")
    )
    result = forecast(published, year)
    publish_table(result, forecast_dir)
    return read_published(spark, forecast_dir, FORECAST_SCHEMA)


def run_forecast_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    root = serving_root(spark, "forecast", data_dir)
    return forecast_and_publish(current_from(spark, data_dir, category=HOMICIDE), f"{root}/monthly", f"{root}/forecast")


def monthly_refresh_diff(current: DataFrame, published: DataFrame) -> DataFrame:
    """Month-year rows a refresh would add, remove or change in the published table."""
    new = history_for_publication(monthly_counts(current)).select(
        "available_months", "years", F.col("crimes").alias("new_crimes")
    )
    old = published.select("available_months", "years", F.col("crimes").alias("old_crimes"))
    both = old.join(new, ["available_months", "years"], "full")
    change = (
        F.when(F.col("old_crimes").isNull(), F.lit("added"))
        .when(F.col("new_crimes").isNull(), F.lit("removed"))
        .when(F.col("old_crimes") != F.col("new_crimes"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return both.select("available_months", "years", "old_crimes", "new_crimes", change.alias("change"))


MONTHLY_REFRESH_DIFF_SQL = (
    MONTHLY_COUNTS_SQL.rstrip().replace("\nSELECT count(unique_key) AS crimes", "\n, mc AS (SELECT count(unique_key) AS crimes", 1)
    + """)
, nw AS (SELECT available_months, CAST(year AS VARCHAR) AS years, crimes AS new_crimes FROM mc)
SELECT coalesce(o.available_months, n.available_months) AS available_months, coalesce(o.years, n.years) AS years,
       o.crimes AS old_crimes, n.new_crimes,
       CASE WHEN o.crimes IS NULL THEN 'added' WHEN n.new_crimes IS NULL THEN 'removed'
            WHEN o.crimes <> n.new_crimes THEN 'changed' ELSE 'same' END AS change
FROM published_monthly o FULL OUTER JOIN nw n ON o.available_months = n.available_months AND o.years = n.years
"""
)


def run_monthly_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_refresh_diff(current_from(spark, data_dir, category=HOMICIDE), read_published_monthly(spark, data_dir))


def earliest_published_year(published: DataFrame) -> DataFrame:
    """The smallest non-NULL ``years`` in text order (digits sort before letters)."""
    return published.agg(F.min("years").alias("years")).where(F.col("years").isNotNull())


EARLIEST_PUBLISHED_YEAR_SQL = (
    "SELECT * FROM (SELECT min(years) AS years FROM published_monthly) WHERE years IS NOT NULL"
)


def run_earliest_published_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return earliest_published_year(read_published_monthly(spark, data_dir))
