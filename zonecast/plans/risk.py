"""Which census zones to watch next month, and how well that would have worked over the last year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonecast.functions.temporal import local_date, to_local_time
from zonecast.operators.reuse import persist_for_reuse
from zonecast.operators.spatial import spatial_join
from zonecast.plans.common import current_from, of_category
from zonecast.sources.sinks import publish_table, read_published, serving_root
from zonecast.sources.tables import read_incidents, read_zones


def zone_risk_forecast(current: DataFrame, incidents: DataFrame, zones: DataFrame, months: int = 12) -> DataFrame:
    """Expected homicides of every zone in each of the last ``months`` months and the coming one, ranked within the month.

    A zone's expected count lies between its own mean so far and the city's:
    the more zones have differed beyond chance, and the longer the history,
    the closer it is to its own.  A month's forecast uses only earlier months.
    """
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    last = incidents.agg(number(local_date(to_local_time(F.max("date")))).alias("last")).first().last
    named = zones.where("geo_id IS NOT NULL AND blockgroup_geom IS NOT NULL").select("geo_id").distinct()
    if last is None:
        last, named = 0, named.where("false")
    located = spatial_join(of_category(current).select("unique_key", "longitude", "latitude", "date"), zones)
    counts = persist_for_reuse(located.groupBy("geo_id", number(local_date(to_local_time("date"))).alias("month")).agg(F.count("*").alias("n")))

    targets = F.explode(F.array(*[F.lit(last - months + 1 + i) for i in range(months + 1)]))
    cells = named.withColumn("target", targets)
    earlier = F.when(F.col("month") < F.col("target"), F.col("n"))
    seen = counts.withColumn("target", targets).groupBy("geo_id", "target").agg(
        F.coalesce(F.sum(earlier), F.lit(0)).alias("before"), F.sum(F.when(F.col("month") == F.col("target"), F.col("n"))).alias("crimes"))
    begun = counts.withColumn("target", targets).where("month < target").groupBy("target").agg((F.first("target") - F.min("month")).alias("history"))
    table = cells.join(seen, ["geo_id", "target"], "left").join(F.broadcast(begun), "target", "left").fillna(0, ["before"])
    own = table.withColumn("own", F.col("before") / F.greatest(F.coalesce("history", F.lit(1)), F.lit(1)))

    city = own.groupBy("target").agg(F.avg("own").alias("mean"), F.var_pop("own").alias("spread"))
    # Counts alone would spread the means of alike zones by mean / history.
    beyond = F.greatest(F.col("spread") - F.col("mean") / F.col("history"), F.lit(0.0))
    weight = F.when(F.col("spread") > 0, beyond / F.col("spread")).otherwise(0.0)
    expected = F.coalesce(F.col("mean") + weight * (F.col("own") - F.col("mean")), F.lit(0.0))
    forecast = own.join(F.broadcast(city), "target").withColumn("expected", expected)
    rank = F.row_number().over(Window.partitionBy("target").orderBy(F.desc("expected"), "geo_id"))
    month_start = F.make_date(F.floor(F.col("target") / 12).cast("int"), (F.col("target") % 12 + 1).cast("int"), F.lit(1))
    crimes = F.when(F.col("target") <= last, F.coalesce("crimes", F.lit(0)))
    return forecast.select("geo_id", month_start.alias("month_start"), crimes.cast("bigint").alias("crimes"), "expected", rank.alias("risk_rank"))


def publish_zone_risk(forecast: DataFrame, table_dir: str) -> DataFrame:
    """Publishes the coming month's rows, all or nothing, and returns the published table."""
    publish_table(forecast.where("crimes IS NULL"), table_dir)
    return read_published(forecast.sparkSession, table_dir, forecast.schema)


def run_zone_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes the coming month and returns it with the months before."""
    forecast = persist_for_reuse(zone_risk_forecast(current_from(spark, data_dir), read_incidents(spark, data_dir), read_zones(spark, data_dir)))
    publish_zone_risk(forecast, f"{serving_root(spark, 'zone_risk', data_dir)}/coming_month")
    return forecast
