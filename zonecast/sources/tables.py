"""Declared schemas and readers for the incident, zone and census tables.

Every reader applies an explicit schema (never an inferred one), so an empty
or partially written folder still yields the full column list, and Parquet
column pruning and filter pushdown apply to what callers select.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 41 census measures per zone, in their published order.
MEASURES = [
    "total_pop", "male_pop", "female_pop", "median_age", "white_pop", "black_pop", "asian_pop",
    "hispanic_pop", "amerindian_pop", "commuters_by_public_transportation", "households",
    "income_per_capita", "housing_units", "median_rent", "million_dollar_housing_units",
    "mortgaged_housing_units", "income_less_10000", "income_10000_14999", "income_15000_19999",
    "income_20000_24999", "income_25000_29999", "income_30000_34999", "income_35000_39999",
    "income_40000_44999", "income_45000_49999", "income_50000_59999", "income_60000_74999",
    "income_75000_99999", "income_100000_124999", "income_125000_149999", "income_150000_199999",
    "income_200000_or_more", "civilian_labor_force", "employed_pop", "unemployed_pop",
    "associates_degree", "bachelors_degree", "high_school_diploma", "masters_degree",
    "less_one_year_college", "one_year_more_college",
]

INCIDENT_SCHEMA = T.StructType([
    T.StructField("unique_key", T.LongType()),
    T.StructField("case_number", T.StringType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("block", T.StringType()),
    T.StructField("iucr", T.StringType()),
    T.StructField("primary_type", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("location_description", T.StringType()),
    T.StructField("arrest", T.BooleanType()),
    T.StructField("domestic", T.BooleanType()),
    T.StructField("beat", T.LongType()),
    T.StructField("district", T.LongType()),
    T.StructField("ward", T.LongType()),
    T.StructField("community_area", T.LongType()),
    T.StructField("fbi_code", T.StringType()),
    T.StructField("x_coordinate", T.DoubleType()),
    T.StructField("y_coordinate", T.DoubleType()),
    T.StructField("year", T.LongType()),
    T.StructField("updated_on", T.TimestampType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("location", T.StringType()),
])
INCIDENT_COLUMNS = [f.name for f in INCIDENT_SCHEMA.fields]

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
POLYGON_TYPE = T.ArrayType(T.ArrayType(POINT_TYPE))

ZONE_SCHEMA = T.StructType([
    T.StructField("geo_id", T.StringType()),
    T.StructField("blockgroup_geom", POLYGON_TYPE),
])

ATTRIBUTE_SCHEMA = T.StructType(
    [T.StructField("geo_id", T.StringType())] + [T.StructField(m, T.DoubleType()) for m in MEASURES]
)

PUBLISHED_MONTHLY_SCHEMA = T.StructType([
    T.StructField("crimes", T.LongType()),
    T.StructField("available_months", T.StringType()),
    T.StructField("years", T.StringType()),
])

FORECAST_SCHEMA = T.StructType([
    T.StructField("crimes", T.DoubleType()),
    T.StructField("available_months", T.StringType()),
    T.StructField("year", T.StringType()),
])

def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(schema).format(fmt).load(path)


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident feed: every delivered version of every incident."""
    return read_table(spark, table_path(data_dir, "incidents"), INCIDENT_SCHEMA)


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census zone ids and their polygons (a list of closed rings)."""
    return read_table(spark, table_path(data_dir, "zones"), ZONE_SCHEMA)


def read_zones_wkt(spark: SparkSession, path: str, fmt: str = "parquet", id_col: str = "geo_id",
                   wkt_col: str = "geometry") -> DataFrame:
    """Zones whose polygons are stored as WKT text, converted to the ring layout."""
    from zonecast.functions.geometry import rings_from_wkt

    raw = spark.read.format(fmt).load(path)
    return raw.select(
        F.col(id_col).cast("string").alias("geo_id"),
        rings_from_wkt(wkt_col).cast(POLYGON_TYPE).alias("blockgroup_geom"),
    )


def read_zone_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Census measures per zone, as delivered (copies and conflicts included)."""
    return read_table(spark, table_path(data_dir, "zone_attributes"), ATTRIBUTE_SCHEMA)


def read_published_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly serving table as a previous run left it."""
    return read_table(spark, table_path(data_dir, "published_monthly"), PUBLISHED_MONTHLY_SCHEMA)
