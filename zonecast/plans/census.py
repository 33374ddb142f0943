"""Census zone and attribute jobs: profiles, de-duplication and data checks.

Zones and their attribute rows grow with the number of zones, not with the
incident feed, but nothing here assumes they fit on one machine: every step
is a join or aggregation keyed by ``geo_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.sources.tables import MEASURES, read_zone_attributes, read_zones


def zone_profiles(zones: DataFrame, attributes: DataFrame) -> DataFrame:
    """Every zone row with its polygon and each attribute row of the same id.

    The key comes from the attribute side, so a zone without attributes (or
    with a NULL id) gives one row with NULL ``geo_id`` and NULL measures.
    Attribute rows are not de-duplicated; rows for ids without a zone drop out.
    """
    z = zones.select(F.col("geo_id").alias("_zone_id"), "blockgroup_geom")
    a = attributes.select("geo_id", *MEASURES)
    joined = z.join(a, z["_zone_id"] == a["geo_id"], "left")
    return joined.select("geo_id", "blockgroup_geom", *MEASURES)


ZONE_PROFILES_SQL = (
    "SELECT a.geo_id, z.blockgroup_geom, "
    + ", ".join(f"a.{m}" for m in MEASURES)
    + " FROM zones z LEFT JOIN zone_attributes a ON a.geo_id = z.geo_id"
)


def run_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_profiles(read_zones(spark, data_dir), read_zone_attributes(spark, data_dir))


def distinct_zone_attributes(attributes: DataFrame) -> DataFrame:
    """Attribute rows made distinct over all 42 columns (NULL = NULL, NaN = NaN)."""
    return attributes.select("geo_id", *MEASURES).distinct()


DISTINCT_ZONE_ATTRIBUTES_SQL = "SELECT DISTINCT geo_id, " + ", ".join(MEASURES) + " FROM zone_attributes"


def run_distinct_zone_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_zone_attributes(read_zone_attributes(spark, data_dir))


def zone_attribute_conflicts(attributes: DataFrame) -> DataFrame:
    """Zones with two or more *different* attribute rows (copies alone do not count)."""
    return (
        distinct_zone_attributes(attributes)
        .groupBy("geo_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("distinct_rows") >= 2)
    )


ZONE_ATTRIBUTE_CONFLICTS_SQL = (
    "SELECT geo_id, count(*) AS distinct_rows FROM (" + DISTINCT_ZONE_ATTRIBUTES_SQL + ") d "
    "GROUP BY geo_id HAVING count(*) >= 2"
)


def run_zone_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_attribute_conflicts(read_zone_attributes(spark, data_dir))


def zone_attribute_coverage(zones: DataFrame, attributes: DataFrame) -> DataFrame:
    """For every non-NULL zone id in either table: polygon present, attribute row count."""
    z = (
        zones.where(F.col("geo_id").isNotNull())
        .groupBy("geo_id")
        .agg(F.max(F.col("blockgroup_geom").isNotNull()).alias("has_polygon"))
    )
    a = attributes.where(F.col("geo_id").isNotNull()).groupBy("geo_id").agg(F.count(F.lit(1)).alias("attribute_rows"))
    return z.join(a, "geo_id", "full").select(
        "geo_id",
        F.coalesce("has_polygon", F.lit(False)).alias("has_polygon"),
        F.coalesce("attribute_rows", F.lit(0)).cast("bigint").alias("attribute_rows"),
    )


ZONE_ATTRIBUTE_COVERAGE_SQL = """
WITH z AS (SELECT geo_id, bool_or(blockgroup_geom IS NOT NULL) AS has_polygon FROM zones WHERE geo_id IS NOT NULL GROUP BY 1),
a AS (SELECT geo_id, count(*) AS attribute_rows FROM zone_attributes WHERE geo_id IS NOT NULL GROUP BY 1)
SELECT coalesce(z.geo_id, a.geo_id) AS geo_id, coalesce(z.has_polygon, false) AS has_polygon,
       CAST(coalesce(a.attribute_rows, 0) AS BIGINT) AS attribute_rows
FROM z FULL OUTER JOIN a ON z.geo_id = a.geo_id
"""


def run_zone_attribute_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_attribute_coverage(read_zones(spark, data_dir), read_zone_attributes(spark, data_dir))


def zone_polygon_check(zones: DataFrame) -> DataFrame:
    """One row per (zone row, problem) found before the spatial join.

    Problems: ``null_geo_id``, ``null_polygon``, ``no_rings`` (empty list),
    ``null_vertex`` (a NULL point or coordinate), ``short_ring`` (fewer than
    four vertices) and ``open_ring`` (first and last vertices differ).
    """
    g = F.col("blockgroup_geom")

    def bad_vertex(p):
        return p.isNull() | p["x"].isNull() | p["y"].isNull()

    checks = [
        ("null_geo_id", F.col("geo_id").isNull()),
        ("null_polygon", g.isNull()),
        ("no_rings", g.isNotNull() & (F.size(g) == 0)),
        ("null_vertex", F.coalesce(F.exists(g, lambda r: F.exists(r, bad_vertex)), F.lit(False))),
        ("short_ring", F.coalesce(F.exists(g, lambda r: r.isNotNull() & (F.size(r) < 4)), F.lit(False))),
        (
            "open_ring",
            F.coalesce(
                F.exists(
                    g,
                    lambda r: r.isNotNull()
                    & (F.size(r) > 0)
                    & ~F.try_element_at(r, F.lit(1)).eqNullSafe(F.try_element_at(r, F.lit(-1))),
                ),
                F.lit(False),
            ),
        ),
    ]
    problems = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return zones.select("geo_id", F.explode(F.filter(problems, lambda p: p.isNotNull())).alias("problem"))


ZONE_POLYGON_CHECK_SQL = """
SELECT geo_id, 'null_geo_id' AS problem FROM zones WHERE geo_id IS NULL
UNION ALL SELECT geo_id, 'null_polygon' FROM zones WHERE blockgroup_geom IS NULL
UNION ALL SELECT geo_id, 'no_rings' FROM zones WHERE blockgroup_geom IS NOT NULL AND len(blockgroup_geom) = 0
UNION ALL SELECT geo_id, 'null_vertex' FROM zones
  WHERE len(list_filter(flatten(blockgroup_geom), lambda p: p IS NULL OR p.x IS NULL OR p.y IS NULL)) > 0
UNION ALL SELECT geo_id, 'short_ring' FROM zones
  WHERE len(list_filter(blockgroup_geom, lambda r: r IS NOT NULL AND len(r) < 4)) > 0
UNION ALL SELECT geo_id, 'open_ring' FROM zones
  WHERE len(list_filter(blockgroup_geom, lambda r: r IS NOT NULL AND len(r) > 0
                        AND r[1] IS DISTINCT FROM r[len(r)])) > 0
"""


def run_zone_polygon_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_polygon_check(read_zones(spark, data_dir))
