"""Maps that do not stop at zone borders: nearest zones, overlaps, patrol posts and a density surface."""

from __future__ import annotations

from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.nearby import covered_by
from zonecast.operators.nearest_edge import nearest_zone
from zonecast.operators.overlaps import zone_overlaps
from zonecast.operators.reuse import persist_for_reuse
from zonecast.plans.common import HOMICIDE, current_from, of_category
from zonecast.plans.zones import unmatched_incidents
from zonecast.sources.tables import read_zones

SQUARE_MILE = 27_878_400


def located(current: DataFrame) -> DataFrame:
    """Incidents with projected coordinates; both zero means unknown."""
    x, y = F.col("x_coordinate"), F.col("y_coordinate")
    return current.where(x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y) & ~((x == 0) & (y == 0)))


# ---------------------------------------------------------------- zones

def nearest_zone_assignment(current: DataFrame, zones: DataFrame) -> DataFrame:
    """The nearest zone of every incident that has coordinates but lies in no zone, and the distance in metres.

    Incidents at the same place are measured once.  Both columns are NULL for
    a coordinate that is not a number, or when no zone has an edge.
    """
    outside = persist_for_reuse(unmatched_incidents(current, zones).where("reason = 'outside_all_zones'").select("unique_key", F.col("longitude").alias("lon"), F.col("latitude").alias("lat")))
    return outside.join(nearest_zone(outside, zones), ["lon", "lat"], "left").select("unique_key", "geo_id", "distance_m")


def run_nearest_zone_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_zone_assignment(current_from(spark, data_dir), read_zones(spark, data_dir))


def run_zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_overlaps(read_zones(spark, data_dir))


# ---------------------------------------------------------------- patrol posts

def patrol_posts(current: DataFrame, posts: int = 20, feet: float = 2640) -> DataFrame:
    """Posts at places of homicides, each covering the most homicides within ``feet`` that no earlier post covers.

    What every place covers is counted once.  Earlier posts take from that only
    near them, so each step counts again for the places around them alone.
    Posts are a small report; places and counts stay distributed.
    """
    spark = current.sparkSession
    places = located(of_category(current)).groupBy(F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y")).agg(F.count("*").alias("n"))
    places = persist_for_reuse(places)
    total = places.agg(F.sum("n")).first()[0] or 0
    counted = persist_for_reuse(places.join(covered_by(places, places, feet), ["x", "y"])).persist()
    chosen: list[tuple] = []
    while len(chosen) < posts and sum(post[3] for post in chosen) < total:
        def near_posts(reach: float) -> Column:
            squares = [(F.col("x") - x) * (F.col("x") - x) + (F.col("y") - y) * (F.col("y") - y) for _, x, y, _ in chosen]
            return reduce(Column.__or__, [square <= reach * reach for square in squares], F.lit(False))

        taken = covered_by(counted.where(near_posts(2 * feet + 1)), counted.where(near_posts(feet)), feet).withColumnRenamed("covers", "taken")
        left = counted.join(taken, ["x", "y"], "left").select("x", "y", (F.col("covers") - F.coalesce("taken", F.lit(0))).alias("covers"))
        best = left.orderBy(F.desc("covers"), "x", "y").first()
        chosen.append((len(chosen) + 1, best.x, best.y, best.covers))
    counted.unpersist()
    covered = accumulate(post[3] for post in chosen)
    return spark.createDataFrame([(*post, so_far / total) for post, so_far in zip(chosen, covered)], "post int, x_coordinate double, y_coordinate double, homicides bigint, covered_share double")


def run_patrol_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patrol_posts(current_from(spark, data_dir, category=HOMICIDE))


# ---------------------------------------------------------------- density

def density_surface(current: DataFrame, feet: float = 2640, widest: float = 10560, halvings: int = 5, most: int = 50) -> DataFrame:
    """Homicides smoothed over ``feet``, in squares that are cut in four while they hold more than ``most``.

    Each place starts with the few widest squares that its kernel reaches and
    goes down into the cut ones, so it meets small squares only where there
    are any.  The kernel is a product of two parabolas, whose integral over a
    square has a closed form; the masses add up to the number of homicides.
    """
    places = persist_for_reuse(located(of_category(current)).groupBy(F.col("x_coordinate").alias("x"), F.col("y_coordinate").alias("y")).agg(F.count("*").alias("n")))
    width = lambda level: F.lit(widest) / F.pow(F.lit(2.0), level)
    own = places.select("x", "y", "n", F.explode(F.sequence(F.lit(0), F.lit(halvings - 1))).alias("level"))
    cut = persist_for_reuse(
        own.groupBy("level", F.floor(F.col("x") / width(F.col("level"))).alias("i"), F.floor(F.col("y") / width(F.col("level"))).alias("j"))
        .agg(F.sum("n").alias("held")).where(F.col("held") > most).select("level", "i", "j", F.lit(True).alias("cut")))

    reached = lambda place: F.explode(F.sequence(F.floor((F.col(place) - feet) / widest), F.floor((F.col(place) + feet) / widest)))
    squares = places.withColumn("i", reached("x")).withColumn("j", reached("y")).withColumn("level", F.lit(0))
    for level in range(halvings):
        met = squares.join(cut.where(F.col("level") == level), ["level", "i", "j"], "left")
        quarters = F.array(*[F.struct((F.col("level") + 1).alias("level"), (2 * F.col("i") + a).alias("i"), (2 * F.col("j") + b).alias("j")) for a in (0, 1) for b in (0, 1)])
        same = F.array(F.struct("level", "i", "j"))
        side = widest / 2 ** (level + 1)
        near = lambda place, cell: (cell * side < F.col(place) + feet) & ((cell + 1) * side > F.col(place) - feet)
        inner = F.filter(quarters, lambda q: near("x", q["i"]) & near("y", q["j"]))
        squares = met.select("x", "y", "n", F.inline(F.when(F.col("cut"), inner).otherwise(same)))

    def share(place: str, cell: str) -> Column:
        def below(end: Column) -> Column:
            u = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (end - F.col(place)) / feet))
            return 0.5 + 0.75 * u - 0.25 * u * u * u

        return below((F.col(cell) + 1) * F.col("width")) - below(F.col(cell) * F.col("width"))

    mass = squares.withColumn("width", width(F.col("level"))).groupBy("width", "i", "j").agg(F.sum(F.col("n") * share("x", "i") * share("y", "j")).alias("mass"))
    return mass.where("mass > 0.000001").select(
        (F.col("i") * F.col("width")).alias("x_min"), (F.col("j") * F.col("width")).alias("y_min"), "width", "mass",
        (F.col("mass") * SQUARE_MILE / (F.col("width") * F.col("width"))).alias("per_square_mile"))


def run_density_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    return density_surface(current_from(spark, data_dir, category=HOMICIDE))
