"""A subscriber's sightings in time order: moves from one to the next, and outings from home.

Both need each sighting's neighbours over the whole span, yet one very active handset may send a
tenth of all lines. Sightings are therefore ordered within short time buckets first, and only
the ends of each bucket are ordered per subscriber. The number of those is limited by the
calendar and not by the lines sent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions import geo, grid
from staytrace.functions.times import minute_bucket
from staytrace.sources.admin import county_regions

MAX_KMH = 1000.0
MIN_MOVE_METRES = 10_000.0
MIN_OUTING_MINUTES = 180
MIN_OUTING_METRES = 10_000.0
BUCKET_MINUTES = 15


def implausible_moves(sightings: DataFrame, max_kmh: float = MAX_KMH, min_m: float = MIN_MOVE_METRES,
                      bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Successive sightings of a subscriber too far apart for the time between them.

    Each distinct (time, cell) counts once. Distances are between cell centres; two sightings at
    the same time have no speed and are implausible at any distance over ``min_m``.
    """
    here = F.struct("seen_at", "grid_id")
    in_bucket = Window.partitionBy("mdn", "bucket").orderBy("seen_at", "grid_id")
    overall = Window.partitionBy("mdn").orderBy("seen_at", "grid_id")

    def with_move(df: DataFrame) -> DataFrame:
        distance = geo.haversine_m(*grid.cell_center(F.col("before.grid_id")), *grid.cell_center(F.col("grid_id")))
        seconds = F.timestamp_diff("SECOND", F.col("before.seen_at"), F.col("seen_at"))
        return df.withColumn("distance_m", distance).withColumn("speed_kmh", F.when(seconds > 0, F.col("distance_m") * 3.6 / seconds))

    implausible = (F.col("distance_m") > min_m) & (F.col("speed_kmh").isNull() | (F.col("speed_kmh") > max_kmh))
    distinct = sightings.select("mdn", "seen_at", "grid_id", minute_bucket(F.col("seen_at"), bucket_minutes).alias("bucket")).distinct()
    moves = with_move(distinct.withColumn("before", F.lag(here).over(in_bucket)).withColumn("is_last", F.lead("seen_at").over(in_bucket).isNull()))
    # The last sighting of a bucket is kept for the first one of the next bucket to look back at.
    ends = moves.where(implausible | F.col("before").isNull() | F.col("is_last"))
    return (with_move(ends.withColumn("before", F.coalesce("before", F.lag(here).over(overall)))).where(implausible)
            .select("mdn", F.col("before.seen_at").alias("from_seen_at"), F.col("before.grid_id").alias("from_grid_id"),
                    "seen_at", "grid_id", "distance_m", "speed_kmh"))


def sightings_with_home(sightings: DataFrame, profiles_usable: DataFrame, admin: DataFrame) -> DataFrame:
    """Distinct sightings in known cities, with the home city of their month and the distance from home."""
    cities = county_regions(admin).select("county_id", "city_id")
    homes = (profiles_usable.select("mdn", F.col("month_id").alias("seen_month_id"), "resi_grid_id", F.col("resi_county_id").alias("home_county"))
             .join(cities.toDF("home_county", "home_city_id"), "home_county").where("home_city_id is not null"))
    distance = geo.haversine_m(*grid.cell_center(F.col("grid_id")), *grid.cell_center(F.col("resi_grid_id")))
    return (sightings.select("mdn", "seen_at", "grid_id", "county_id", "seen_month_id").distinct()
            .join(cities, "county_id").where("city_id is not null").join(homes, ["mdn", "seen_month_id"])
            .select("mdn", "seen_at", "grid_id", "county_id", "city_id", "home_city_id", distance.alias("home_m")))


def without_repeats(items: Column) -> Column:
    """An array without items that equal the one before them."""
    return F.filter(items, lambda item, i: (i == 0) | (item != F.get(items, i - 1)))


def outing_routes(located: DataFrame, min_minutes: int = MIN_OUTING_MINUTES, min_m: float = MIN_OUTING_METRES,
                  bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Outings: unbroken stretches outside the home city, with the cities visited in order.

    Takes the rows of ``sightings_with_home``. A stretch that begins and ends inside a bucket is
    too short to count, so each bucket passes on only its first and its last stretch, with the
    sightings just before and after.
    """
    if 1440 % bucket_minutes or bucket_minutes > min_minutes:
        raise ValueError(f"bucket_minutes must divide a day and be at most {min_minutes}")
    order = ["seen_at", "grid_id", "county_id"]
    in_bucket = Window.partitionBy("mdn", "bucket").orderBy(*order)
    away = F.col("city_id") != F.col("home_city_id")
    ordered = (located.withColumn("bucket", minute_bucket(F.col("seen_at"), bucket_minutes)).withColumn("away", away)
               .withColumn("turn", F.coalesce(F.lag("away").over(in_bucket) != F.col("away"), F.lit(False)).cast("int"))
               .withColumn("new_city", F.coalesce(F.lag("city_id").over(in_bucket) != F.col("city_id"), F.lit(True)))
               .withColumn("stretch", F.sum("turn").over(in_bucket)))
    visit = F.when(F.col("away") & (F.col("new_city") | (F.col("turn") == 1)), F.struct(*order, "city_id"))
    stretches = ordered.groupBy("mdn", "bucket", "stretch", "away").agg(
        F.min("seen_at").alias("from"), F.max("seen_at").alias("to"), F.max("home_m").alias("home_m"),
        F.min_by("home_city_id", F.struct(*order)).alias("home_city_id"),
        F.transform(F.array_sort(F.collect_list(visit)), lambda v: v["city_id"]).alias("cities"))
    by_stretch = Window.partitionBy("mdn", "bucket").orderBy("stretch")
    overall = Window.partitionBy("mdn").orderBy("bucket", "stretch")
    ends = (stretches.withColumn("before", F.lag("to").over(by_stretch)).withColumn("after", F.lead("from").over(by_stretch))
            .where("before is null or after is null")
            .withColumn("before", F.coalesce("before", F.lag("to").over(overall)))
            .withColumn("after", F.coalesce("after", F.lead("from").over(overall))))
    # All but the first stretch of a bucket begin with a change between home and away.
    turn = (F.col("stretch") > 0) | F.coalesce(F.lag("away").over(overall) != F.col("away"), F.lit(True))
    outings = ends.withColumn("turn", turn.cast("int")).withColumn("outing", F.sum("turn").over(overall))
    place = F.struct("bucket", "stretch")
    return (outings.where("away").groupBy("mdn", "outing").agg(
                F.min_by("home_city_id", place).alias("home_city_id"), F.min_by("before", place).alias("left_home_at"),
                F.min("from").alias("away_from"), F.max("to").alias("away_to"), F.max_by("after", place).alias("back_home_at"),
                F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("bucket", "stretch", "cities"))), lambda s: s["cities"])).alias("cities"),
                F.max("home_m").alias("d_max_distance"))
            .where((F.timestamp_diff("MINUTE", F.col("away_from"), F.col("away_to")) > min_minutes) & (F.col("d_max_distance") > min_m))
            .select("mdn", "home_city_id", "left_home_at", "away_from", "away_to", "back_home_at", without_repeats(F.col("cities")).alias("cities"), "d_max_distance"))
