"""Trips: unbroken runs of a subscriber's sightings in one city or province.

A run is a maximal sequence of consecutive sightings (ordered by time, then cell, then
county) whose county lies in the same region; sightings in unknown counties are left
out. A trip is a run that passes the tourist test: it lasts more than 180 minutes from
first to last sighting and some sighting in it is more than 10 km from the home cell.

Runs are found in two levels so that one very active subscriber never lands in a single
huge window partition:

1. sightings are cut into 15-minute buckets and runs are found inside each (subscriber,
   bucket) with ``lag`` and a running sum; each piece is reduced to a summary row
   (first and last time and point, track length inside it, farthest distance from home);
2. the first and last piece of each bucket are stitched per subscriber in time order:
   neighbouring pieces of the same region join into one run, adding the step between them
   to the track length. A piece between those two begins and ends within its bucket, which
   is too short for a trip; all that later runs need of it is where the subscriber came
   from and when they were last at home, and the bucket's last piece carries that along.

Runs are then ordered per subscriber once more (few rows) to add the previous region,
the departure from home, whether the subscriber has left (status 0) and the arrival
mode, read from the speed of the move into the run and caller-supplied speed bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions import geo, grid
from staytrace.functions.times import minute_bucket
from staytrace.sources.admin import county_regions

MIN_TRIP_MINUTES = 180
MIN_TRIP_METRES = 10_000
# Arrival-mode bands: (upper speed in km/h, mode); above the last band the mode is 'air'.
DEFAULT_SPEED_BANDS = ((7.0, "walk"), (130.0, "road"), (350.0, "rail"))
SOURCE_TYPE = "residence"
REGION_OF = {"city": "city_id", "province": "prov_id"}


# Width of the time buckets runs are first found in; narrower buckets bound the window
# partition of a very active handset more tightly, at the cost of more pieces to stitch.
BUCKET_MINUTES = 15


def _arrival_mode(speed_kmh: F.Column, bands) -> F.Column:
    expr = None
    for upper, mode in bands:
        cond = speed_kmh <= upper
        expr = F.when(cond, F.lit(mode)) if expr is None else expr.when(cond, F.lit(mode))
    return F.when(speed_kmh.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit("air")))


def located_sightings(sightings: DataFrame, profiles_usable: DataFrame, admin: DataFrame, level: str,
                      part_col: str, month_id: str | None = None) -> DataFrame:
    """Sightings with their region, cell centre, home region and distance from home.

    ``part_col`` is the column runs are confined to (the delivered ``day_id`` or the
    sighting's month). The profile is the usable one of ``month_id`` or of the day's month.
    """
    reg = REGION_OF[level]
    lookup = county_regions(admin).select(F.col("county_id").alias("_c"), F.col(reg).alias("region"))
    home_lookup = county_regions(admin).select(F.col("county_id").alias("_hc"), F.col(reg).alias("home_region"))
    s = sightings.where(F.col("grid_id").isNotNull() & F.col("seen_at").isNotNull())
    s = s.join(lookup, s["county_id"] == lookup["_c"], "inner").drop("_c")
    if month_id:
        month = F.lit(month_id)
    elif part_col == "day_id":
        month = F.substring("day_id", 1, 6)
    else:
        month = F.col(part_col)
    prof = profiles_usable.select("mdn", F.col("month_id").alias("_pm"), "resi_grid_id", "resi_county_id")
    s = s.withColumn("_pm", month).join(prof, ["mdn", "_pm"], "inner").drop("_pm")
    s = s.join(home_lookup, s["resi_county_id"] == home_lookup["_hc"], "left").drop("_hc")
    lon, lat = grid.cell_center(F.col("grid_id"))
    h_lon, h_lat = grid.cell_center(F.col("resi_grid_id"))
    return s.select(F.col(part_col).alias("part"), "mdn", "seen_at", "grid_id", "county_id", "region", "home_region",
                    lon.alias("lon"), lat.alias("lat"), geo.haversine_m(lon, lat, h_lon, h_lat).alias("home_m"))


def _home_leave() -> F.Column:
    return F.when(F.col("region") == F.col("home_region"), F.col("last.seen_at"))


def region_runs(located: DataFrame, bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Runs per (part, mdn) that can be trips, and those beside them.

    Each has its region, first and last sighting, farthest distance from home and track
    length, the region and last sighting of the run before it (``before``) and the latest
    time at home in runs that were left out just before it (``home_before``).
    """
    if 1440 % bucket_minutes or bucket_minutes > MIN_TRIP_MINUTES:
        raise ValueError(f"bucket_minutes must divide a day and be at most {MIN_TRIP_MINUTES}")
    order = ["seen_at", "grid_id", "county_id"]
    s = located.dropDuplicates(["part", "mdn", *order])
    s = s.withColumn("bucket", minute_bucket(F.col("seen_at"), bucket_minutes))
    w1 = Window.partitionBy("part", "mdn", "bucket").orderBy(*order)
    prev_region = F.lag("region").over(w1)
    s = s.withColumn("_new", F.when(prev_region.isNull() | (prev_region != F.col("region")), 1).otherwise(0))
    s = s.withColumn("_piece", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    step = geo.haversine_m(F.lag("lon").over(w1), F.lag("lat").over(w1), F.col("lon"), F.col("lat"))
    s = s.withColumn("_step", F.when(F.col("_new") == 0, step).otherwise(F.lit(0.0)))
    key = F.struct(*order)
    pieces = s.groupBy("part", "mdn", "bucket", "_piece").agg(
        F.first("region").alias("region"), F.first("home_region").alias("home_region"),
        F.min_by(F.struct("seen_at", "lon", "lat"), key).alias("first"),
        F.max_by(F.struct("seen_at", "lon", "lat"), key).alias("last"),
        F.sum("_step").alias("track"), F.max("home_m").alias("home_m"))
    in_bucket = Window.partitionBy("part", "mdn", "bucket").orderBy("_piece")
    here = F.struct("region", "last")
    ends = (pieces.withColumn("_before", F.lag(here).over(in_bucket))
            .withColumn("_home_before", F.max(_home_leave()).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("_is_last", F.lead("_piece").over(in_bucket).isNull())
            .where(F.col("_before").isNull() | F.col("_is_last")))
    w2 = Window.partitionBy("part", "mdn").orderBy("bucket", "_piece")
    ends = ends.withColumn("_before", F.coalesce("_before", F.lag(here).over(w2)))
    came_from = F.col("_before.region")
    ends = ends.withColumn("_new", F.when(came_from.isNull() | (came_from != F.col("region")), 1).otherwise(0))
    joint = geo.haversine_m(F.col("_before.last.lon"), F.col("_before.last.lat"), F.col("first.lon"), F.col("first.lat"))
    ends = (ends.withColumn("_joint", F.when(F.col("_new") == 0, joint).otherwise(F.lit(0.0)))
            .withColumn("_run", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0))))
    place = F.struct("bucket", "_piece")
    return ends.groupBy("part", "mdn", "_run").agg(
        F.first("region").alias("region"), F.first("home_region").alias("home_region"),
        F.min_by("first", place).alias("first"), F.max_by("last", place).alias("last"),
        (F.sum("track") + F.sum("_joint")).alias("track_m"), F.max("home_m").alias("max_home_m"),
        F.min_by("_before", place).alias("before"), F.max("_home_before").alias("home_before"))


def trips(runs: DataFrame, speed_bands=DEFAULT_SPEED_BANDS, min_minutes: float = MIN_TRIP_MINUTES,
          min_metres: float = MIN_TRIP_METRES) -> DataFrame:
    """Runs with their context (previous region, departure, status, arrival mode), then the tourist test.

    ``min_minutes`` must not be less than the buckets' width.
    """
    w = Window.partitionBy("part", "mdn").orderBy("_run")
    before = F.col("before.last")
    gap_h = F.timestamp_diff("SECOND", before["seen_at"], F.col("first.seen_at")) / 3600.0
    move_m = geo.haversine_m(before["lon"], before["lat"], F.col("first.lon"), F.col("first.lat"))
    speed = F.when(gap_h > 0, move_m / 1000.0 / gap_h)
    departure = F.greatest(F.max(_home_leave()).over(w.rowsBetween(Window.unboundedPreceding, -1)),
                           F.max("home_before").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    ctx = runs.select(
        "part", "mdn", "_run", "region", "home_region", "first", "last", "track_m", "max_home_m",
        F.col("before.region").alias("o_region"), departure.alias("departure_time"),
        F.when(F.lead("_run").over(w).isNull(), 1).otherwise(0).alias("status"),
        _arrival_mode(speed, speed_bands).alias("d_arrive_means"))
    minutes = F.timestamp_diff("SECOND", F.col("first.seen_at"), F.col("last.seen_at")) / 60.0
    return ctx.where((minutes > float(min_minutes)) & (F.col("max_home_m") > float(min_metres)))


def _trip_columns(t: DataFrame, part_name: str, region_name: str, full: bool) -> DataFrame:
    hours = F.timestamp_diff("SECOND", F.col("first.seen_at"), F.col("last.seen_at")) / 3600.0
    days = (F.datediff(F.to_date("last.seen_at"), F.to_date("first.seen_at")) + 1).cast("int")
    out = [F.col("part").alias(part_name), "mdn"]
    out.append(F.col("home_city").alias("source_city_id"))
    out.append(F.lit(SOURCE_TYPE).alias("source_city_type"))
    if full:
        out.append("departure_time")
    out += [F.col("region").alias(region_name), F.col("first.seen_at").alias("d_arrive_time"),
            F.col("last.seen_at").alias("d_leave_time"), F.col("status").cast("int").alias("status")]
    if full:
        out.append(F.col("o_region").alias("o_city_id"))
    out += [hours.alias("d_stay_time"), days.alias("d_stay_time_day")]
    if full:
        out.append(F.col("max_home_m").alias("d_max_distance"))
    out.append("d_arrive_means")
    if full:
        out.append(F.col("track_m").alias("d_track_distance"))
    return t.select(*out)


def city_trips(sightings: DataFrame, profiles_usable: DataFrame, admin: DataFrame, part_col: str = "day_id",
               month_id: str | None = None, speed_bands=DEFAULT_SPEED_BANDS) -> DataFrame:
    """City trips per ``part_col`` (``day_id`` for daily trips, the sighting month for monthly)."""
    loc = located_sightings(sightings, profiles_usable, admin, "city", part_col, month_id)
    t = trips(region_runs(loc), speed_bands).withColumn("home_city", F.col("home_region"))
    name = "day_id" if part_col == "day_id" else "month_id"
    return _trip_columns(t, name, "d_city_id", full=True)


def province_trips(sightings: DataFrame, profiles_usable: DataFrame, admin: DataFrame, part_col: str = "seen_month_id",
                   month_id: str | None = None, speed_bands=DEFAULT_SPEED_BANDS) -> DataFrame:
    """Province trips per month; the home is reported as the home county's city."""
    loc = located_sightings(sightings, profiles_usable, admin, "province", part_col, month_id)
    homes = county_regions(admin).select(F.col("county_id").alias("_hc2"), F.col("city_id").alias("home_city"))
    prof = profiles_usable.select("mdn", F.col("month_id").alias("part"), "resi_county_id")
    t = trips(region_runs(loc), speed_bands)
    t = t.join(prof, ["mdn", "part"], "left")
    t = t.join(homes, t["resi_county_id"] == homes["_hc2"], "left")
    return _trip_columns(t, "month_id", "d_province_id", full=False)
