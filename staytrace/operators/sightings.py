"""Jobs over individual sightings (one row per time item of a usable line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions import geo, grid
from staytrace.sources.admin import with_region

NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
MISMATCH_METRES = 2000


def hourly_city_presence(sightings: DataFrame, admin: DataFrame) -> DataFrame:
    """Distinct subscribers and sightings per (sighting date, hour, city)."""
    j = with_region(sightings.select("mdn", "county_id", "seen_at", "seen_day_id"), admin, "county_id", "city", "city_id")
    return (j.select("seen_day_id", F.hour("seen_at").cast("int").alias("hour"), "city_id", "mdn")
            .groupBy("seen_day_id", "hour", "city_id")
            .agg(F.countDistinct("mdn").cast("long").alias("subscribers"), F.count(F.lit(1)).alias("sightings")))


def infer_home_cells(sightings: DataFrame) -> DataFrame:
    """Per (subscriber, month): the cell with most night sightings (ties: smallest id).

    Counted per (mdn, month, cell) with partial aggregation, then the winner is picked by
    the maximum of a (count, -cell) struct in a second aggregate: no window, no sort.
    """
    night = sightings.where(F.col("grid_id").isNotNull() & F.hour("seen_at").isin(*NIGHT_HOURS))
    per_cell = (night.groupBy("mdn", F.col("seen_month_id").alias("month_id"), "grid_id")
                .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("seen_date").alias("nights")))
    best = per_cell.groupBy("mdn", "month_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("grid_id")).alias("neg"), F.col("nights"))).alias("b"))
    return best.select("mdn", "month_id", (-F.col("b.neg")).alias("home_grid_id"),
                       F.col("b.n").alias("night_sightings"), F.col("b.nights").cast("long").alias("nights"))


def home_mismatch(homes: DataFrame, profiles_usable: DataFrame, metres: float = MISMATCH_METRES) -> DataFrame:
    """Inferred home versus declared home: distance between cell centres and a far flag."""
    p = profiles_usable.where(F.col("resi_grid_id").isNotNull()).select("mdn", "month_id", "resi_grid_id")
    j = homes.join(p, ["mdn", "month_id"], "inner")
    h_lon, h_lat = grid.cell_center(F.col("home_grid_id"))
    r_lon, r_lat = grid.cell_center(F.col("resi_grid_id"))
    d = geo.haversine_m(h_lon, h_lat, r_lon, r_lat)
    return j.select("mdn", "month_id", "home_grid_id", "resi_grid_id", d.alias("distance_m"),
                    (d > metres).alias("mismatch"))


def heavy_cells(sightings: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` busiest cells by sightings.

    Counts are exact (each estimate equals the true count): the per-cell aggregate is
    bounded by the number of occupied cells and spills like any aggregate, and the top-k
    keeps only ``k`` rows per task before the final merge.
    """
    counts = (sightings.where(F.col("grid_id").isNotNull())
              .groupBy("grid_id").agg(F.count(F.lit(1)).cast("double").alias("sightings_estimate")))
    return counts.orderBy(F.col("sightings_estimate").desc(), F.col("grid_id").asc()).limit(k)


def unusual_crowds(sightings: DataFrame, min_visitors: int = 4, factor: float = 3.0) -> DataFrame:
    """Cells and hours with over ``factor`` times the visitors usual there at that time of day.

    ``usual`` is the mean over all other dates of the input; a date without sightings counts as 0.
    """
    seen = F.col("seen_at")
    hour_start = seen - F.make_dt_interval(mins=F.minute(seen), secs=F.second(seen))
    visitors = (sightings.select("mdn", "grid_id", hour_start.alias("hour_start")).distinct()
                .groupBy("grid_id", "hour_start").agg(F.count(F.lit(1)).alias("visitors")))
    same_hour = Window.partitionBy("grid_id", F.hour("hour_start"))  # one row a date at most
    other_dates = sightings.agg(F.countDistinct("seen_date") - 1).scalar()
    usual = F.try_divide((F.sum("visitors").over(same_hour) - F.col("visitors")).cast("double"), other_dates)
    return (visitors.withColumn("usual", usual)
            .where((F.col("visitors") >= min_visitors) & (F.col("visitors") > factor * F.col("usual"))))


def reidentification_risk(sightings: DataFrame, levels: tuple[int, ...] = (4, 5, 6, 8, 9), most_places: int = 4) -> DataFrame:
    """How many subscribers their most-visited cells tell apart, by grid level and number of cells.

    A subscriber's cells are those with sightings on the most dates (ties: the smaller id).
    ``alone`` are subscribers whose set of cells nobody else has, ``under_10`` those who share it
    with fewer than nine others.
    """
    cells = F.array(*[F.struct(F.lit(z).alias("level"), grid.rollup_cell(F.col("grid_id"), z).alias("cell")) for z in levels])
    days = (sightings.select("mdn", "grid_id", "seen_date").distinct().select("mdn", "seen_date", F.inline(cells)).distinct()
            .groupBy("level", "mdn", "cell").agg(F.count(F.lit(1)).alias("days")))
    nth = F.row_number().over(Window.partitionBy("level", "mdn").orderBy(F.desc("days"), "cell"))
    ranked = (days.withColumn("nth", nth).where(F.col("nth") <= most_places).groupBy("level", "mdn")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("nth", "cell"))), lambda c: c["cell"]).alias("cells")))
    sets = F.array(*[F.struct(F.lit(n).alias("places"), F.array_sort(F.slice("cells", 1, n)).alias("cells")) for n in range(1, most_places + 1)])
    shared = ranked.select("level", F.inline(sets)).groupBy("level", "places", "cells").agg(F.count(F.lit(1)).alias("n"))
    among = lambda few: F.coalesce(F.sum(F.when(few, F.col("n"))), F.lit(0)).cast("long")
    return shared.groupBy("level", "places").agg(F.sum("n").alias("subscribers"), among(F.col("n") == 1).alias("alone"), among(F.col("n") < 10).alias("under_10"))


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.functions.geo import cell_center_sql, haversine_sql
    from staytrace.oracle_sql import base_ctes, with_ctes
    out = {}
    out["hourly_city_presence"] = with_ctes(*base_ctes(sightings=True, admin=True), body="""
SELECT strftime(s.seen_at, '%Y%m%d') AS seen_day_id, CAST(hour(s.seen_at) AS INTEGER) AS hour, a.city_id,
       count(DISTINCT s.mdn) AS subscribers, count(*) AS sightings
FROM feed_sightings s LEFT JOIN admin a ON a.county_id = s.county_id GROUP BY ALL""")
    homes = """
, night AS (SELECT mdn, strftime(seen_at, '%Y%m') AS month_id, grid_id, count(*) AS n,
                   count(DISTINCT CAST(seen_at AS DATE)) AS nights
            FROM feed_sightings WHERE grid_id IS NOT NULL AND hour(seen_at) IN (22, 23, 0, 1, 2, 3, 4, 5) GROUP BY ALL),
homes AS (SELECT mdn, month_id, grid_id AS home_grid_id, n AS night_sightings, nights FROM (
  SELECT *, row_number() OVER (PARTITION BY mdn, month_id ORDER BY n DESC, grid_id) AS rn FROM night) WHERE rn = 1)"""
    out["infer_home_cells"] = with_ctes(*base_ctes(sightings=True), body=homes + "\nSELECT * FROM homes")
    h_lon, h_lat = cell_center_sql("h.home_grid_id")
    r_lon, r_lat = cell_center_sql("p.resi_grid_id")
    d = haversine_sql(h_lon, h_lat, r_lon, r_lat)
    out["home_mismatch"] = with_ctes(*base_ctes(sightings=True, profiles=True), body=homes + f"""
SELECT h.mdn, h.month_id, h.home_grid_id, p.resi_grid_id, {d} AS distance_m, {d} > 2000 AS mismatch
FROM homes h JOIN usable_profiles p ON p.mdn = h.mdn AND p.month_id = h.month_id WHERE p.resi_grid_id IS NOT NULL""")
    return out


ORACLE_SQL = _sql()
