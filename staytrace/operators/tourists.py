"""Tourists: subscribers who stayed long in a region and were far from home.

A tourist of a region on a day stays **more than 180 minutes** in total in the region
and is at some point **more than 10 km** from the centre of the home cell. The home
region is not excluded and the two tests may be met by different stays. City and
province tourists share one implementation; provinces are computed from stay points,
never from city tourists, because stays in several cities of a province add up.

Plan shape: stay points join the usable profile of the day's month on (mdn, month_id)
(a shuffle join of two large tables; AQE splits a skewed subscriber); the county lookup
is a broadcast hash join against the bounded code list; ``month_id`` is kept in the
grouping key so the aggregate reuses the join's hash partitioning instead of shuffling
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.functions import geo, grid
from staytrace.functions.times import month_of_day
from staytrace.sources.admin import with_region

MIN_STAY_MINUTES = 180
MIN_HOME_DISTANCE_M = 10_000
REGION_COLUMNS = {"city": "d_city_id", "province": "d_province_id"}


def stays_with_home(stays: DataFrame, profiles_usable: DataFrame, month_id: str | None = None) -> DataFrame:
    """Inner join of stay points to the usable profile of the day's month (or ``month_id``).

    Adds ``month_id``, ``resi_grid_id`` and ``resi_county_id``; stays without a usable
    profile drop out.
    """
    month = F.lit(month_id) if month_id else month_of_day(F.col("day_id"))
    s = stays.select("day_id", "mdn", "grid_id", "county_id", "duration", month.alias("month_id"))
    p = profiles_usable.select("mdn", "month_id", "resi_grid_id", "resi_county_id")
    return s.join(p, ["mdn", "month_id"], "inner")


def with_home_distance(joined: DataFrame, out: str = "home_distance") -> DataFrame:
    """Haversine metres between the stay cell's centre and the home cell's centre."""
    s_lon, s_lat = grid.cell_center(F.col("grid_id"))
    h_lon, h_lat = grid.cell_center(F.col("resi_grid_id"))
    return joined.withColumn(out, geo.haversine_m(s_lon, s_lat, h_lon, h_lat))


def region_visits(joined: DataFrame, admin: DataFrame, level: str) -> DataFrame:
    """Summed minutes and largest home distance per (day, mdn, region, home county)."""
    region = REGION_COLUMNS[level]
    with_reg = with_region(joined, admin, "county_id", level, region)
    return (with_home_distance(with_reg)
            .groupBy("day_id", "month_id", "mdn", region, "resi_county_id")
            .agg(F.sum("duration").cast("double").alias("d_stay_time"),
                 F.max("home_distance").alias("d_max_distance")))


def filter_tourists(visits: DataFrame, min_minutes: float = MIN_STAY_MINUTES,
                    min_metres: float = MIN_HOME_DISTANCE_M) -> DataFrame:
    """Keep visits above both thresholds; both tests are strict."""
    return visits.where((F.col("d_stay_time") > float(min_minutes)) & (F.col("d_max_distance") > float(min_metres)))


def tourists_from_joined(joined: DataFrame, admin: DataFrame, level: str,
                         min_minutes: float = MIN_STAY_MINUTES, min_metres: float = MIN_HOME_DISTANCE_M) -> DataFrame:
    region = REGION_COLUMNS[level]
    t = filter_tourists(region_visits(joined, admin, level), min_minutes, min_metres)
    return t.select("day_id", "mdn", F.col("resi_county_id").alias("source_county_id"), region,
                    "d_stay_time", "d_max_distance")


def tourists_by_snapshot(stays: DataFrame, profiles_usable: DataFrame, admin: DataFrame, level: str) -> DataFrame:
    """Tourists as each profile snapshot in ``profiles_usable`` tells them, whatever month the stays are of.

    The snapshot is named by ``month_id``; the other columns are those of the tourist tables.
    """
    region = REGION_COLUMNS[level]
    profiles = profiles_usable.select("mdn", "month_id", "resi_grid_id", "resi_county_id")
    joined = stays.select("day_id", "mdn", "grid_id", "county_id", "duration").join(profiles, "mdn")
    return filter_tourists(region_visits(joined, admin, level)).select(
        "month_id", "day_id", "mdn", F.col("resi_county_id").alias("source_county_id"), region, "d_stay_time", "d_max_distance")


def tourist_changes(tourists: DataFrame, level: str, published_month: str, restated_month: str) -> DataFrame:
    """How the tourists of each day and region differ between two snapshots (see ``tourists_by_snapshot``).

    A subscriber who is a tourist of the region by both is no change, even with another home.
    """
    region = F.col(REGION_COLUMNS[level]).alias("region_id")
    was, now = (F.max(F.col("month_id") == month) for month in (published_month, restated_month))
    each = tourists.groupBy("day_id", region, "mdn").agg(was.alias("was"), now.alias("now"))
    return each.groupBy("day_id", F.lit(level).alias("level"), "region_id").agg(
        F.count_if("was").alias("published"), F.count_if("now").alias("restated"),
        F.count_if(~F.col("was")).alias("gained"), F.count_if(~F.col("now")).alias("lost"))


def region_tourists(stays: DataFrame, profiles_usable: DataFrame, admin: DataFrame, level: str,
                    month_id: str | None = None, min_minutes: float = MIN_STAY_MINUTES,
                    min_metres: float = MIN_HOME_DISTANCE_M) -> DataFrame:
    """Tourists per day of a ``level`` ('city' or 'province')."""
    joined = stays_with_home(stays, profiles_usable, month_id)
    return tourists_from_joined(joined, admin, level, min_minutes, min_metres)


def city_tourists(stays: DataFrame, profiles_usable: DataFrame, admin: DataFrame, **kw) -> DataFrame:
    return region_tourists(stays, profiles_usable, admin, "city", **kw)


def province_tourists(stays: DataFrame, profiles_usable: DataFrame, admin: DataFrame, **kw) -> DataFrame:
    return region_tourists(stays, profiles_usable, admin, "province", **kw)


def _tourists_sql(region_col: str, admin_col: str) -> str:
    from staytrace.functions.geo import cell_center_sql, haversine_sql
    from staytrace.sources.admin import ADMIN_SQL_CTE
    from staytrace.sources.feeds import CLASSIFIED_LINES_SQL_CTE
    from staytrace.sources.profiles import USABLE_PROFILES_SQL_CTE
    from staytrace.operators.stays import STAY_POINTS_SQL_CTE
    h_lon, h_lat = cell_center_sql("p.resi_grid_id")
    dist = haversine_sql("s.longi", "s.lati", h_lon, h_lat)
    return f"""
WITH {CLASSIFIED_LINES_SQL_CTE}, {STAY_POINTS_SQL_CTE}, {ADMIN_SQL_CTE}, {USABLE_PROFILES_SQL_CTE},
stays_home AS (
    SELECT s.day_id, s.mdn, s.duration, p.resi_county_id, a.{admin_col} AS {region_col}, {dist} AS dist
    FROM stay_points s
    JOIN usable_profiles p ON p.mdn = s.mdn AND p.month_id = substr(s.day_id, 1, 6)
    LEFT JOIN admin a ON a.county_id = s.county_id
)
SELECT day_id, mdn, resi_county_id AS source_county_id, {region_col},
       CAST(sum(duration) AS DOUBLE) AS d_stay_time, max(dist) AS d_max_distance
FROM stays_home
GROUP BY day_id, mdn, {region_col}, resi_county_id
HAVING sum(duration) > 180 AND max(dist) > 10000
"""


# DuckDB SQL stating city and province tourists from the raw tables (oracle for tests).
CITY_TOURISTS_SQL = _tourists_sql("d_city_id", "city_id")
PROVINCE_TOURISTS_SQL = _tourists_sql("d_province_id", "prov_id")


def _tourist_schema(region: str) -> T.StructType:
    return T.StructType([
        T.StructField("mdn", T.StringType()),
        T.StructField("source_county_id", T.StringType()),
        T.StructField(region, T.StringType()),
        T.StructField("d_stay_time", T.DoubleType()),
        T.StructField("d_max_distance", T.DoubleType()),
        T.StructField("day_id", T.StringType()),
    ])


# Stored layout of the tourist tables (partition column last).
TOURIST_SCHEMAS = {level: _tourist_schema(col) for level, col in REGION_COLUMNS.items()}
