"""Stay points: one row per subscriber, day, cell and county.

A stay spans the first to the last sighting of a subscriber in a cell over the whole
delivered day, so leaving and returning counts the absence and one sighting is a stay
of 0 minutes. Each line is first reduced to its own earliest and latest time (no
explode), then one ``groupBy`` with ``min``/``max`` combines map-side before the
shuffle; a subscriber who sends a tenth of all lines therefore costs one partial
aggregate per task, not one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staytrace.functions import grid
from staytrace.functions.times import sighting_times, whole_minutes_between

STAY_KEY = ("day_id", "mdn", "grid_id", "county_id")

STAY_POINT_SCHEMA = T.StructType([
    T.StructField("day_id", T.StringType()),
    T.StructField("mdn", T.StringType()),
    T.StructField("grid_id", T.LongType()),
    T.StructField("county_id", T.StringType()),
    T.StructField("longi", T.DoubleType()),
    T.StructField("lati", T.DoubleType()),
    T.StructField("duration", T.LongType()),
    T.StructField("grid_first_time", T.TimestampNTZType()),
    T.StructField("grid_last_time", T.TimestampNTZType()),
])


def line_time_bounds(usable: DataFrame) -> DataFrame:
    """Per usable line: its stay key and the earliest and latest of its sighting times."""
    times = F.col("seen_times") if "seen_times" in usable.columns else sighting_times(F.col("start_time"))
    return usable.select(*STAY_KEY, F.array_min(times).alias("t_first"), F.array_max(times).alias("t_last"))


def stay_spans(usable: DataFrame) -> DataFrame:
    """First and last sighting per (day_id, mdn, grid_id, county_id); repeats change nothing."""
    return (line_time_bounds(usable)
            .groupBy(*STAY_KEY)
            .agg(F.min("t_first").alias("grid_first_time"), F.max("t_last").alias("grid_last_time")))


def with_cell_center(df: DataFrame, grid_col: str = "grid_id", lon: str = "longi", lat: str = "lati") -> DataFrame:
    """Set ``lon``/``lat`` to the centre of the cell; the feed's own coordinates are not used."""
    c_lon, c_lat = grid.cell_center(F.col(grid_col))
    return df.withColumns({lon: c_lon, lat: c_lat})


def with_dwell_minutes(spans: DataFrame) -> DataFrame:
    """``duration``: whole minutes from first to last sighting, truncated."""
    return spans.withColumn(
        "duration", whole_minutes_between(F.col("grid_first_time"), F.col("grid_last_time")).cast("long"))


def stay_points(usable: DataFrame) -> DataFrame:
    """Stay points of usable positions, with cell centre and whole minutes between."""
    stays = with_dwell_minutes(with_cell_center(stay_spans(usable)))
    return stays.select(*STAY_KEY, "longi", "lati", "duration", "grid_first_time", "grid_last_time")


# DuckDB SQL CTE stating the stay-point rule over the usable lines (oracle for tests).
STAY_POINTS_SQL_CTE = r"""
sightings AS (
    SELECT day_id, mdn, grid_id, county_id,
           unnest(list_transform(string_split(start_time, ','), lambda x: strptime(x, '%Y%m%d%H%M%S'))) AS t
    FROM usable_lines
),
stay_points AS (
    SELECT day_id, mdn, grid_id, county_id,
           (grid_id // 100000000 + step // 2) / 10000.0 AS longi,
           ((grid_id // 100) % 1000000 + step // 2) / 10000.0 AS lati,
           CAST(date_diff('second', first_t, last_t) // 60 AS BIGINT) AS duration,
           first_t AS grid_first_time, last_t AS grid_last_time
    FROM (SELECT day_id, mdn, grid_id, county_id, min(t) AS first_t, max(t) AS last_t,
                 CASE (grid_id % 100) // 10 WHEN 1 THEN 10 WHEN 2 THEN 20 WHEN 4 THEN 50 WHEN 5 THEN 100
                      WHEN 6 THEN 200 WHEN 8 THEN 500 WHEN 9 THEN 1000 END AS step
          FROM sightings GROUP BY ALL)
)
"""
