"""Calendar operations: sighting times, day spans, recency and closed months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.functions.times import day_key_to_date, parse_compact_time


def normalize_feed_times(usable: DataFrame) -> DataFrame:
    """One row per usable line occurrence and per item of its ``start_time``.

    ``seen_at`` is the zone-free timestamp; the date, day and month keys come from the
    sighting itself, while ``day_id`` stays the delivered partition.
    """
    if "seen_times" in usable.columns:
        exploded = usable.select("feed", "day_id", "mdn", "grid_id", "county_id", F.explode("seen_times").alias("_t"))
        seen = F.col("_t")
    else:
        exploded = usable.select("feed", "day_id", "mdn", "grid_id", "county_id",
                                 F.explode(F.split("start_time", ",")).alias("_t"))
        seen = parse_compact_time(F.col("_t"))
    return exploded.select(
        "feed", "day_id", "mdn", "grid_id", "county_id", seen.alias("seen_at"),
        F.date_format(seen, "yyyy-MM-dd").alias("seen_date"),
        F.date_format(seen, "yyyyMMdd").alias("seen_day_id"),
        F.date_format(seen, "yyyyMM").alias("seen_month_id"))


def stay_point_days(stays: DataFrame) -> DataFrame:
    """One row per stay point and calendar date its first-to-last span covers."""
    first = F.to_date("grid_first_time")
    last = F.to_date("grid_last_time")
    dates = F.when(last >= first, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    return stays.select("day_id", "mdn", "grid_id", "county_id", F.explode(dates).alias("date"))


def recent_activity(stays: DataFrame, as_of: str = "2023-10-08", days: int = 7) -> DataFrame:
    """Stay points last seen on or after ``as_of - days``, with their age in calendar days."""
    as_of_d = F.to_date(F.lit(as_of))
    last = F.to_date("grid_last_time")
    return (stays.where(last >= F.date_sub(as_of_d, days))
            .select("day_id", "mdn", "grid_id", "county_id", "grid_last_time",
                    F.datediff(as_of_d, last).cast("int").alias("age_days")))


def closed_months(day_ids: DataFrame) -> DataFrame:
    """Months whose last calendar day is among the delivered days, with their day count."""
    days = day_ids.select(F.col("day_id")).distinct().select("day_id", day_key_to_date(F.col("day_id")).alias("d"))
    per_month = days.groupBy(F.date_format("d", "yyyyMM").alias("month_id")).agg(
        F.countDistinct("day_id").cast("int").alias("n_days"),
        F.max(F.when(F.col("d") == F.last_day("d"), F.lit(1)).otherwise(F.lit(0))).alias("closed"))
    return per_month.where(F.col("closed") == 1).select("month_id", "n_days")


def normalize_times(df: DataFrame, columns: list[str], pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Parse compact ``yyyyMMddHHmmss`` time columns and add their formatted text and keys.

    For each column ``c``: ``c_at`` (timestamp, null when not a real time), ``c_text``
    formatted with ``pattern`` (null stays null), ``c_day_id`` and ``c_month_id``.
    """
    out = {}
    for c in columns:
        ts = parse_compact_time(F.col(c))
        out[f"{c}_at"] = ts
        out[f"{c}_text"] = F.date_format(ts, pattern)
        out[f"{c}_day_id"] = F.date_format(ts, "yyyyMMdd")
        out[f"{c}_month_id"] = F.date_format(ts, "yyyyMM")
    return df.withColumns(out)


def expand_days(intervals: DataFrame, start_col: str = "start_date", end_col: str = "end_date") -> DataFrame:
    """One row per day from start to end inclusive; none when end < start."""
    s, e = F.col(start_col), F.col(end_col)
    dates = F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))
    return intervals.withColumn("date", F.explode(dates))


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.oracle_sql import base_ctes, with_ctes
    out = {}
    out["normalize_feed_times"] = with_ctes(*base_ctes(sightings=True), body="""
SELECT feed, day_id, mdn, grid_id, county_id, seen_at, strftime(seen_at, '%Y-%m-%d') AS seen_date,
       strftime(seen_at, '%Y%m%d') AS seen_day_id, strftime(seen_at, '%Y%m') AS seen_month_id
FROM feed_sightings""")
    out["stay_point_days"] = with_ctes(*base_ctes(stays=True), body="""
SELECT day_id, mdn, grid_id, county_id, CAST(unnest(generate_series(CAST(grid_first_time AS DATE),
       CAST(grid_last_time AS DATE), INTERVAL 1 DAY)) AS DATE) AS date
FROM stay_points WHERE CAST(grid_last_time AS DATE) >= CAST(grid_first_time AS DATE)""")
    out["recent_activity"] = with_ctes(*base_ctes(stays=True), body="""
SELECT day_id, mdn, grid_id, county_id, grid_last_time,
       CAST(date_diff('day', CAST(grid_last_time AS DATE), DATE '2023-10-08') AS INTEGER) AS age_days
FROM stay_points WHERE CAST(grid_last_time AS DATE) >= DATE '2023-10-08' - INTERVAL 7 DAY""")
    out["closed_months"] = """
SELECT strftime(d, '%Y%m') AS month_id, CAST(count(DISTINCT d) AS INTEGER) AS n_days
FROM (SELECT DISTINCT CAST(strptime(day_id, '%Y%m%d') AS DATE) AS d FROM feed_lines)
GROUP BY ALL HAVING bool_or(d = last_day(d))"""
    return out


ORACLE_SQL = _sql()


def only_closed_months(df: DataFrame, day_ids: DataFrame, month_col: str = "month_id") -> DataFrame:
    """Keep rows whose month is closed (its last calendar day delivered); gates monthly jobs."""
    closed = closed_months(day_ids).select(F.col("month_id").alias(month_col))
    return df.join(F.broadcast(closed), month_col, "left_semi")
