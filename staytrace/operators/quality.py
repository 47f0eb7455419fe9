"""Ingest and dimension-data quality reports.

The per-line quality report first collapses repeated line texts per (day, feed) (a
partially aggregated ``groupBy``), then classifies each distinct text once: a line's
reject reason and lateness depend only on its text and day, so repeats need not be
parsed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.functions.times import day_key_to_date
from staytrace.sources import feeds


def _latest_sighting_date() -> F.Column:
    return F.to_date(F.array_max(feeds.SEEN_TIMES))


def feed_quality_daily(feed_lines: DataFrame) -> DataFrame:
    """Per (day, feed): lines, rejects by reason, usable, repeated and late lines."""
    text = feeds.strip_carriage_return(F.col("line"))
    distinct_texts = (feed_lines.select("day_id", "feed", text.alias("line"))
                      .groupBy("day_id", "feed", "line").agg(F.count(F.lit(1)).alias("n")))
    classified = feeds.classify_feed_lines(distinct_texts.withColumnRenamed("n", "_n_rows"))
    late = (F.col("reason").isNull() & (_latest_sighting_date() < day_key_to_date(F.col("day_id"))))

    def count_if(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("_n_rows")).otherwise(F.lit(0))).cast("long")

    per = classified.withColumn("_late", late)
    agg = per.groupBy("day_id", "feed").agg(
        F.sum("_n_rows").cast("long").alias("lines"),
        *[count_if(F.col("reason") == r).alias(r) for r in feeds.REASONS],
        count_if(F.col("reason").isNull()).alias("usable"),
        F.count(F.lit(1)).alias("_distinct"),
        count_if(F.col("_late")).alias("late"))
    return agg.select("day_id", "feed", "lines", *feeds.REASONS, "usable",
                      (F.col("lines") - F.col("_distinct")).cast("long").alias("repeated"), "late")


def duplicate_feed_lines(feed_lines: DataFrame) -> DataFrame:
    """Line texts delivered more than once on a day, within a feed or across feeds."""
    text = feeds.strip_carriage_return(F.col("line"))
    per = (feed_lines.select("day_id", "feed", text.alias("line"))
           .groupBy("day_id", "line")
           .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("feed")).alias("feeds")))
    return per.where(F.col("copies") > 1)


def late_feed_records(usable: DataFrame) -> DataFrame:
    """Usable lines whose latest sighting falls on a date before their delivered day."""
    days_late = F.datediff(day_key_to_date(F.col("day_id")), _latest_sighting_date())
    return (usable.select("day_id", "feed", days_late.cast("int").alias("days_late"))
            .where(F.col("days_late") > 0)
            .groupBy("day_id", "feed", "days_late").agg(F.count(F.lit(1)).alias("lines")))


def unknown_county_codes(usable: DataFrame, profiles: DataFrame, sectors: DataFrame, admin: DataFrame) -> DataFrame:
    """County codes used by feeds, profiles or sectors that the code list does not know."""
    used = (usable.select(F.lit("feed_lines").alias("source"), F.col("county_id"))
            .unionByName(profiles.select(F.lit("profiles").alias("source"), F.col("resi_county_id").alias("county_id")))
            .unionByName(sectors.select(F.lit("sectors").alias("source"), F.col("country_id").alias("county_id"))))
    used = used.where(F.col("county_id").isNotNull() & (F.col("county_id") != ""))
    counts = used.groupBy("source", "county_id").agg(F.count(F.lit(1)).alias("occurrences"))
    known = F.broadcast(admin.select("county_id"))
    return counts.join(known, "county_id", "left_anti").select("source", "county_id", "occurrences")


def tag_stay_cells(stays: DataFrame, grid_tags: DataFrame) -> DataFrame:
    """Each stay point with its cell's urban/suburban flag and land-use type (null if untagged)."""
    tags = grid_tags.select("grid_id", "county_type", "grid_type")
    return stays.select("day_id", "mdn", "grid_id", "county_id", "duration").join(tags, "grid_id", "left").select(
        "day_id", "mdn", "grid_id", "county_id", "duration", "county_type", "grid_type")


def untagged_stay_cells(stays: DataFrame, grid_tags: DataFrame) -> DataFrame:
    """Stay cells with no land-use tag: stay points, subscribers and minutes per cell."""
    tags = grid_tags.select("grid_id")
    return (stays.join(tags, "grid_id", "left_anti")
            .groupBy("grid_id")
            .agg(F.count(F.lit(1)).alias("stay_points"), F.countDistinct("mdn").cast("long").alias("subscribers"),
                 F.sum("duration").cast("long").alias("minutes")))


def urban_share_of_stays(tagged: DataFrame, admin: DataFrame) -> DataFrame:
    """Per (day, city): urban, suburban and other stay minutes, with the urban share."""
    from staytrace.sources.admin import with_region
    j = with_region(tagged, admin, "county_id", "city", "city_id")

    def minutes_if(cond: F.Column) -> F.Column:
        return F.sum(F.when(cond, F.col("duration")).otherwise(F.lit(0))).cast("long")

    ct = F.col("county_type")
    agg = j.groupBy("day_id", "city_id").agg(
        minutes_if(ct == "1").alias("urban_minutes"), minutes_if(ct == "0").alias("suburban_minutes"),
        minutes_if(ct.isNull() | ~ct.isin("0", "1")).alias("other_minutes"))
    total = F.col("urban_minutes") + F.col("suburban_minutes") + F.col("other_minutes")
    return agg.withColumn("urban_share", F.when(total == 0, F.lit(None)).otherwise(F.col("urban_minutes") / total))


def idle_sectors(usable: DataFrame, sectors: DataFrame, day_ids: DataFrame) -> DataFrame:
    """(day, sector) pairs where no usable line of that delivered day names the sector.

    The delivered days are a short calendar list, so each sector is spread over them with
    ``explode`` of a literal array rather than a join without keys.
    """
    days = sorted(r[0] for r in day_ids.select("day_id").distinct().collect())
    if not days:
        return sectors.sparkSession.createDataFrame([], "day_id string, bsid string")
    grid_ = sectors.select("bsid", F.explode(F.array(*[F.lit(d) for d in days])).alias("day_id"))
    used = usable.where(F.col("bsid").isNotNull()).select("day_id", "bsid").distinct()
    return grid_.join(used, ["day_id", "bsid"], "left_anti").select("day_id", "bsid")


def profile_coverage(usable: DataFrame, profiles_usable: DataFrame) -> DataFrame:
    """Per day: active subscribers, those with a usable profile of the month, and the share."""
    active = usable.select("day_id", "mdn", F.substring("day_id", 1, 6).alias("month_id")).distinct()
    keys = profiles_usable.select("mdn", "month_id", F.lit(1).alias("_has"))
    j = active.join(keys, ["mdn", "month_id"], "left")
    agg = j.groupBy("day_id").agg(F.count(F.lit(1)).alias("active"), F.count("_has").alias("with_profile"))
    return agg.select("day_id", "active", "with_profile", (F.col("with_profile") / F.col("active")).alias("share"))


def noisy_subscribers(usable: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Subscribers whose share of a day's usable lines exceeds ``threshold``."""
    per = usable.groupBy("day_id", "mdn").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("day_id").agg(F.sum("lines").alias("_total"))
    # One row per delivered day: a calendar-sized table.
    j = per.join(F.broadcast(totals), "day_id")
    return (j.withColumn("share", F.col("lines") / F.col("_total"))
            .where(F.col("share") > threshold).select("day_id", "mdn", "lines", "share"))


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.oracle_sql import base_ctes, with_ctes
    latest = ("CAST(list_max(list_transform(string_split(start_time, ','), lambda x: try_strptime(x, '%Y%m%d%H%M%S')))"
              " AS DATE)")
    day = "CAST(strptime(day_id, '%Y%m%d') AS DATE)"
    clean = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
    out = {}
    out["feed_quality_daily"] = with_ctes(*base_ctes(), body=f"""
SELECT day_id, feed, count(*) AS lines,
       count(*) FILTER (WHERE reason = 'short') AS short, count(*) FILTER (WHERE reason = 'no_mdn') AS no_mdn,
       count(*) FILTER (WHERE reason = 'bad_time') AS bad_time, count(*) FILTER (WHERE reason = 'bad_grid') AS bad_grid,
       count(*) FILTER (WHERE reason IS NULL) AS usable,
       count(*) - count(DISTINCT {clean}) AS repeated,
       count(*) FILTER (WHERE reason IS NULL AND {latest} < {day}) AS late
FROM classified_lines GROUP BY ALL""")
    out["duplicate_feed_lines"] = f"""
SELECT day_id, {clean} AS line, count(*) AS copies, list_sort(list(DISTINCT feed)) AS feeds
FROM feed_lines GROUP BY ALL HAVING count(*) > 1"""
    out["late_feed_records"] = with_ctes(*base_ctes(), body=f"""
SELECT day_id, feed, CAST(date_diff('day', {latest}, {day}) AS INTEGER) AS days_late, count(*) AS lines
FROM usable_lines WHERE {latest} < {day} GROUP BY ALL""")
    out["unknown_county_codes"] = with_ctes(*base_ctes(admin=True), body="""
SELECT source, county_id, count(*) AS occurrences FROM (
  SELECT 'feed_lines' AS source, county_id FROM usable_lines
  UNION ALL SELECT 'profiles', resi_county_id FROM profiles
  UNION ALL SELECT 'sectors', country_id FROM sectors)
WHERE county_id IS NOT NULL AND county_id <> '' AND county_id NOT IN (SELECT county_id FROM admin)
GROUP BY ALL""")
    out["tag_stay_cells"] = with_ctes(*base_ctes(stays=True), body="""
SELECT s.day_id, s.mdn, s.grid_id, s.county_id, s.duration, g.county_type, g.grid_type
FROM stay_points s LEFT JOIN grid_tags g ON g.grid_id = s.grid_id""")
    out["untagged_stay_cells"] = with_ctes(*base_ctes(stays=True), body="""
SELECT grid_id, count(*) AS stay_points, count(DISTINCT mdn) AS subscribers, CAST(sum(duration) AS BIGINT) AS minutes
FROM stay_points WHERE grid_id NOT IN (SELECT grid_id FROM grid_tags WHERE grid_id IS NOT NULL) GROUP BY ALL""")
    out["urban_share_of_stays"] = with_ctes(*base_ctes(stays=True, admin=True), body="""
SELECT day_id, city_id, u AS urban_minutes, sb AS suburban_minutes, o AS other_minutes,
       CASE WHEN u + sb + o = 0 THEN NULL ELSE u / (u + sb + o) END AS urban_share
FROM (SELECT s.day_id, a.city_id,
             CAST(coalesce(sum(s.duration) FILTER (WHERE g.county_type = '1'), 0) AS BIGINT) AS u,
             CAST(coalesce(sum(s.duration) FILTER (WHERE g.county_type = '0'), 0) AS BIGINT) AS sb,
             CAST(coalesce(sum(s.duration) FILTER (WHERE g.county_type IS NULL OR g.county_type NOT IN ('0', '1')), 0) AS BIGINT) AS o
      FROM stay_points s LEFT JOIN grid_tags g ON g.grid_id = s.grid_id LEFT JOIN admin a ON a.county_id = s.county_id
      GROUP BY ALL)""")
    out["idle_sectors"] = with_ctes(*base_ctes(), body="""
SELECT d.day_id, s.bsid FROM (SELECT DISTINCT day_id FROM feed_lines) d CROSS JOIN sectors s
EXCEPT ALL
SELECT DISTINCT day_id, bsid FROM usable_lines WHERE bsid IS NOT NULL""")
    out["profile_coverage"] = with_ctes(*base_ctes(profiles=True), body="""
SELECT day_id, count(*) AS active, count(p.mdn) AS with_profile, count(p.mdn) / count(*) AS share
FROM (SELECT DISTINCT day_id, mdn FROM usable_lines) a
LEFT JOIN (SELECT DISTINCT mdn, month_id FROM usable_profiles) p ON p.mdn = a.mdn AND p.month_id = substr(a.day_id, 1, 6)
GROUP BY day_id""")
    out["noisy_subscribers"] = with_ctes(*base_ctes(), body="""
SELECT day_id, mdn, lines, share FROM (
  SELECT day_id, mdn, lines, lines / sum(lines) OVER (PARTITION BY day_id) AS share
  FROM (SELECT day_id, mdn, count(*) AS lines FROM usable_lines GROUP BY day_id, mdn)) WHERE share > 0.01""")
    return out


ORACLE_SQL = _sql()
