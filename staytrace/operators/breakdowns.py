"""Further breakdowns and reports over city tourists.

All are aggregates over the tourist table (one row per day, subscriber and city), joined
to the bounded code list by broadcast and to usable profiles by a keyed shuffle join.
Distinct-subscriber counts are exact two-phase aggregates unless the job is explicitly an
estimate (``approx_*``), which uses mergeable sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.labels import label_text
from staytrace.functions.times import day_key_to_date, date_to_day_key, month_of_day
from staytrace.operators.indicators import tourists_with_profile
from staytrace.sources.admin import city_attributes, county_regions

TOURIST_COLUMNS = ("day_id", "mdn", "source_county_id", "d_city_id", "d_stay_time", "d_max_distance")
PROFILE_COLUMNS = ("month_id", "name", "gender", "age", "id_number", "number_attr", "trmnl_brand", "trmnl_price", "packg",
                   "conpot", "resi_grid_id", "resi_county_id")


def _rows() -> F.Column:
    return F.count(F.lit(1))


def flow_by_column(tourists: DataFrame, profiles_usable_full: DataFrame, column: str | list[str] = "packg") -> DataFrame:
    """City tourists per (day, city, value of one column); further columns are ignored.

    ``column`` may name a profile column or a tourist column; the usable-profile join
    applies either way, as for the published indicators.
    """
    col = column[0] if isinstance(column, (list, tuple)) else column
    if col not in TOURIST_COLUMNS and col not in PROFILE_COLUMNS:
        raise ValueError(f"unknown column {col!r}")
    # The join itself brings the profile's month.
    prof_cols = (col,) if col in PROFILE_COLUMNS and col != "month_id" else ()
    joined = tourists_with_profile(tourists, profiles_usable_full, prof_cols)
    return (joined.select("day_id", "d_city_id", label_text(F.col(col)).alias("label"))
            .groupBy("day_id", "d_city_id", "label").agg(_rows().alias("flow")))


def flow_by_home_city(tourists: DataFrame, admin: DataFrame) -> DataFrame:
    """Origin-destination counts by the home city of the tourist's home county."""
    lookup = county_regions(admin).select(F.col("county_id").alias("_c"), F.col("city_id").alias("home_city_id"))
    j = tourists.join(lookup, tourists["source_county_id"] == lookup["_c"], "left")
    return j.groupBy("day_id", "d_city_id", "home_city_id").agg(_rows().alias("flow"))


def flow_by_number_origin(tourists: DataFrame, profiles_usable: DataFrame) -> DataFrame:
    """City tourists per day by where their number is registered."""
    joined = tourists_with_profile(tourists, profiles_usable, ("number_attr",))
    return joined.groupBy("day_id", "d_city_id", "number_attr").agg(_rows().alias("flow"))


def age_band(age: F.Column) -> F.Column:
    """'a-b' ten-year band for ages 0..99, 'invalid' outside, null for null."""
    lo = (F.floor(age / 10) * 10).cast("int")
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when((age < 0) | (age > 99), F.lit("invalid"))
            .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))))


def tourists_by_age_band(tourists: DataFrame, profiles_usable: DataFrame) -> DataFrame:
    joined = tourists_with_profile(tourists, profiles_usable, ("age",))
    return (joined.select("day_id", "d_city_id", age_band(F.col("age")).alias("age_band"))
            .groupBy("day_id", "d_city_id", "age_band").agg(_rows().alias("flow")))


def stay_time_bands(tourists: DataFrame) -> DataFrame:
    """Whole-hour stay bands (24 = 24 h or more) with each band's share of the city-day."""
    hours = F.least(F.floor(F.col("d_stay_time") / 60), F.lit(24)).cast("int")
    counts = (tourists.select("day_id", "d_city_id", hours.alias("stay_hours"))
              .groupBy("day_id", "d_city_id", "stay_hours").agg(_rows().alias("tourists")))
    # At most 22 band rows per city-day, so this window partition is tiny.
    w = Window.partitionBy("day_id", "d_city_id")
    return counts.withColumn("share", F.col("tourists") / F.sum("tourists").over(w))


def tourist_rollup(tourists: DataFrame, admin_full: DataFrame) -> DataFrame:
    """Rows and distinct subscribers per city, per province and overall, per day."""
    cities = F.broadcast(city_attributes(admin_full).select("city_id", "prov_id"))
    j = tourists.join(cities, tourists["d_city_id"] == cities["city_id"], "left").drop("city_id")
    agg = (j.rollup("day_id", "prov_id", "d_city_id")
           .agg(_rows().alias("tourist_rows"), F.countDistinct("mdn").alias("subscribers"),
                F.grouping_id().alias("gid")))
    grouping = (F.when(F.col("gid") == 0, F.lit("city")).when(F.col("gid") == 1, F.lit("province"))
                .when(F.col("gid") == 3, F.lit("all")))
    return (agg.where(F.col("gid").isin(0, 1, 3))
            .select("day_id", grouping.alias("grouping"), "prov_id", "d_city_id",
                    F.col("tourist_rows").cast("long"), F.col("subscribers").cast("long")))


def origin_destination_matrix(tourists: DataFrame, admin: DataFrame) -> DataFrame:
    """Distinct subscribers per (day, home province, destination city)."""
    lookup = county_regions(admin).select(F.col("county_id").alias("_c"), F.col("prov_id").alias("home_prov_id"))
    j = tourists.join(lookup, tourists["source_county_id"] == lookup["_c"], "left")
    return (j.groupBy("day_id", "home_prov_id", "d_city_id")
            .agg(F.countDistinct("mdn").cast("long").alias("subscribers"), _rows().alias("tourist_rows")))


def top_destination_cities(od: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` destination cities per (day, home province) by distinct subscribers."""
    # One window partition per (day, province) holds at most one row per city.
    w = Window.partitionBy("day_id", "home_prov_id").orderBy(F.col("subscribers").desc(), F.col("d_city_id").asc())
    ranked = (od.where(F.col("home_prov_id").isNotNull() & F.col("d_city_id").isNotNull())
              .withColumn("rank", F.row_number().over(w)))
    return ranked.where(F.col("rank") <= k).select("day_id", "home_prov_id", F.col("rank").cast("int"), "d_city_id", "subscribers")


def tourists_admin_enriched(tourists: DataFrame, admin_full: DataFrame) -> DataFrame:
    """Destination city's province, tier, belt and coastal flag; home county's type."""
    cities = F.broadcast(city_attributes(admin_full).drop("city_name"))
    counties = county_regions(admin_full).select(F.col("county_id").alias("_c"), F.col("county_type").alias("home_county_type"))
    j = (tourists.join(cities, tourists["d_city_id"] == cities["city_id"], "left")
         .join(counties, tourists["source_county_id"] == counties["_c"], "left"))
    return j.select("day_id", "mdn", "d_city_id", "source_county_id", "prov_id", "city_level", "economic_belt",
                    "city_feature1", "home_county_type")


def median_stay_by_city(tourists: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum of total stay minutes per (day, city).

    ``median`` is Spark's exact percentile, which keeps a count per distinct value
    (bounded by the distinct minute totals, not by the number of tourists) and merges
    partial states across tasks.
    """
    return (tourists.where(F.col("d_city_id").isNotNull())
            .groupBy("day_id", "d_city_id")
            .agg(_rows().alias("tourists"), F.median("d_stay_time").alias("median_stay"),
                 F.min("d_stay_time").alias("min_stay"), F.max("d_stay_time").alias("max_stay")))


def repeat_city_visitors(tourists: DataFrame) -> DataFrame:
    """Subscribers who were tourists in the same city on two or more distinct days."""
    per = (tourists.where(F.col("d_city_id").isNotNull())
           .groupBy("mdn", "d_city_id")
           .agg(F.countDistinct("day_id").cast("int").alias("days"), F.min("day_id").alias("first_day_id"),
                F.max("day_id").alias("last_day_id")))
    return per.where(F.col("days") >= 2)


def _day_span(day_ids: DataFrame) -> tuple[str, str] | None:
    """First and last delivered day key (two scalars)."""
    row = day_ids.agg(F.min("day_id"), F.max("day_id")).first()
    return None if row is None or row[0] is None else (row[0], row[1])


def tourist_daily_trend(tourists: DataFrame, day_ids: DataFrame) -> DataFrame:
    """Per city and delivered day: tourists, the previous calendar day's count and the change.

    Every city is laid over the calendar span by ``sequence`` (no cross join), so the
    previous calendar day is one ``lag`` away even where days are missing.
    """
    span = _day_span(day_ids)
    spark = tourists.sparkSession
    if span is None:
        return spark.createDataFrame([], "d_city_id string, day_id string, tourists long, prev_tourists long, change long")
    lo, hi = span
    counts = (tourists.where(F.col("d_city_id").isNotNull())
              .groupBy("d_city_id", "day_id").agg(_rows().alias("n")))
    cities = counts.select("d_city_id").distinct()
    cal = cities.select("d_city_id", F.explode(F.sequence(day_key_to_date(F.lit(lo)), day_key_to_date(F.lit(hi)))).alias("d"))
    cal = cal.withColumn("day_id", date_to_day_key(F.col("d")))
    filled = cal.join(counts, ["d_city_id", "day_id"], "left").withColumn("tourists", F.coalesce("n", F.lit(0)).cast("long"))
    # One partition per city over the calendar span: a few hundred rows at most.
    w = Window.partitionBy("d_city_id").orderBy("d")
    trend = filled.withColumn("prev_tourists", F.when(F.col("day_id") == lo, F.lit(None)).otherwise(F.lag("tourists").over(w)).cast("long"))
    present = F.broadcast(day_ids.select("day_id").distinct())
    return (trend.join(present, "day_id", "left_semi")
            .select("d_city_id", "day_id", "tourists", "prev_tourists",
                    (F.col("tourists") - F.col("prev_tourists")).alias("change")))


def rolling_week_tourists(tourists: DataFrame, day_ids: DataFrame, days: int = 7) -> DataFrame:
    """Distinct tourists per city over the ``days`` days ending on each delivered day.

    Each tourist row is copied to the (at most ``days``) window ends it belongs to; the
    expansion is linear, and the distinct count is an ordinary two-phase aggregate.
    """
    d = day_key_to_date(F.col("day_id"))
    ends = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: date_to_day_key(F.date_add(d, i)))
    spread = (tourists.where(F.col("d_city_id").isNotNull())
              .select("mdn", "d_city_id", F.explode(ends).alias("day_id")))
    present = F.broadcast(day_ids.select("day_id").distinct())
    return (spread.join(present, "day_id", "left_semi")
            .groupBy("d_city_id", "day_id")
            .agg(F.countDistinct("mdn").cast("long").alias("visitors"), _rows().alias("tourist_rows")))


def overnight_tourists(tourists: DataFrame, sightings: DataFrame, admin: DataFrame) -> DataFrame:
    """City tourists of day D sighted in the same city on D+1 between 00:00 and 05:00."""
    lookup = county_regions(admin).select(F.col("county_id").alias("_c"), F.col("city_id").alias("_city"))
    early = (sightings.where(F.hour("seen_at") < 5)
             .join(lookup, sightings["county_id"] == lookup["_c"], "inner")
             .select("mdn", F.col("_city").alias("d_city_id"),
                     date_to_day_key(F.date_sub(F.to_date("seen_at"), 1)).alias("day_id"))
             .distinct())
    return (tourists.where(F.col("d_city_id").isNotNull())
            .join(early, ["mdn", "d_city_id", "day_id"], "left_semi")
            .select("day_id", "mdn", "d_city_id"))


def approx_distinct_visitors(tourists: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct tourists per city over the whole span.

    A mergeable HLL sketch is built per (day, city) and the daily sketches are unioned
    per city, so a long span never re-reads subscriber ids; with ``lg_k=14`` the relative
    standard error is about 0.8%. The estimate is rounded to a whole count.
    """
    daily = (tourists.where(F.col("d_city_id").isNotNull())
             .groupBy("day_id", "d_city_id").agg(F.hll_sketch_agg("mdn", lg_k).alias("sk")))
    return (daily.groupBy("d_city_id").agg(F.hll_union_agg("sk").alias("sk"))
            .select("d_city_id", F.round(F.hll_sketch_estimate("sk")).cast("double").alias("visitors_estimate")))


def approx_stay_quantiles(tourists: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentiles of stay minutes per (day, city), rank error 1/accuracy."""
    q = F.percentile_approx("d_stay_time", [0.1, 0.5, 0.9], accuracy)
    return (tourists.where(F.col("d_city_id").isNotNull())
            .groupBy("day_id", "d_city_id").agg(_rows().alias("tourists"), q.alias("q"))
            .select("day_id", "d_city_id", "tourists", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def sample_tourist_panel(tourists: DataFrame, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Keep each tourist row independently with probability ``fraction``.

    The draw is a hash of the row's key and the seed, so the same seed and input give the
    same sample however the data is partitioned.
    """
    h = F.xxhash64(F.lit(seed), "day_id", "mdn", F.coalesce(F.col("d_city_id"), F.lit("\u0000null")))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return tourists.where(u < fraction).select(*TOURIST_COLUMNS)


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.oracle_sql import base_ctes, with_ctes
    join_prof = "JOIN usable_profiles p ON p.mdn = t.mdn AND p.month_id = substr(t.day_id, 1, 6)"
    out = {}
    out["flow_by_column"] = with_ctes(*base_ctes(profiles=True, city_tourists=True), body=f"""
SELECT t.day_id, t.d_city_id, p.packg AS label, count(*) AS flow FROM city_tourists t {join_prof} GROUP BY ALL""")
    out["flow_by_home_city"] = with_ctes(*base_ctes(admin=True, city_tourists=True), body="""
SELECT t.day_id, t.d_city_id, a.city_id AS home_city_id, count(*) AS flow
FROM city_tourists t LEFT JOIN admin a ON a.county_id = t.source_county_id GROUP BY ALL""")
    out["flow_by_number_origin"] = with_ctes(*base_ctes(profiles=True, city_tourists=True), body=f"""
SELECT t.day_id, t.d_city_id, p.number_attr, count(*) AS flow FROM city_tourists t {join_prof} GROUP BY ALL""")
    out["tourists_by_age_band"] = with_ctes(*base_ctes(profiles=True, city_tourists=True), body=f"""
SELECT t.day_id, t.d_city_id,
       CASE WHEN p.age IS NULL THEN NULL WHEN p.age < 0 OR p.age > 99 THEN 'invalid'
            ELSE CAST((p.age // 10) * 10 AS VARCHAR) || '-' || CAST((p.age // 10) * 10 + 9 AS VARCHAR) END AS age_band,
       count(*) AS flow
FROM city_tourists t {join_prof} GROUP BY ALL""")
    out["stay_time_bands"] = with_ctes(*base_ctes(city_tourists=True), body="""
SELECT day_id, d_city_id, stay_hours, tourists,
       tourists / sum(tourists) OVER (PARTITION BY day_id, d_city_id) AS share
FROM (SELECT day_id, d_city_id, CAST(least(floor(d_stay_time / 60), 24) AS INTEGER) AS stay_hours,
             count(*) AS tourists FROM city_tourists GROUP BY ALL)""")
    out["tourist_rollup"] = with_ctes(*base_ctes(city_attr=True, city_tourists=True), body="""
SELECT day_id, CASE grouping(prov_id, d_city_id) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'all' END AS grouping,
       prov_id, d_city_id, count(*) AS tourist_rows, count(DISTINCT mdn) AS subscribers
FROM (SELECT t.day_id, t.mdn, t.d_city_id, c.prov_id FROM city_tourists t LEFT JOIN city_attr c ON c.city_id = t.d_city_id)
GROUP BY GROUPING SETS ((day_id, prov_id, d_city_id), (day_id, prov_id), (day_id))""")
    out["origin_destination_matrix"] = with_ctes(*base_ctes(admin=True, city_tourists=True), body="""
SELECT t.day_id, a.prov_id AS home_prov_id, t.d_city_id, count(DISTINCT t.mdn) AS subscribers, count(*) AS tourist_rows
FROM city_tourists t LEFT JOIN admin a ON a.county_id = t.source_county_id GROUP BY ALL""")
    out["top_destination_cities"] = with_ctes(*base_ctes(admin=True, city_tourists=True), body="""
SELECT day_id, home_prov_id, CAST(rnk AS INTEGER) AS rank, d_city_id, subscribers FROM (
  SELECT *, row_number() OVER (PARTITION BY day_id, home_prov_id ORDER BY subscribers DESC, d_city_id) AS rnk FROM (
    SELECT t.day_id, a.prov_id AS home_prov_id, t.d_city_id, count(DISTINCT t.mdn) AS subscribers
    FROM city_tourists t LEFT JOIN admin a ON a.county_id = t.source_county_id
    WHERE a.prov_id IS NOT NULL AND t.d_city_id IS NOT NULL GROUP BY ALL))
WHERE rnk <= 5""")
    out["tourists_admin_enriched"] = with_ctes(*base_ctes(city_attr=True, city_tourists=True), body="""
SELECT t.day_id, t.mdn, t.d_city_id, t.source_county_id, c.prov_id, c.city_level, c.economic_belt, c.city_feature1,
       h.county_type AS home_county_type
FROM city_tourists t LEFT JOIN city_attr c ON c.city_id = t.d_city_id
LEFT JOIN admin h ON h.county_id = t.source_county_id""")
    out["median_stay_by_city"] = with_ctes(*base_ctes(city_tourists=True), body="""
SELECT day_id, d_city_id, count(*) AS tourists, median(d_stay_time) AS median_stay, min(d_stay_time) AS min_stay,
       max(d_stay_time) AS max_stay
FROM city_tourists WHERE d_city_id IS NOT NULL GROUP BY ALL""")
    out["repeat_city_visitors"] = with_ctes(*base_ctes(city_tourists=True), body="""
SELECT mdn, d_city_id, CAST(count(DISTINCT day_id) AS INTEGER) AS days, min(day_id) AS first_day_id,
       max(day_id) AS last_day_id
FROM city_tourists WHERE d_city_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT day_id) >= 2""")
    out["tourist_daily_trend"] = with_ctes(*base_ctes(city_tourists=True), body="""
, days AS (SELECT DISTINCT day_id, CAST(strptime(day_id, '%Y%m%d') AS DATE) AS d FROM feed_lines),
cities AS (SELECT DISTINCT d_city_id FROM city_tourists WHERE d_city_id IS NOT NULL),
counts AS (SELECT d_city_id, day_id, count(*) AS n FROM city_tourists WHERE d_city_id IS NOT NULL GROUP BY ALL),
filled AS (
  SELECT c.d_city_id, dd.day_id, dd.d, coalesce(n.n, 0) AS tourists
  FROM cities c CROSS JOIN days dd LEFT JOIN counts n ON n.d_city_id = c.d_city_id AND n.day_id = dd.day_id)
SELECT f.d_city_id, f.day_id, CAST(f.tourists AS BIGINT) AS tourists,
       CAST(CASE WHEN f.d = (SELECT min(d) FROM days) THEN NULL ELSE coalesce(p.n, 0) END AS BIGINT) AS prev_tourists,
       CAST(f.tourists - CASE WHEN f.d = (SELECT min(d) FROM days) THEN NULL ELSE coalesce(p.n, 0) END AS BIGINT) AS change
FROM filled f LEFT JOIN counts p
  ON p.d_city_id = f.d_city_id AND p.day_id = strftime(f.d - INTERVAL 1 DAY, '%Y%m%d')""")
    out["rolling_week_tourists"] = with_ctes(*base_ctes(city_tourists=True), body="""
, ends AS (SELECT DISTINCT day_id, CAST(strptime(day_id, '%Y%m%d') AS DATE) AS d FROM feed_lines)
SELECT t.d_city_id, e.day_id, count(DISTINCT t.mdn) AS visitors, count(*) AS tourist_rows
FROM ends e JOIN city_tourists t
  ON CAST(strptime(t.day_id, '%Y%m%d') AS DATE) BETWEEN e.d - INTERVAL 6 DAY AND e.d
WHERE t.d_city_id IS NOT NULL GROUP BY ALL""")
    out["overnight_tourists"] = with_ctes(*base_ctes(admin=True, sightings=True, city_tourists=True), body="""
SELECT t.day_id, t.mdn, t.d_city_id FROM city_tourists t
WHERE t.d_city_id IS NOT NULL AND EXISTS (
  SELECT 1 FROM feed_sightings s JOIN admin a ON a.county_id = s.county_id
  WHERE s.mdn = t.mdn AND a.city_id = t.d_city_id AND hour(s.seen_at) < 5
    AND CAST(s.seen_at AS DATE) = CAST(strptime(t.day_id, '%Y%m%d') AS DATE) + INTERVAL 1 DAY)""")
    out["backfill_tourism_days"] = with_ctes(*base_ctes(city_tourists=True, province_tourists=True), body="""
SELECT day_id, 'city' AS level, d_city_id AS region_id, count(*) AS tourists FROM city_tourists GROUP BY ALL
UNION ALL
SELECT day_id, 'province', d_province_id, count(*) FROM province_tourists GROUP BY ALL""")
    return out


ORACLE_SQL = _sql()
