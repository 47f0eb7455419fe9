"""Profile snapshots over time: current rows, change history and as-of lookup.

Each job works at the grain of (subscriber, month). A subscriber has at most one usable
row per month, so every window here is partitioned by subscriber and holds one row per
snapshot month: small and bounded by the history length, whatever the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staytrace.functions.times import month_of_day
from staytrace.sources.profiles import ATTRIBUTE_COLUMNS


def current_profiles(profiles_usable: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One row per subscriber: the usable row of its greatest month, and that month.

    ``before`` is an earlier result that these months are merged into: a later usable month
    replaces a subscriber's row, an absent or conflicting one leaves it.
    """
    rows = profiles_usable.select("mdn", F.col("month_id").alias("last_month_id"), *ATTRIBUTE_COLUMNS)
    if before is not None:
        rows = before.unionByName(rows)
    agg = rows.groupBy("mdn").agg(
        F.max_by(F.struct(*ATTRIBUTE_COLUMNS), "last_month_id").alias("r"), F.max("last_month_id").alias("last_month_id"))
    return agg.select("mdn", "last_month_id", *[F.col(f"r.{c}").alias(c) for c in ATTRIBUTE_COLUMNS])


def profile_changes_history(profiles_usable: DataFrame, before: DataFrame | None = None) -> DataFrame:
    """One version per run of months with unchanged attributes (nulls equal).

    ``before`` is an earlier result that later months are merged into: an unchanged month
    extends a subscriber's current version, a changed one closes it.
    """
    attrs = F.struct(*ATTRIBUTE_COLUMNS)
    month = F.col("month_id")
    runs = profiles_usable.select("mdn", month.alias("valid_from"), month.alias("valid_to"), attrs.alias("a"))
    if before is not None:
        runs = before.select("mdn", "valid_from", "valid_to", attrs.alias("a")).unionByName(runs)
    w = Window.partitionBy("mdn").orderBy("valid_from")
    marked = (runs.withColumn("_new", F.when(F.lag("a").over(w).eqNullSafe(F.col("a")), F.lit(0)).otherwise(F.lit(1)))
              .withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    versions = marked.groupBy("mdn", "_version").agg(
        F.min("valid_from").alias("valid_from"), F.max("valid_to").alias("valid_to"), F.first("a").alias("a"))
    latest = Window.partitionBy("mdn")
    return versions.select(
        "mdn", "valid_from", "valid_to", *[F.col(f"a.{c}").alias(c) for c in ATTRIBUTE_COLUMNS],
        (F.col("valid_to") == F.max("valid_to").over(latest)).alias("is_current"))


def profile_asof_join(stays: DataFrame, profiles_usable: DataFrame) -> DataFrame:
    """Each stay point with the latest usable profile month not after the stay's month.

    A subscriber has one usable snapshot a month at most, so these fit in an array that the
    stays join once and pick from.
    """
    snapshots = profiles_usable.groupBy("mdn").agg(F.array_sort(F.collect_list(
        F.struct(F.col("month_id").alias("profile_month_id"), "resi_grid_id", "resi_county_id"))).alias("_all"))
    month = month_of_day(F.col("day_id"))
    known = F.filter("_all", lambda p: p["profile_month_id"] <= month)
    return (stays.join(snapshots, "mdn", "left").withColumn("_p", F.try_element_at(known, F.lit(-1)))
            .select("day_id", "mdn", "grid_id", "county_id", "_p.profile_month_id", "_p.resi_grid_id", "_p.resi_county_id"))


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.oracle_sql import base_ctes, with_ctes
    from staytrace.sources.profiles import USABLE_PROFILES_SQL_CTE
    attrs = ", ".join(ATTRIBUTE_COLUMNS)
    out = {}
    out["current_profiles_upsert"] = with_ctes(USABLE_PROFILES_SQL_CTE, body=f"""
SELECT mdn, month_id AS last_month_id, {attrs} FROM (
  SELECT *, row_number() OVER (PARTITION BY mdn ORDER BY month_id DESC) AS rn FROM usable_profiles) WHERE rn = 1""")
    out["profile_changes_history"] = with_ctes(USABLE_PROFILES_SQL_CTE, body=f"""
, marked AS (
  SELECT mdn, month_id, {attrs},
         CASE WHEN lag(struct_pack({attrs})) OVER w IS NOT DISTINCT FROM struct_pack({attrs}) THEN 0 ELSE 1 END AS new_v
  FROM usable_profiles WINDOW w AS (PARTITION BY mdn ORDER BY month_id)),
versions AS (SELECT *, sum(new_v) OVER (PARTITION BY mdn ORDER BY month_id ROWS UNBOUNDED PRECEDING) AS v FROM marked),
spans AS (SELECT mdn, v, min(month_id) AS valid_from, max(month_id) AS valid_to FROM versions GROUP BY mdn, v)
SELECT s.mdn, s.valid_from, s.valid_to, {", ".join("x." + c for c in ATTRIBUTE_COLUMNS)},
       s.valid_to = max(s.valid_to) OVER (PARTITION BY s.mdn) AS is_current
FROM spans s JOIN versions x ON x.mdn = s.mdn AND x.month_id = s.valid_from""")
    out["profile_asof_join"] = with_ctes(*base_ctes(stays=True, profiles=True), body="""
SELECT s.day_id, s.mdn, s.grid_id, s.county_id, b.month_id AS profile_month_id, b.resi_grid_id, b.resi_county_id
FROM stay_points s LEFT JOIN LATERAL (
  SELECT p.month_id, p.resi_grid_id, p.resi_county_id FROM usable_profiles p
  WHERE p.mdn = s.mdn AND p.month_id <= substr(s.day_id, 1, 6) ORDER BY p.month_id DESC LIMIT 1) b ON true""")
    return out


ORACLE_SQL = _sql()
