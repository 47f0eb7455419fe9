"""Positions and the radio sectors that serve them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.functions import geo
from staytrace.sources.feeds import plain_decimal


def locate_by_sector(positions: DataFrame, sectors: DataFrame) -> DataFrame:
    """Fill missing coordinates and county from the serving sector (bsid, exact text).

    ``filled`` is 'none' when any of the three is still null, else 'sector' when any
    value came from the sector, else 'feed'.
    """
    sec = sectors.select(
        F.col("bsid").alias("_bsid"),
        F.nullif(F.col("center_longi"), F.lit("")).try_cast("double").alias("_lon"),
        F.nullif(F.col("center_lati"), F.lit("")).try_cast("double").alias("_lat"),
        F.nullif(F.col("country_id"), F.lit("")).alias("_county"))
    j = positions.join(sec, positions["bsid"] == sec["_bsid"], "left")
    lon = F.coalesce("longi", "_lon")
    lat = F.coalesce("lati", "_lat")
    county = F.coalesce("county_id", "_county")
    from_sector = ((F.col("longi").isNull() & F.col("_lon").isNotNull()) | (F.col("lati").isNull() & F.col("_lat").isNotNull())
                   | (F.col("county_id").isNull() & F.col("_county").isNotNull()))
    filled = (F.when(lon.isNull() | lat.isNull() | county.isNull(), F.lit("none"))
              .when(from_sector, F.lit("sector")).otherwise(F.lit("feed")))
    return j.select("feed", "day_id", "mdn", "bsid", "grid_id", county.alias("county_id"), lon.alias("longi"),
                    lat.alias("lati"), filled.alias("filled"))


def sector_places(positions: DataFrame, sectors: DataFrame) -> DataFrame:
    """Where each radio sector serves by its positions, beside what the sector list says.

    The place is the exact median of each coordinate, the county the most frequent one (ties:
    the smallest code). ``offset_m`` and ``county_agrees`` are null where either side is unknown.
    """
    both = F.col("longi").isNotNull() & F.col("lati").isNotNull()
    learned = positions.where("bsid is not null").groupBy("bsid").agg(
        F.count(F.lit(1)).alias("positions"), F.median(F.when(both, F.col("longi"))).alias("longi"),
        F.median(F.when(both, F.col("lati"))).alias("lati"), F.mode("county_id", True).alias("county_id"))
    known = sectors.select("bsid", F.lit(True).alias("listed"), F.nullif("country_id", F.lit("")).alias("listed_county"),
                           *[plain_decimal(F.col(c)).alias(c) for c in ("center_longi", "center_lati")])
    return learned.join(known, "bsid", "left").select(
        "bsid", "positions", "longi", "lati", "county_id", F.coalesce("listed", F.lit(False)).alias("listed"),
        geo.haversine_m(F.col("longi"), F.col("lati"), F.col("center_longi"), F.col("center_lati")).alias("offset_m"),
        (F.col("county_id") == F.col("listed_county")).alias("county_agrees"))


def mask_subscribers(positions: DataFrame, columns: tuple[str, ...] = ("mdn",)) -> DataFrame:
    """Replace identifier columns by the upper-case MD5 of their UTF-8 text; null stays null."""
    return positions.withColumns({c: F.upper(F.md5(F.col(c))) for c in columns})


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.oracle_sql import base_ctes, with_ctes
    out = {}
    out["mask_subscribers"] = with_ctes(*base_ctes(), body="""
SELECT feed, day_id, upper(md5(mdn)) AS mdn, start_time, county_id, longi, lati, bsid, grid_id, biz_type, event_type,
       data_source FROM positions""")
    out["locate_by_sector"] = with_ctes(*base_ctes(), body="""
SELECT feed, day_id, mdn, bsid, grid_id, county_id, longi, lati,
       CASE WHEN longi IS NULL OR lati IS NULL OR county_id IS NULL THEN 'none'
            WHEN from_sector THEN 'sector' ELSE 'feed' END AS filled FROM (
  SELECT p.feed, p.day_id, p.mdn, p.bsid, p.grid_id,
         coalesce(p.county_id, nullif(s.country_id, '')) AS county_id,
         coalesce(p.longi, TRY_CAST(nullif(s.center_longi, '') AS DOUBLE)) AS longi,
         coalesce(p.lati, TRY_CAST(nullif(s.center_lati, '') AS DOUBLE)) AS lati,
         (p.longi IS NULL AND TRY_CAST(nullif(s.center_longi, '') AS DOUBLE) IS NOT NULL)
         OR (p.lati IS NULL AND TRY_CAST(nullif(s.center_lati, '') AS DOUBLE) IS NOT NULL)
         OR (p.county_id IS NULL AND nullif(s.country_id, '') IS NOT NULL) AS from_sector
  FROM positions p LEFT JOIN sectors s ON s.bsid = p.bsid)""")
    return out


ORACLE_SQL = _sql()
