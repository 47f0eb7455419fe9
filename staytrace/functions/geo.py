"""Geodesy column builders: distances and map-datum conversion.

All formulas are plain Spark expressions (trigonometric built-ins), so they run inside
generated code over whole columns.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by the great-circle (haversine) distance, in metres.
HAVERSINE_RADIUS_M = 6_378_137.0
# Earth radius used by the equirectangular approximation, in metres.
EQUIRECT_RADIUS_M = 6_371_229.0

# Coverage box of the datum conversion, inclusive (degrees).
COVERAGE_MIN_LON = 72.004
COVERAGE_MAX_LON = 137.8347
COVERAGE_MIN_LAT = 0.8293
COVERAGE_MAX_LAT = 55.8271

# Krasovsky ellipsoid semi-major axis and eccentricity squared used by the public
# GCJ-02 offset formula, and the BD-09 rotation constant.
GCJ_A = 6378245.0
GCJ_EE = 0.00669342162296594323
BD_X_PI = math.pi * 3000.0 / 180.0


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
                radius: float = HAVERSINE_RADIUS_M) -> Column:
    """Great-circle distance in metres between two points given in degrees.

    The inner term is clamped to 1 so rounding cannot produce NaN; a null input stays
    null (``least`` would turn a null into 1, so ``when`` is used).
    """
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlam = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlam / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return F.lit(2.0 * radius) * F.asin(F.sqrt(h))


def equirect_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column,
               radius: float = EQUIRECT_RADIUS_M) -> Column:
    """Equirectangular distance at the mean latitude, in metres."""
    mean_lat = F.radians((lat1 + lat2) / 2)
    dx = F.radians(lon2 - lon1) * F.cos(mean_lat)
    dy = F.radians(lat2 - lat1)
    return F.lit(radius) * F.sqrt(dx * dx + dy * dy)


def in_coverage(lon: Column, lat: Column) -> Column:
    """True inside the inclusive coverage box, false outside, null if either is null."""
    inside = lon.between(COVERAGE_MIN_LON, COVERAGE_MAX_LON) & lat.between(COVERAGE_MIN_LAT, COVERAGE_MAX_LAT)
    return F.when(lon.isNull() | lat.isNull(), F.lit(None).cast("boolean")).otherwise(inside)


def round6(c: Column) -> Column:
    return F.bround(c, 6)


def _gcj_offset_terms(lon: Column, lat: Column) -> tuple[Column, Column]:
    """The two polynomial-plus-sine offset terms of the GCJ-02 formula (x = lon-105, y = lat-35)."""
    x = lon - 105.0
    y = lat - 35.0
    pi = math.pi
    dlat = (F.lit(-100.0) + 2.0 * x + 3.0 * y + 0.2 * y * y + 0.1 * x * y + 0.2 * F.sqrt(F.abs(x))
            + (20.0 * F.sin(6.0 * x * pi) + 20.0 * F.sin(2.0 * x * pi)) * 2.0 / 3.0
            + (20.0 * F.sin(y * pi) + 40.0 * F.sin(y / 3.0 * pi)) * 2.0 / 3.0
            + (160.0 * F.sin(y / 12.0 * pi) + 320.0 * F.sin(y * pi / 30.0)) * 2.0 / 3.0)
    dlon = (F.lit(300.0) + x + 2.0 * y + 0.1 * x * x + 0.1 * x * y + 0.1 * F.sqrt(F.abs(x))
            + (20.0 * F.sin(6.0 * x * pi) + 20.0 * F.sin(2.0 * x * pi)) * 2.0 / 3.0
            + (20.0 * F.sin(x * pi) + 40.0 * F.sin(x / 3.0 * pi)) * 2.0 / 3.0
            + (150.0 * F.sin(x / 12.0 * pi) + 300.0 * F.sin(x / 30.0 * pi)) * 2.0 / 3.0)
    return dlon, dlat


def gcj_delta_columns(lon: Column, lat: Column) -> dict[str, Column]:
    """Columns ``_dlon``/``_dlat`` of the GCJ-02 offset at a WGS-84 point.

    Returned as separate named columns so a caller can compute them once in a projection
    and reuse them (the terms are long).
    """
    dlon, dlat = _gcj_offset_terms(lon, lat)
    rad_lat = F.radians(lat)
    magic = F.lit(1.0) - GCJ_EE * F.pow(F.sin(rad_lat), 2)
    sqrt_magic = F.sqrt(magic)
    d_lat = (dlat * 180.0) / ((GCJ_A * (1 - GCJ_EE)) / (magic * sqrt_magic) * math.pi)
    d_lon = (dlon * 180.0) / (GCJ_A / sqrt_magic * F.cos(rad_lat) * math.pi)
    return {"_dlon": d_lon, "_dlat": d_lat}


def gcj_to_bd(lon: Column, lat: Column) -> tuple[Column, Column]:
    z = F.sqrt(lon * lon + lat * lat) + 0.00002 * F.sin(lat * BD_X_PI)
    theta = F.atan2(lat, lon) + 0.000003 * F.cos(lon * BD_X_PI)
    return z * F.cos(theta) + 0.0065, z * F.sin(theta) + 0.006


def bd_to_gcj(lon: Column, lat: Column) -> tuple[Column, Column]:
    x = lon - 0.0065
    y = lat - 0.006
    z = F.sqrt(x * x + y * y) - 0.00002 * F.sin(y * BD_X_PI)
    theta = F.atan2(y, x) - 0.000003 * F.cos(x * BD_X_PI)
    return z * F.cos(theta), z * F.sin(theta)


def haversine_sql(lon1: str, lat1: str, lon2: str, lat2: str, radius: float = HAVERSINE_RADIUS_M) -> str:
    """The haversine distance as SQL text over four column expressions (for oracle SQL)."""
    h = (f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
         f" * pow(sin(radians(({lon2}) - ({lon1})) / 2), 2))")
    return f"({2.0 * radius!r} * asin(sqrt(CASE WHEN {h} > 1.0 THEN 1.0 ELSE {h} END)))"


def cell_center_sql(grid_id: str) -> tuple[str, str]:
    """(lon, lat) SQL text of a cell id's centre (for oracle SQL)."""
    step = (f"(CASE (({grid_id}) % 100) // 10 WHEN 1 THEN 10 WHEN 2 THEN 20 WHEN 4 THEN 50 WHEN 5 THEN 100 "
            f"WHEN 6 THEN 200 WHEN 8 THEN 500 WHEN 9 THEN 1000 END)")
    lon = f"((({grid_id}) // 100000000 + {step} // 2) / 10000.0)"
    lat = f"(((({grid_id}) // 100) % 1000000 + {step} // 2) / 10000.0)"
    return lon, lat
