"""Administrative code list: province > city > county with names and city attributes.

The list is a dimension of a few thousand counties at most. It is cleaned with one
small aggregate and then joined everywhere as a broadcast lookup: it holds one row per
county of the country, however many records there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADMIN_COLUMNS = ("prov_id", "prov_name", "city_id", "city_name", "county_id", "county_name",
                 "city_level", "economic_belt", "city_feature1", "county_type")


def clean_fields(admin_codes: DataFrame) -> DataFrame:
    """Every line of the code list with its fields trimmed, but for ``prov_name``."""
    trimmed = {c: F.trim(F.col(c)) for c in ADMIN_COLUMNS if c != "prov_name"}
    prov = trimmed["prov_id"]
    trimmed["prov_id"] = F.when(F.length(prov) != 3, F.expr("substring(trim(prov_id), 2)")).otherwise(prov)
    return admin_codes.select(
        "line_no", *[trimmed[c].alias(c) if c in trimmed else F.col(c) for c in ADMIN_COLUMNS])


def admin_with_line_no(admin_codes: DataFrame) -> DataFrame:
    """Cleaned admin rows keyed by county, keeping the winning ``line_no``.

    Every field but ``prov_name`` is trimmed of spaces; a ``prov_id`` not 3 characters
    long loses its first character (a byte-order mark). A county listed several times
    keeps the whole line with the greatest ``line_no``.
    """
    cleaned = clean_fields(admin_codes)
    latest = cleaned.groupBy("county_id").agg(F.max_by(F.struct(*[c for c in ADMIN_COLUMNS if c != "county_id"], "line_no"), "line_no").alias("r"))
    return latest.select(*[F.col(f"r.{c}").alias(c) if c != "county_id" else F.col("county_id") for c in ADMIN_COLUMNS],
                         F.col("r.line_no").alias("line_no"))


def load_admin_codes(admin_codes: DataFrame) -> DataFrame:
    """One row per county with its city, province, names and attributes."""
    return admin_with_line_no(admin_codes).select(*ADMIN_COLUMNS)


def city_attributes(admin: DataFrame) -> DataFrame:
    """One row per city: province, tier, belt and coastal flag from its latest row."""
    latest = admin.groupBy("city_id").agg(
        F.max_by(F.struct("prov_id", "city_level", "economic_belt", "city_feature1", "city_name"), "line_no").alias("r"))
    return latest.select("city_id", "r.prov_id", "r.city_level", "r.economic_belt", "r.city_feature1", "r.city_name")


def county_regions(admin: DataFrame) -> DataFrame:
    """Lookup table county_id -> (city_id, prov_id, county_type), for a broadcast join."""
    return F.broadcast(admin.select("county_id", "city_id", "prov_id", "county_type"))


def with_region(df: DataFrame, admin: DataFrame, county_col: str, level: str, out_col: str) -> DataFrame:
    """Left-join a county column to its city or province; unknown and null give null."""
    region_col = {"city": "city_id", "province": "prov_id"}[level]
    lookup = county_regions(admin).select(F.col("county_id").alias("_county"), F.col(region_col).alias(out_col))
    return df.join(lookup, df[county_col] == lookup["_county"], "left").drop("_county")


def validate_one_row_per_county(admin: DataFrame) -> None:
    """Raise if the cleaned list holds a county twice."""
    dup = admin.groupBy("county_id").count().where("count > 1").limit(1).count()
    if dup:
        raise ValueError("admin code list has a county with more than one cleaned row")


# DuckDB SQL CTE stating the cleaning of the code list (oracle for tests).
ADMIN_SQL_CTE = r"""
admin_trimmed AS (
    SELECT line_no, trim(prov_id, ' ') AS p, prov_name, trim(city_id, ' ') AS city_id, trim(city_name, ' ') AS city_name,
           trim(county_id, ' ') AS county_id, trim(county_name, ' ') AS county_name, trim(city_level, ' ') AS city_level,
           trim(economic_belt, ' ') AS economic_belt, trim(city_feature1, ' ') AS city_feature1,
           trim(county_type, ' ') AS county_type
    FROM admin_codes
),
admin_ranked AS (
    SELECT *, CASE WHEN length(p) <> 3 THEN substr(p, 2) ELSE p END AS prov_id,
           row_number() OVER (PARTITION BY county_id ORDER BY line_no DESC) AS rn
    FROM admin_trimmed
),
admin AS (
    SELECT prov_id, prov_name, city_id, city_name, county_id, county_name, city_level, economic_belt,
           city_feature1, county_type, line_no
    FROM admin_ranked WHERE rn = 1
)
"""
LOAD_ADMIN_CODES_SQL = ("WITH " + ADMIN_SQL_CTE + " SELECT prov_id, prov_name, city_id, city_name, county_id, "
                        "county_name, city_level, economic_belt, city_feature1, county_type FROM admin")


def read_admin_code_text(spark, path: str) -> DataFrame:
    """Read the code list as UTF-8 text, ten comma-separated fields per line.

    Fields: prov_id, prov_name, city_id, city_name, county_id, county_name, city_level,
    economic_belt, city_feature1, county_type. ``line_no`` follows the order of lines in
    the file (increasing, not necessarily consecutive), which is all the "last line
    wins" rule needs. The result has the raw ``admin_codes`` shape for ``load_admin_codes``.
    """
    lines = spark.read.option("encoding", "UTF-8").text(path)
    parts = F.split(F.col("value"), ",", -1)
    return lines.where(F.length("value") > 0).select(
        (F.monotonically_increasing_id() + 1).alias("line_no"),
        *[F.get(parts, i).alias(c) for i, c in enumerate(ADMIN_COLUMNS)])
