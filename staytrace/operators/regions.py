"""Administrative-hierarchy jobs over the cleaned code list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.sources.admin import clean_fields


def admin_children(admin: DataFrame) -> DataFrame:
    """Cities of each province and counties of each city, sorted without repeats."""
    provs = admin.groupBy("prov_id").agg(F.array_sort(F.collect_set("city_id")).alias("children"))
    cities = admin.groupBy("city_id").agg(F.array_sort(F.collect_set("county_id")).alias("children"))
    out = (provs.select(F.lit("province").alias("level"), F.col("prov_id").alias("parent_id"), "children")
           .unionByName(cities.select(F.lit("city").alias("level"), F.col("city_id").alias("parent_id"), "children")))
    return out.withColumn("n_children", F.size("children").cast("int"))


def region_name_lookup(admin: DataFrame) -> DataFrame:
    """Each distinct region name with its greatest code, that code's level and the code count."""
    pairs = admin.select(F.inline(F.array(
        F.struct(F.col("prov_name").alias("name"), F.col("prov_id").alias("code"), F.lit("province").alias("level")),
        F.struct(F.col("city_name").alias("name"), F.col("city_id").alias("code"), F.lit("city").alias("level")),
        F.struct(F.col("county_name").alias("name"), F.col("county_id").alias("code"), F.lit("county").alias("level")))))
    agg = pairs.groupBy("name").agg(F.max(F.struct("code", "level")).alias("top"),
                                    F.countDistinct("code").cast("int").alias("n_codes"))
    return agg.select("name", F.col("top.code").alias("code"), F.col("top.level").alias("level"), "n_codes")


def region_names(admin_codes: DataFrame) -> DataFrame:
    """``level, code, name`` of every region: the name on the last line of the list with its code."""
    each = F.inline(F.array(*[
        F.struct(F.lit(level).alias("level"), F.col(f"{column}_id").alias("code"), F.col(f"{column}_name").alias("name"))
        for level, column in (("province", "prov"), ("city", "city"), ("county", "county"))]))
    return clean_fields(admin_codes).select("line_no", each).groupBy("level", "code").agg(F.max_by("name", "line_no").alias("name"))


def named_indicators(flows: DataFrame, names: DataFrame) -> DataFrame:
    """Indicator rows (``day_id, level, region_id, dimension, label, flow``) with the names of their codes.

    Regions, and the labels that are counties, get their name from ``names``; a code that it
    lacks has none. Other labels are their own name.
    """
    regions = F.broadcast(names.toDF("level", "region_id", "region_name"))
    counties = F.broadcast(names.where("level = 'county'").select(F.col("code").alias("_county"), F.col("name").alias("_county_name")))
    of_county = F.col("dimension").isin("resi_county_id", "source_county_id")
    return (flows.join(regions, ["level", "region_id"], "left")
            .join(counties, F.when(of_county, F.col("label")) == F.col("_county"), "left")
            .select("day_id", "level", "region_id", "region_name", "dimension", "label",
                    F.when(of_county, F.col("_county_name")).otherwise(F.col("label")).alias("label_name"), "flow"))


# ---------------------------------------------------------------- DuckDB oracle SQL

def _sql():
    from staytrace.operators.indicators import CITY_INDICATORS_SQL, PROVINCE_INDICATORS_SQL
    from staytrace.oracle_sql import with_ctes
    from staytrace.sources.admin import ADMIN_SQL_CTE
    out = {}
    out["admin_children"] = with_ctes(ADMIN_SQL_CTE, body="""
SELECT 'province' AS level, prov_id AS parent_id, list_sort(list(DISTINCT city_id)) AS children,
       CAST(count(DISTINCT city_id) AS INTEGER) AS n_children FROM admin GROUP BY prov_id
UNION ALL
SELECT 'city', city_id, list_sort(list(DISTINCT county_id)), CAST(count(DISTINCT county_id) AS INTEGER)
FROM admin GROUP BY city_id""")
    out["region_name_lookup"] = with_ctes(ADMIN_SQL_CTE, body="""
SELECT name, max(code) AS code, arg_max(level, code) AS level, CAST(count(DISTINCT code) AS INTEGER) AS n_codes FROM (
  SELECT prov_name AS name, prov_id AS code, 'province' AS level FROM admin
  UNION ALL SELECT city_name, city_id, 'city' FROM admin
  UNION ALL SELECT county_name, county_id, 'county' FROM admin) GROUP BY name""")
    out["named_indicators"] = with_ctes(ADMIN_SQL_CTE, body=f"""
, names AS (SELECT level, code, arg_max(name, line_no) AS name FROM (
  SELECT 'province' AS level, prov_id AS code, prov_name AS name, line_no FROM admin_ranked
  UNION ALL SELECT 'city', city_id, city_name, line_no FROM admin_ranked
  UNION ALL SELECT 'county', county_id, county_name, line_no FROM admin_ranked) GROUP BY level, code),
flows AS (
  SELECT day_id, 'city' AS level, d_city_id AS region_id, dimension, label, flow FROM ({CITY_INDICATORS_SQL})
  UNION ALL SELECT day_id, 'province', d_province_id, dimension, label, flow FROM ({PROVINCE_INDICATORS_SQL}))
SELECT day_id, f.level, region_id, r.name AS region_name, dimension, label,
       CASE WHEN dimension IN ('resi_county_id', 'source_county_id') THEN c.name ELSE label END AS label_name, flow
FROM flows f LEFT JOIN names r ON r.level = f.level AND r.code = region_id
LEFT JOIN names c ON c.level = 'county' AND c.code = label""")
    return out


ORACLE_SQL = _sql()
