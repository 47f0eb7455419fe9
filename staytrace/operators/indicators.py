"""Tourist indicators: counts per region and day by the eight published breakdowns.

All eight breakdowns come from one pass over one shared input: each tourist row is
expanded into (dimension, label) pairs with ``inline`` and a single ``groupBy().count()``
runs with partial aggregation before its shuffle, instead of eight separate jobs over a
cached join. Counts are of tourist rows, not distinct subscribers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staytrace.functions.labels import label_text, packed_pair
from staytrace.functions.times import month_of_day
from staytrace.operators.tourists import REGION_COLUMNS

# Published breakdowns: dimension name -> column its label comes from (None: the total).
DIMENSIONS = {
    "flow": None,
    "gender": "gender",
    "age": "age",
    "resi_county_id": "resi_county_id",
    "trmnl_brand": "trmnl_brand",
    "conpot": "conpot",
    "source_county_id": "source_county_id",
    "d_stay_time": "d_stay_time",
}
PROFILE_BREAKDOWN_COLUMNS = ("gender", "age", "number_attr", "trmnl_brand", "trmnl_price", "packg", "conpot",
                             "resi_grid_id", "resi_county_id")


def tourists_with_profile(tourists: DataFrame, profiles_usable: DataFrame,
                          columns: tuple[str, ...] = PROFILE_BREAKDOWN_COLUMNS) -> DataFrame:
    """Inner join of tourist rows to the usable profile of the day's month."""
    p = profiles_usable.select("mdn", "month_id", *columns)
    t = tourists.withColumn("month_id", month_of_day(F.col("day_id")))
    return t.join(p, ["mdn", "month_id"], "inner")


def profiles_of_tourists(tourists: DataFrame, profiles: DataFrame, month_id: str | None = None) -> DataFrame:
    """Usable profiles restricted to the subscribers (and months) that appear as tourists.

    The raw snapshot rows are semi-joined to the tourists' (mdn, month) keys before the
    usable-row check, so a monthly snapshot as large as the subscriber base is reduced to
    the tourists' rows first; all rows of a kept key stay, so conflicts are still found.
    """
    month = F.lit(month_id) if month_id else month_of_day(F.col("day_id"))
    keys = tourists.select("mdn", month.alias("month_id")).distinct()
    from staytrace.sources.profiles import usable_profiles
    return usable_profiles(profiles.join(keys, ["mdn", "month_id"], "left_semi"), PROFILE_BREAKDOWN_COLUMNS)


def breakdown_counts(joined: DataFrame, region: str, dimensions: dict[str, str | None] = DIMENSIONS) -> DataFrame:
    """Long table (day_id, region, dimension, label, flow) for several breakdowns at once."""
    pairs = F.array(*[
        F.struct(F.lit(name).alias("dimension"),
                 (F.lit(None).cast("string") if col is None else label_text(F.col(col))).alias("label"))
        for name, col in dimensions.items()])
    return (joined.select("day_id", region, F.inline(pairs))
            .groupBy("day_id", region, "dimension", "label")
            .agg(F.count(F.lit(1)).alias("flow")))


def region_indicators(tourists: DataFrame, profiles_usable: DataFrame, level: str) -> DataFrame:
    """The eight breakdowns of tourists at ``level`` ('city' or 'province')."""
    region = REGION_COLUMNS[level]
    return breakdown_counts(tourists_with_profile(tourists, profiles_usable), region)


def pack_indicators(flows: DataFrame, level: str) -> DataFrame:
    """One hash field per region-day and dimension.

    key = region code followed by day_id (a null region is the text ``null``); field =
    ``flow`` or ``<dimension>_flow``; value = ``label:count`` pairs sorted as strings and
    joined by ``|`` (a null label packs as its bare count, so the total is a bare count).
    """
    region = REGION_COLUMNS[level]
    packed = (flows.select("day_id", region, "dimension", packed_pair(F.col("label"), F.col("flow")).alias("pair"))
              .groupBy("day_id", region, "dimension")
              .agg(F.array_join(F.array_sort(F.collect_list("pair")), "|").alias("value")))
    return packed.select(
        F.lit(level).alias("level"),
        F.concat(F.coalesce(F.col(region), F.lit("null")), F.col("day_id")).alias("key"),
        F.when(F.col("dimension") == "flow", F.lit("flow")).otherwise(F.concat(F.col("dimension"), F.lit("_flow"))).alias("field"),
        "value")


def _indicators_sql(tourists_sql: str, region: str) -> str:
    from staytrace.sources.profiles import USABLE_PROFILES_SQL_CTE
    labels = {"gender": "gender", "age": "CAST(age AS VARCHAR)", "resi_county_id": "resi_county_id",
              "trmnl_brand": "trmnl_brand", "conpot": "conpot", "source_county_id": "source_county_id",
              "d_stay_time": "CAST(d_stay_time AS VARCHAR)"}
    parts = [f"SELECT day_id, {region}, 'flow' AS dimension, CAST(NULL AS VARCHAR) AS label, count(*) AS flow "
             f"FROM tp GROUP BY ALL"]
    parts += [f"SELECT day_id, {region}, '{dim}' AS dimension, {expr} AS label, count(*) AS flow FROM tp GROUP BY ALL"
              for dim, expr in labels.items()]
    union = "\nUNION ALL\n".join(parts)
    return f"""
WITH {USABLE_PROFILES_SQL_CTE},
tourists AS ({tourists_sql}),
tp AS (
    SELECT t.day_id, t.{region}, t.source_county_id, t.d_stay_time, p.gender, p.age, p.resi_county_id,
           p.trmnl_brand, p.conpot
    FROM tourists t JOIN usable_profiles p ON p.mdn = t.mdn AND p.month_id = substr(t.day_id, 1, 6)
)
SELECT day_id, {region}, dimension, label, CAST(flow AS BIGINT) AS flow FROM (
{union}
)
"""


def _packed_sql(level: str, indicators_sql: str, region: str) -> str:
    return f"""
WITH flows AS ({indicators_sql})
SELECT '{level}' AS level, coalesce({region}, 'null') || day_id AS key,
       CASE WHEN dimension = 'flow' THEN 'flow' ELSE dimension || '_flow' END AS field,
       array_to_string(list_sort(list(CASE WHEN label IS NULL THEN CAST(flow AS VARCHAR)
                                           ELSE label || ':' || CAST(flow AS VARCHAR) END)), '|') AS value
FROM flows GROUP BY ALL
"""


def _build_sql():
    from staytrace.operators.tourists import CITY_TOURISTS_SQL, PROVINCE_TOURISTS_SQL
    city = _indicators_sql(CITY_TOURISTS_SQL, "d_city_id")
    prov = _indicators_sql(PROVINCE_TOURISTS_SQL, "d_province_id")
    packed = ("SELECT * FROM (" + _packed_sql("city", city, "d_city_id") + ") UNION ALL SELECT * FROM ("
              + _packed_sql("province", prov, "d_province_id") + ")")
    return city, prov, packed


# DuckDB SQL stating the indicators and their packed hash fields (oracle for tests).
CITY_INDICATORS_SQL, PROVINCE_INDICATORS_SQL, PACKED_INDICATORS_SQL = _build_sql()
