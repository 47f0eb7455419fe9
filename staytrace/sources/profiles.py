"""Monthly subscriber profile snapshots.

A snapshot may repeat a row or hold two differing rows for one subscriber. Joining such
a snapshot would multiply minutes and counts, so every job joins only *usable*
profiles: the single distinct row of a (mdn, month_id). Both the usable rows and the
conflict report come from one aggregate keyed by (mdn, month_id), with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PROFILE_COLUMNS = ("mdn", "month_id", "name", "gender", "age", "id_number", "number_attr", "trmnl_brand",
                   "trmnl_price", "packg", "conpot", "resi_grid_id", "resi_county_id")
ATTRIBUTE_COLUMNS = ("gender", "age", "number_attr", "trmnl_brand", "trmnl_price", "packg", "conpot",
                     "resi_grid_id", "resi_county_id")
_VALUE_COLUMNS = tuple(c for c in PROFILE_COLUMNS if c not in ("mdn", "month_id"))


def usable_profiles(profiles: DataFrame, columns: tuple[str, ...] = ATTRIBUTE_COLUMNS) -> DataFrame:
    """One row per (mdn, month_id) whose rows are all identical (nulls equal).

    Exact and sort-free: the snapshot is hash-partitioned once on (mdn, month_id); the
    distinct rows and the number of distinct rows per key are hash aggregates that reuse
    that partitioning, and a shuffled hash join on the same keys keeps the keys with a
    single distinct row. Conflicting keys are dropped. Only ``columns`` (plus the key) are
    returned, but all 13 columns decide the conflict.
    """
    keyed = profiles.select("mdn", "month_id", *_VALUE_COLUMNS).repartition("mdn", "month_id")
    distinct_rows = keyed.groupBy("mdn", "month_id", *_VALUE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    single = (distinct_rows.groupBy("mdn", "month_id").agg(F.count(F.lit(1)).alias("_distinct"))
              .where(F.col("_distinct") == 1).select("mdn", "month_id"))
    return distinct_rows.join(single.hint("shuffle_hash"), ["mdn", "month_id"], "left_semi").select(
        "mdn", "month_id", *columns)


def profile_conflicts(profiles: DataFrame) -> DataFrame:
    """(mdn, month_id) keys with more than one row: row count, distinct rows, conflict."""
    row = F.struct(*_VALUE_COLUMNS)
    per_row = profiles.groupBy("mdn", "month_id", row.alias("row")).agg(F.count(F.lit(1)).alias("n"))
    per_key = per_row.groupBy("mdn", "month_id").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return (per_key.where(F.col("n_rows") > 1)
            .select("mdn", "month_id", F.col("n_rows").cast("long"), F.col("n_distinct").cast("long"),
                    (F.col("n_distinct") > 1).alias("conflict")))


# DuckDB SQL CTE stating which profile rows are usable (oracle for tests).
USABLE_PROFILES_SQL_CTE = r"""
profile_distinct AS (SELECT DISTINCT * FROM profiles),
profile_keys AS (
    SELECT mdn, month_id, count(*) AS n_distinct FROM profile_distinct GROUP BY mdn, month_id
),
usable_profiles AS (
    SELECT d.* FROM profile_distinct d JOIN profile_keys k USING (mdn, month_id) WHERE k.n_distinct = 1
)
"""
PROFILE_CONFLICTS_SQL = r"""
WITH per_key AS (
    SELECT mdn, month_id, count(*) AS n_rows FROM profiles GROUP BY mdn, month_id HAVING count(*) > 1
), per_distinct AS (
    SELECT mdn, month_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM profiles) GROUP BY mdn, month_id
)
SELECT k.mdn, k.month_id, CAST(k.n_rows AS BIGINT) AS n_rows, CAST(d.n_distinct AS BIGINT) AS n_distinct,
       d.n_distinct > 1 AS conflict
FROM per_key k JOIN per_distinct d USING (mdn, month_id)
"""


def read_profiles(spark, path: str, month_id: str | None = None) -> DataFrame:
    """Read profile snapshots (Parquet); with ``month_id`` only that snapshot is scanned.

    The month is independent of the day being processed; on a table partitioned by
    ``month_id`` the filter prunes to one partition.
    """
    df = spark.read.parquet(path)
    return df.where(F.col("month_id") == month_id) if month_id else df
