"""The input tables: reading them from a folder, and declaring them as lasting SQL tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.sources.feeds import FEED_FIELDS, FEEDS, strip_carriage_return

TABLE_NAMES = ("feed_lines", "profiles", "admin_codes", "sectors", "grid_tags", "scenic_areas", "scenic_cells")
#: Declared tables with partitions, and the column that these go by.
PARTITIONED = {**{feed: "day_id" for feed in FEEDS}, "profiles": "month_id"}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as Parquet under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def feed_fields(feed_lines: DataFrame) -> DataFrame:
    """Feed lines with their ten fields as text, short lines included; what comes after the tenth is left out."""
    fields = F.split(strip_carriage_return(F.col("line")), "\t", -1)
    return feed_lines.select("feed", fields.alias("f"), "day_id").select("feed", *[F.get("f", i).alias(n) for i, n in enumerate(FEED_FIELDS)], "day_id")


def _create(spark: SparkSession, name: str, rows: DataFrame, location: str, partition: str | None = None) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    by = f"PARTITIONED BY ({partition})" if partition else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {by} LOCATION '{location}'")


def _add_partitions(spark: SparkSession, rows: DataFrame, names: dict[str, str], location: str, by: list[str]) -> None:
    """Store the partitions of ``rows`` that the catalogue doesn't know yet, then name their folders there.

    ``by`` holds the column that tells tables apart and the tables' partition column. All
    partitions are written in one pass to a folder of this run. They become visible when they
    are named, so a run that fails before leaves the tables as they were.
    """
    table, partition = by
    known = [(key, r[0].split("=", 1)[1]) for key, name in names.items() for r in spark.sql(f"SHOW PARTITIONS {name}").collect()]
    seen = rows.where(F.col(table).isin(list(names))).select(*by).distinct().collect()
    new = sorted({tuple(r) for r in seen} - set(known))
    if not new:
        return
    run = f"{location}/run={uuid.uuid4().hex}"
    wanted = F.broadcast(spark.createDataFrame(new, ", ".join(f"{c} string" for c in by)))
    rows.join(wanted, by, "left_semi").write.partitionBy(*by).parquet(run)
    for key, name in names.items():
        parts = " ".join(f"PARTITION ({partition}='{p}') LOCATION '{run}/{table}={key}/{partition}={p}'" for k, p in new if k == key)
        if parts:
            spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {parts}")


def declare_tables(spark: SparkSession, root: str, location: str, database: str) -> None:
    """Declare the inputs under ``root`` as SQL tables of ``database``, with typed columns and partitions.

    Each feed becomes a table of its ten text fields by day, and profiles are kept by month; both
    lie under ``location``. The other tables are declared over the files in ``root``. Later calls
    only add days and months that were delivered since. Tables last as long as the session's
    catalogue does: with a metastore, other sessions and tools find them by name.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}/database'")
    feeds = feed_fields(read_table(spark, root, "feed_lines"))
    profiles = read_table(spark, root, "profiles").withColumn("table_name", F.lit("profiles"))
    names = {name: f"{database}.{name}" for name in PARTITIONED}
    for name, partition in PARTITIONED.items():
        rows = profiles.drop("table_name") if name == "profiles" else feeds.drop("feed")
        _create(spark, names[name], rows, f"{location}/{name}", partition)
    _add_partitions(spark, feeds, {f: names[f] for f in FEEDS}, f"{location}/feed_rows", ["feed", "day_id"])
    _add_partitions(spark, profiles, {"profiles": names["profiles"]}, f"{location}/profile_rows", ["table_name", "month_id"])
    for name in TABLE_NAMES:
        if name not in ("feed_lines", "profiles"):
            _create(spark, f"{database}.{name}", read_table(spark, root, name), f"{root}/{name}.parquet")


def describe_tables(spark: SparkSession, database: str) -> DataFrame:
    """What the declared tables hold: one row per table, partition and column, with how often it is filled."""
    described = None
    for name in sorted({*TABLE_NAMES, *PARTITIONED} - {"feed_lines"}):
        table, partition = spark.table(f"{database}.{name}"), PARTITIONED.get(name)
        columns = [f for f in table.schema.fields if f.name != partition]
        filled = [F.count(F.when(F.col(f.name).isNotNull() & (F.col(f.name).cast("string") != ""), 1)) for f in columns]
        counts = table.groupBy((F.col(partition) if partition else F.lit(None)).cast("string").alias("partition_id")).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"), n.alias("filled"))
                      for f, n in zip(columns, filled)]).alias("columns"))
        rows = counts.select(F.lit(name).alias("table_name"), "partition_id", "n_rows", F.inline("columns"))
        described = rows if described is None else described.unionByName(rows)
    return described.select("table_name", "partition_id", "column_name", "column_type", "n_rows", "filled")
