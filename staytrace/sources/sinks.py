"""Sinks: day tables in Parquet, their registration for SQL, and the indicator hash store.

A rerun replaces exactly the days it computed, also those that now have no rows, and in one
step: until all its rows are stored, readers see the old ones.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from typing import Any

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_STORE_DB = 1
DAY_RECORD = "day_id string, version long, run string, has_rows boolean, schema string"


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the cluster's shared checkpoint directory (``spark.checkpoint.dir``).

    Raises when the session names none: on a cluster a machine-local folder would not be
    visible to every executor.
    """
    base = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder")
    return "/".join([base.rstrip("/"), *parts])


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage with a reliable checkpoint in ``spark.checkpoint.dir``.

    The rows are persisted first, so writing the checkpoint reads them back instead of
    computing the whole plan a second time; the persisted copy is released afterwards.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def _file_system(spark: SparkSession, path: str) -> tuple:
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever storage its scheme names."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    files, place = _file_system(spark, path)
    return [f.getPath().getName() for f in files.listStatus(place) if f.isDirectory()] if files.exists(place) else []


def _day_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Which run holds each day of the table at ``path``; None if nothing is stored there."""
    return spark.read.schema(DAY_RECORD).parquet(f"{path}/days") if path_exists(spark, f"{path}/days") else None


def stored_days(spark: SparkSession, path: str) -> dict[str, Row]:
    """Day key -> record of the run whose rows are current. One row per day of the calendar."""
    records = _day_records(spark, path)
    if records is None:
        return {}
    current = records.groupBy("day_id").agg(F.max(F.struct("version", "run", "has_rows", "schema")).alias("r"))
    return {row["day_id"]: row["r"] for row in current.collect()}


def _day_folder(path: str, day: str, run: str) -> str:
    return f"{path}/rows/run={run}/day_id={day}"


def read_day_table(spark: SparkSession, path: str, day_ids: Iterable[str] | None = None) -> DataFrame:
    """The current rows of a day table, of all days or of ``day_ids``; only those days' folders are read."""
    days = stored_days(spark, path)
    if not days:
        raise FileNotFoundError(f"no day table is stored at {path}")
    schema = T.StructType.fromJson(json.loads(max(days.values())["schema"]))
    wanted = days if day_ids is None else set(day_ids)
    folders = [_day_folder(path, d, r["run"]) for d, r in sorted(days.items()) if d in wanted and r["has_rows"]]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{path}/rows").parquet(*folders).select(*schema.names)


def write_day_partitions(df: DataFrame, path: str, day_ids: Iterable[str]) -> DataFrame:
    """Replace the days ``day_ids`` of the table at ``path`` with the rows of ``df``.

    The rows go to a folder of this run. One small file then names that run for all its
    days, those without rows too, so readers see either all the old days or all the new
    ones, and a write that fails changes nothing. Replaced folders stay for readers that
    have begun; the storage's own cleaning may remove them. Two runs must not write the
    same day at once. Returns the stored rows of those days.
    """
    spark = df.sparkSession
    days, run = sorted(set(day_ids)), uuid.uuid4().hex
    if not days:
        return df.limit(0)
    version = max((r["version"] for r in stored_days(spark, path).values()), default=0) + 1
    written = Observation()
    (df.where(F.col("day_id").isin(days)).observe(written, F.collect_set("day_id").alias("days"))
     .write.partitionBy("day_id").parquet(f"{path}/rows/run={run}"))
    with_rows = set(written.get["days"])
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema.fields]).json()
    (spark.createDataFrame([(d, version, run, d in with_rows, schema) for d in days], DAY_RECORD)
     .coalesce(1).write.mode("append").parquet(f"{path}/days"))
    return read_day_table(spark, path, days)


def register_day_table(spark: SparkSession, name: str, path: str, day_ids: Iterable[str]) -> None:
    """Expose a day table to SQL as table ``name`` and point the given days at their current rows.

    No table is ever dropped: if ``name`` belongs to anything but this folder, an error is raised.
    """
    location = f"{path}/rows"
    if spark.catalog.tableExists(name):
        found = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if found.get("Location", "").rstrip("/").removeprefix("file:") != location.removeprefix("file:"):
            raise ValueError(f"{name} is already the name of another table; it is left as it is")
    else:
        schema = read_day_table(spark, path, []).schema
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet PARTITIONED BY (day_id) LOCATION '{location}'")
    current = stored_days(spark, path)
    for day in sorted(set(day_ids)):
        folder = _day_folder(path, day, current[day]["run"])
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION (day_id='{day}') LOCATION '{folder}'")
        spark.sql(f"ALTER TABLE {name} PARTITION (day_id='{day}') SET LOCATION '{folder}'")


class ParquetHashStore:
    """A file-backed hash store of (db, key, field, value) rows, kept by day.

    ``upsert`` replaces the given (key, field) values and leaves every other field as it
    was, as a hash-set into a key-value store would. Keys end with their day, so an upsert
    merges and rewrites just the days that it brings fields of.
    """

    SCHEMA = "db int, key string, field string, value string"

    def __init__(self, spark: SparkSession, path: str, db: int = HASH_STORE_DB, key_prefix: str = ""):
        self.spark = spark
        self.path = path
        self.db = db
        self.key_prefix = key_prefix

    def read(self, day_ids: Iterable[str] | None = None) -> DataFrame:
        """The stored fields, of all days or of ``day_ids``."""
        if not stored_days(self.spark, self.path):
            return self.spark.createDataFrame([], self.SCHEMA)
        return read_day_table(self.spark, self.path, day_ids).drop("day_id")

    def upsert(self, packed: DataFrame) -> None:
        day = F.right("key", F.lit(8))
        updates = packed.select(F.lit(self.db).alias("db"), F.concat(F.lit(self.key_prefix), F.col("key")).alias("key"), "field", "value")
        days = [r[0] for r in updates.select(day).distinct().collect()]
        kept = self.read(days).join(updates, ["db", "key", "field"], "left_anti")
        merged = kept.unionByName(updates).withColumn("day_id", day)
        write_day_partitions(merged.hint("rebalance", F.col("day_id")), self.path, days)


def publish_levels(store: Any, packed: DataFrame) -> None:
    """Upsert the fields of both levels.

    Tourists in no known region have the same key at both levels; the province's value is the
    one that is published.
    """
    store.upsert(packed.groupBy("key", "field").agg(F.max_by("value", "level").alias("value")))


class ClientHashStore:
    """Publishes packed fields through a key-value client, one connection per partition.

    ``client_factory()`` must return an object with ``hset(key, mapping=...)`` and
    ``close()``; fields are sent in batches and every connection is closed, also on
    failure. Upsert semantics: fields of keys absent from this publish are untouched.
    """

    def __init__(self, client_factory: Callable[[], Any], key_prefix: str = "", batch: int = 500):
        self.client_factory = client_factory
        self.key_prefix = key_prefix
        self.batch = batch

    def upsert(self, packed: DataFrame) -> None:
        factory, prefix, batch = self.client_factory, self.key_prefix, self.batch

        def publish(rows):
            client = factory()
            try:
                pending: dict[str, dict[str, str]] = {}
                n = 0
                for r in rows:
                    pending.setdefault(prefix + r["key"], {})[r["field"]] = r["value"]
                    n += 1
                    if n >= batch:
                        for k, m in pending.items():
                            client.hset(k, mapping=m)
                        pending, n = {}, 0
                for k, m in pending.items():
                    client.hset(k, mapping=m)
            finally:
                client.close()

        packed.select("key", "field", "value").foreachPartition(publish)


def redis_client_factory(host: str, port: int = 6379, db: int = HASH_STORE_DB, **kwargs: Any) -> Callable[[], Any]:
    """Factory of Redis clients for ``ClientHashStore`` (needs the ``redis`` package on executors)."""

    def make():
        import redis  # imported on the executor; optional dependency
        return redis.Redis(host=host, port=port, db=db, **kwargs)

    return make
