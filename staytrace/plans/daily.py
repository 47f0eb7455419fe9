"""The daily tourism chain as one dataflow, and a resumable backfill over many days.

``run_days`` takes raw feed lines to published indicators for a set of days:

1. classify the day's lines once; write positions and quarantined rejects per day;
2. reduce the same parse to stay points; write them per day;
3. join stay points to usable profiles once and derive city and province tourists;
   write both per day;
4. count the eight breakdowns per level from the stored tourists, pack them into hash
   fields and upsert them into the indicator store.

Later stages read back what was stored, which cuts lineage, and a rerun of a day replaces
exactly that day. ``store_positions``, ``store_stay_points`` and ``store_tourists`` are the
single steps. ``backfill`` runs days in order
and records each finished day durably, so a restart skips finished days and redoes the
unfinished one from the start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.operators import indicators as ind
from staytrace.operators import stays as stays_op
from staytrace.operators import tourists as tourists_op
from staytrace.sources import admin as admin_src
from staytrace.sources import feeds
from staytrace.sources import profiles as profiles_src
from staytrace.sources.sinks import (ParquetHashStore, checkpointed, path_exists, publish_levels, read_day_table,
                                    register_day_table, stored_days, write_day_partitions)


@dataclass(frozen=True)
class Warehouse:
    """Folder layout of the chain's day-partitioned tables under one root."""

    root: str

    @property
    def positions(self) -> str:
        return f"{self.root}/positions"

    @property
    def rejects(self) -> str:
        return f"{self.root}/feed_line_rejects"

    @property
    def stay_points(self) -> str:
        return f"{self.root}/stay_points"

    @property
    def city_tourists(self) -> str:
        return f"{self.root}/city_tourists"

    @property
    def province_tourists(self) -> str:
        return f"{self.root}/province_tourists"

    @property
    def current_profiles(self) -> str:
        return f"{self.root}/current_profiles"

    @property
    def profile_history(self) -> str:
        return f"{self.root}/profile_history"

    @property
    def store(self) -> str:
        return f"{self.root}/indicator_store"

    @property
    def finished(self) -> str:
        return f"{self.root}/finished_days"


def delivered_days(feed_lines: DataFrame) -> list[str]:
    """Sorted distinct day keys of the feed lines (a calendar-sized list)."""
    return sorted(r[0] for r in feed_lines.select("day_id").distinct().collect())


def _store_day_table(df: DataFrame, path: str, days: list[str], name: str | None) -> DataFrame:
    stored = write_day_partitions(df, path, days)
    if name:
        register_day_table(df.sparkSession, name, path, days)
    return stored


def _by_day(df: DataFrame) -> DataFrame:
    """Rows gathered by day after a shuffle, so that not every task writes a file for every day."""
    return df.hint("rebalance", F.col("day_id"))


def store_positions(classified: DataFrame, warehouse: Warehouse, days: list[str],
                    prefix: str | None = "") -> DataFrame:
    """Write the days' positions and quarantined rejects. A ``prefix`` of None registers no table."""
    _store_day_table(feeds.rejects_from(classified), warehouse.rejects, days, _name(prefix, "feed_line_rejects"))
    return _store_day_table(feeds.positions_from(classified), warehouse.positions, days, _name(prefix, "positions"))


def store_stay_points(usable: DataFrame, warehouse: Warehouse, days: list[str], prefix: str | None = "") -> DataFrame:
    """Write the days' stay points, from usable lines or stored positions."""
    return _store_day_table(_by_day(stays_op.stay_points(usable)), warehouse.stay_points, days,
                            _name(prefix, "stay_points"))


def store_tourists(tourists: DataFrame, level: str, warehouse: Warehouse, days: list[str],
                   prefix: str | None = "") -> DataFrame:
    """Write the days' tourists of ``level`` (``city`` or ``province``)."""
    path = {"city": warehouse.city_tourists, "province": warehouse.province_tourists}[level]
    return _store_day_table(_by_day(tourists), path, days, _name(prefix, f"{level}_tourists"))


def _name(prefix: str | None, table: str) -> str | None:
    return None if prefix is None else prefix + table


def run_days(spark: SparkSession, feed_lines: DataFrame, profiles: DataFrame, admin_codes: DataFrame,
             warehouse: Warehouse, day_ids: Iterable[str] | None = None, month_id: str | None = None,
             store=None, table_prefix: str | None = "", usable_profiles: DataFrame | None = None) -> DataFrame:
    """Run the whole chain for ``day_ids`` (default: every delivered day).

    ``admin_codes`` is the raw code list (with ``line_no``) or an already cleaned one.

    Returns the packed indicator rows (level, key, field, value) of both levels for those
    days, as upserted into ``store`` (default: a file-backed store in the warehouse). The day
    tables are exposed to SQL as ``<table_prefix><name>``, or not at all if that is None; a
    prefix may name a database (``tourism.``). ``usable_profiles`` may be passed in when
    several runs share the same months (the backfill computes them once).
    """
    days = sorted(set(day_ids)) if day_ids is not None else delivered_days(feed_lines)
    store = store or ParquetHashStore(spark, warehouse.store)
    # Positions, rejects and stay points come from one parse; keep it (spilling to disk if
    # needed) rather than parsing the days' lines three times.
    lines = feed_lines.where(F.col("day_id").isin(days))
    classified = feeds.classify_feed_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    store_positions(classified, warehouse, days, table_prefix)
    stays = store_stay_points(feeds.usable_from(classified), warehouse, days, table_prefix)
    classified.unpersist()

    # The code list is a small dimension: clean it once per run and keep it for both levels.
    admin = admin_codes if _is_clean_admin(admin_codes) else admin_src.load_admin_codes(admin_codes).cache()
    # Only the months this run needs; a partitioned snapshot table prunes to them.
    months = sorted({month_id} if month_id else {d[:6] for d in days})
    run_profiles = profiles.where(F.col("month_id").isin(months))
    if usable_profiles is None:
        usable_profiles = profiles_src.usable_profiles(run_profiles)
    # One stay-profile join feeds both levels; keep it rather than joining twice.
    joined = tourists_op.stays_with_home(stays, usable_profiles, month_id).persist(StorageLevel.MEMORY_AND_DISK)
    city = store_tourists(tourists_op.tourists_from_joined(joined, admin, "city"), "city", warehouse, days, table_prefix)
    province = store_tourists(tourists_op.tourists_from_joined(joined, admin, "province"), "province", warehouse, days, table_prefix)
    joined.unpersist()
    packed = checkpointed(packed_indicators(city, province, run_profiles, month_id))
    publish_levels(store, packed)
    return packed


def _is_clean_admin(df: DataFrame) -> bool:
    """True for an already cleaned code list (no ``line_no`` column)."""
    return "line_no" not in df.columns


def packed_indicators(city: DataFrame, province: DataFrame, profiles: DataFrame,
                      month_id: str | None = None) -> DataFrame:
    """Hash fields of both levels from stored city and province tourists.

    ``profiles`` are raw snapshot rows; only the tourists' rows are checked for a usable
    profile (see ``profiles_of_tourists``).
    """
    tourists_keys = city.select("day_id", "mdn").unionByName(province.select("day_id", "mdn"))
    prof = ind.profiles_of_tourists(tourists_keys, profiles, month_id)
    if month_id:
        # A fixed profile month stands in for every day's own month.
        prof = prof.drop("month_id")
        city_flows = ind.breakdown_counts(city.join(prof, "mdn"), "d_city_id")
        prov_flows = ind.breakdown_counts(province.join(prof, "mdn"), "d_province_id")
    else:
        city_flows = ind.region_indicators(city, prof, "city")
        prov_flows = ind.region_indicators(province, prof, "province")
    return ind.pack_indicators(city_flows, "city").unionByName(ind.pack_indicators(prov_flows, "province"))


def restate_month(spark: SparkSession, profiles: DataFrame, admin: DataFrame, warehouse: Warehouse, month_id: str,
                  prefix: str | None = "") -> DataFrame:
    """Recount a month's tourists with its own profile snapshot, and tell what changed.

    Until that snapshot arrives, tourists are counted with the one of the month before. Both
    counts are made from the stored stay points. The month's stored tourists are replaced by the
    new ones; other months' stay as they are. One row per day, level and region with a tourist
    in either count. Raises if there are no profiles of ``month_id`` yet.
    """
    before = (date(int(month_id[:4]), int(month_id[4:]), 1) - timedelta(days=1)).strftime("%Y%m")
    snapshots = profiles.where(F.col("month_id").isin(before, month_id))
    if snapshots.where(F.col("month_id") == month_id).isEmpty():
        raise ValueError(f"no profiles of {month_id} have arrived")
    days = sorted(d for d in stored_days(spark, warehouse.stay_points) if d.startswith(month_id))
    stays = read_day_table(spark, warehouse.stay_points, days)
    usable = checkpointed(profiles_src.usable_profiles(snapshots))
    changes = []
    for level in tourists_op.REGION_COLUMNS:
        tourists = checkpointed(tourists_op.tourists_by_snapshot(stays, usable, admin, level))
        store_tourists(tourists.where(F.col("month_id") == month_id).drop("month_id"), level, warehouse, days, prefix)
        changes.append(tourists_op.tourist_changes(tourists, level, before, month_id))
    return changes[0].unionByName(changes[1])


def finished_days(spark: SparkSession, warehouse: Warehouse) -> set[str]:
    """Days recorded as finished (all outputs written)."""
    if not path_exists(spark, warehouse.finished):
        return set()
    return {r[0] for r in spark.read.schema("day_id string, finished boolean").parquet(warehouse.finished).select("day_id").collect()}


def mark_finished(spark: SparkSession, warehouse: Warehouse, day_id: str) -> None:
    """Record ``day_id`` as finished with one small idempotent write."""
    (spark.createDataFrame([(True,)], "finished boolean")
     .write.mode("overwrite").parquet(f"{warehouse.finished}/day_id={day_id}"))


def backfill(spark: SparkSession, feed_lines: DataFrame, profiles: DataFrame, admin_codes: DataFrame,
             warehouse: Warehouse, first_day: str | None = None, last_day: str | None = None,
             store=None, stop_after: int | None = None, days_per_run: int = 1,
             table_prefix: str | None = "") -> DataFrame:
    """Process delivered days from ``first_day`` to ``last_day`` in order, resumably.

    Days run in order, ``days_per_run`` consecutive unfinished days at a time (one run
    replaces exactly its days' partitions). A day counts as finished only after all its
    outputs are written and its marker is stored; finished days are skipped on a restart
    and an interrupted run is redone from the start. ``stop_after`` stops after that many
    newly processed days (to exercise a restart). Returns tourist counts per (day, level,
    region) over the stored tourist tables for the range.
    """
    days = [d for d in delivered_days(feed_lines)
            if (first_day is None or d >= first_day) and (last_day is None or d <= last_day)]
    done = finished_days(spark, warehouse)
    todo = [d for d in days if d not in done]
    usable = None
    admin = admin_src.load_admin_codes(admin_codes).cache()
    if todo:
        # Usable profiles of every month in the range, computed once and checkpointed for
        # all the days (a monthly snapshot is as large as the subscriber base).
        months = sorted({d[:6] for d in todo})
        usable = checkpointed(profiles_src.usable_profiles(profiles.where(F.col("month_id").isin(months))))
    if stop_after is not None:
        todo = todo[:stop_after]
    step = max(1, days_per_run)
    for k in range(0, len(todo), step):
        batch = todo[k:k + step]
        run_days(spark, feed_lines, profiles, admin, warehouse, batch, store=store, table_prefix=table_prefix,
                 usable_profiles=usable)
        for d in batch:
            mark_finished(spark, warehouse, d)
    return stored_tourist_counts(spark, warehouse, days)


def stored_tourist_counts(spark: SparkSession, warehouse: Warehouse, days: list[str]) -> DataFrame:
    """Tourist rows per (day, level, region) in the stored tourist tables."""
    city = read_day_table(spark, warehouse.city_tourists, days)
    prov = read_day_table(spark, warehouse.province_tourists, days)
    c = city.groupBy("day_id", F.col("d_city_id").alias("region_id")).agg(F.count(F.lit(1)).alias("tourists"))
    p = prov.groupBy("day_id", F.col("d_province_id").alias("region_id")).agg(F.count(F.lit(1)).alias("tourists"))
    return (c.select("day_id", F.lit("city").alias("level"), "region_id", "tourists")
            .unionByName(p.select("day_id", F.lit("province").alias("level"), "region_id", "tourists")))


def merge_months(profiles: DataFrame, path: str, merge: Callable[[DataFrame, DataFrame | None], DataFrame],
                 month_ids: Iterable[str] | None = None) -> DataFrame:
    """Merge monthly profile snapshots in order into the table at ``path``, and return it as it is then.

    ``merge`` takes a month's usable profiles and the table before it. The table's state after
    each month is stored under that month, so a stopped run goes on where it was. By default
    the months that have no state yet are merged. Merging a month again starts from the state
    before it and repeats the later months, whose snapshots ``profiles`` must then hold too.
    """
    spark = profiles.sparkSession
    delivered = {r["month_id"] for r in profiles.select("month_id").where("month_id is not null").distinct().collect()}
    states = set(stored_days(spark, path))
    wanted = delivered - states if month_ids is None else set(month_ids)
    months = sorted(m for m in wanted | delivered | states if wanted and m >= min(wanted))
    if missing := set(months) - delivered:
        raise ValueError(f"no profiles of {sorted(missing)} to merge")
    for month in months:
        earlier = [m for m in states if m < month]
        before = read_day_table(spark, path, [max(earlier)]).drop("day_id") if earlier else None
        merged = merge(profiles_src.usable_profiles(profiles.where(F.col("month_id") == month)), before)
        write_day_partitions(merged.withColumn("day_id", F.lit(month)), path, [month])
        states.add(month)
    if not states:
        return merge(profiles_src.usable_profiles(profiles), None)
    return read_day_table(spark, path, [max(states)]).drop("day_id")
