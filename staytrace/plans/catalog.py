"""Named jobs over an input folder.

Each function takes a ``SparkSession`` and the folder holding the input tables
(``feed_lines``, ``profiles``, ``admin_codes``, ``sectors``, ``grid_tags``,
``scenic_areas``, ``scenic_cells`` as Parquet) and returns the job's result as a lazy
DataFrame. Jobs whose duty includes writing a table write it under the session's shared
checkpoint folder and return what they stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staytrace.functions.grid import DEFAULT_LEVEL
from staytrace.operators import breakdowns as bd
from staytrace.operators import graph as graph_op
from staytrace.operators import indicators as ind
from staytrace.operators import models as models_op
from staytrace.operators import moves as moves_op
from staytrace.operators import periods as periods_op
from staytrace.operators import positions as positions_op
from staytrace.operators import profile_history as history_op
from staytrace.operators import quality as quality_op
from staytrace.operators import regions as regions_op
from staytrace.operators import scenic as scenic_op
from staytrace.operators import sightings as sightings_op
from staytrace.operators import spatial as spatial_op
from staytrace.operators import tourists as tourists_op
from staytrace.operators import trips as trips_op
from staytrace.plans import daily as daily_plan
from staytrace.plans.inputs import Inputs
from staytrace.sources import admin as admin_src
from staytrace.sources import feeds, tables
from staytrace.sources.sinks import (ParquetHashStore, checkpointed, publish_levels, read_day_table, shared_dir,
                                    stored_days)
from staytrace.streaming import jobs as stream_jobs
from staytrace.sources import profiles as profiles_src


def merge_location(spark: SparkSession, root: str, warehouse: str | None = None,
                   day_ids: list[str] | None = None) -> DataFrame:
    """Typed positions: every line with ten fields or more, repeats kept, with its feed.

    With a ``warehouse`` folder, positions and rejects of ``day_ids`` (default: all) are
    stored there first.
    """
    i = Inputs(spark, root)
    if warehouse is None:
        return i.positions
    days = day_ids or daily_plan.delivered_days(i.feed_lines)
    lines = i.feed_lines.where(F.col("day_id").isin(days))
    return daily_plan.store_positions(feeds.classify_feed_lines(lines), daily_plan.Warehouse(warehouse), days)


def feed_line_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Every feed line that cannot yield a stay point, with the first failing reason."""
    return Inputs(spark, root).rejects


def stay_points(spark: SparkSession, root: str, warehouse: str | None = None,
                day_ids: list[str] | None = None) -> DataFrame:
    """One stay point per (day, subscriber, cell, county) of usable lines.

    With a ``warehouse`` folder, they are made from the positions stored there, and stored.
    """
    if warehouse is None:
        return Inputs(spark, root).stays
    wh = daily_plan.Warehouse(warehouse)
    days = day_ids or sorted(stored_days(spark, wh.positions))
    usable = feeds.usable_positions(read_day_table(spark, wh.positions, days))
    return daily_plan.store_stay_points(usable, wh, days)


def load_admin_codes(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned administrative code list, one row per county."""
    codes = Inputs(spark, root).admin
    admin_src.validate_one_row_per_county(codes)
    return codes


def profile_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Profile keys (mdn, month_id) with more than one row, and whether they disagree."""
    return profiles_src.profile_conflicts(Inputs(spark, root).profiles)


def _stored_tourists(spark: SparkSession, root: str, level: str, warehouse: str, day_ids: list[str] | None) -> DataFrame:
    i, wh = Inputs(spark, root), daily_plan.Warehouse(warehouse)
    days = day_ids or sorted(stored_days(spark, wh.stay_points))
    joined = tourists_op.stays_with_home(read_day_table(spark, wh.stay_points, days), i.profiles_usable)
    return daily_plan.store_tourists(tourists_op.tourists_from_joined(joined, i.admin, level), level, wh, days)


def city_tourists(spark: SparkSession, root: str, warehouse: str | None = None,
                  day_ids: list[str] | None = None) -> DataFrame:
    """Tourists per day and city.

    With a ``warehouse`` folder, they are made from the stay points stored there, and stored.
    """
    if warehouse is None:
        return Inputs(spark, root).city_tourists
    return _stored_tourists(spark, root, "city", warehouse, day_ids)


def province_tourists(spark: SparkSession, root: str, warehouse: str | None = None,
                      day_ids: list[str] | None = None) -> DataFrame:
    """Tourists per day and province, from stay points; ``warehouse`` as for cities."""
    if warehouse is None:
        return Inputs(spark, root).province_tourists
    return _stored_tourists(spark, root, "province", warehouse, day_ids)


def city_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The eight published breakdowns of city tourists per day."""
    i = Inputs(spark, root)
    return ind.region_indicators(i.city_tourists, ind.profiles_of_tourists(i.city_tourists, i.profiles), "city")


def province_indicators(spark: SparkSession, root: str) -> DataFrame:
    """The eight published breakdowns of province tourists per day."""
    i = Inputs(spark, root)
    return ind.region_indicators(i.province_tourists, ind.profiles_of_tourists(i.province_tourists, i.profiles),
                                 "province")


def packed_indicators(spark: SparkSession, root: str) -> DataFrame:
    """Packed hash fields of both levels (level, key, field, value)."""
    i = Inputs(spark, root)
    city = ind.pack_indicators(ind.region_indicators(i.city_tourists, i.profiles_usable, "city"), "city")
    prov = ind.pack_indicators(ind.region_indicators(i.province_tourists, i.profiles_usable, "province"), "province")
    return city.unionByName(prov)


def flow_total(spark: SparkSession, root: str) -> DataFrame:
    """Tourist rows per day and city."""
    return Inputs(spark, root).city_tourists.groupBy("day_id", "d_city_id").agg(F.count(F.lit(1)).alias("flow"))


# ---------------------------------------------------------------- tourist breakdowns

def flow_by_column(spark: SparkSession, root: str, column: str = "packg") -> DataFrame:
    """City tourists per day by any one profile or tourist column (default: tariff plan)."""
    i = Inputs(spark, root)
    full = profiles_src.usable_profiles(i.profiles, bd.PROFILE_COLUMNS)
    return bd.flow_by_column(i.city_tourists, full, column)


def flow_by_home_city(spark: SparkSession, root: str) -> DataFrame:
    """City tourists per day by home city (origin-destination)."""
    i = Inputs(spark, root)
    return bd.flow_by_home_city(i.city_tourists, i.admin)


def flow_by_number_origin(spark: SparkSession, root: str) -> DataFrame:
    """City tourists per day by where the number is registered."""
    i = Inputs(spark, root)
    return bd.flow_by_number_origin(i.city_tourists, i.profiles_usable)


def tourists_by_age_band(spark: SparkSession, root: str) -> DataFrame:
    """City tourists per day in ten-year age bands."""
    i = Inputs(spark, root)
    return bd.tourists_by_age_band(i.city_tourists, i.profiles_usable)


def stay_time_bands(spark: SparkSession, root: str) -> DataFrame:
    """City tourists per day by whole-hour stay band, with shares."""
    return bd.stay_time_bands(Inputs(spark, root).city_tourists)


def tourist_rollup(spark: SparkSession, root: str) -> DataFrame:
    """City tourists rolled up to province and overall totals per day."""
    i = Inputs(spark, root)
    return bd.tourist_rollup(i.city_tourists, i.admin_full)


def origin_destination_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tourists per day from each home province in each destination city."""
    i = Inputs(spark, root)
    return bd.origin_destination_matrix(i.city_tourists, i.admin)


def top_destination_cities(spark: SparkSession, root: str) -> DataFrame:
    """Top five destination cities per home province and day."""
    i = Inputs(spark, root)
    return bd.top_destination_cities(bd.origin_destination_matrix(i.city_tourists, i.admin))


def tourists_admin_enriched(spark: SparkSession, root: str) -> DataFrame:
    """City tourists with destination-city and home-county attributes."""
    i = Inputs(spark, root)
    return bd.tourists_admin_enriched(i.city_tourists, i.admin_full)


def median_stay_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Exact median, minimum and maximum stay minutes per day and city."""
    return bd.median_stay_by_city(Inputs(spark, root).city_tourists)


def repeat_city_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Subscribers who were tourists in the same city on two or more days."""
    return bd.repeat_city_visitors(Inputs(spark, root).city_tourists)


def tourist_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily tourists per city with the previous calendar day's count and the change."""
    i = Inputs(spark, root)
    return bd.tourist_daily_trend(i.city_tourists, i.day_ids)


def rolling_week_tourists(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tourists per city over the seven days ending on each day."""
    i = Inputs(spark, root)
    return bd.rolling_week_tourists(i.city_tourists, i.day_ids)


def overnight_tourists(spark: SparkSession, root: str) -> DataFrame:
    """City tourists still in the city in the small hours of the next morning."""
    i = Inputs(spark, root)
    return bd.overnight_tourists(i.city_tourists, periods_op.normalize_feed_times(i.usable), i.admin)


def approx_distinct_visitors(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tourists per city over the whole span (HLL sketches)."""
    return bd.approx_distinct_visitors(Inputs(spark, root).city_tourists)


def approx_stay_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile stay minutes per day and city."""
    return bd.approx_stay_quantiles(Inputs(spark, root).city_tourists)


def sample_tourist_panel(spark: SparkSession, root: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable ten-percent sample of city tourists, independent per row."""
    return bd.sample_tourist_panel(Inputs(spark, root).city_tourists, fraction, seed)


# ---------------------------------------------------------------- grid and geodesy

def grid_cell_counts(spark: SparkSession, root: str, level: int = DEFAULT_LEVEL) -> DataFrame:
    """Positions and subscribers per grid cell and day, from the coordinates."""
    return spatial_op.grid_cell_counts(Inputs(spark, root).positions, level)


def grid_cell_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Dimension of the cells where subscribers stayed."""
    return spatial_op.grid_cell_dimension(Inputs(spark, root).stays)


def grid_rollup_stays(spark: SparkSession, root: str, level: int = 6) -> DataFrame:
    """Stay points rolled up to a coarser grid level."""
    return spatial_op.grid_rollup_stays(Inputs(spark, root).stays, level)


def grid_density_pyramid(spark: SparkSession, root: str, level: int = DEFAULT_LEVEL, spread: int = 1) -> DataFrame:
    """Position density at a level and its neighbouring levels."""
    return spatial_op.grid_density_pyramid(Inputs(spark, root).positions, level, spread)


def home_stay_distances(spark: SparkSession, root: str) -> DataFrame:
    """Distance of every stay point from the home cell by both distance formulas."""
    i = Inputs(spark, root)
    return spatial_op.home_stay_distances(i.stays, i.profiles_usable)


def raster_counts(spark: SparkSession, root: str) -> DataFrame:
    """Positions per cell of a 0.01-degree raster anchored at (100, 20)."""
    return spatial_op.raster_counts(Inputs(spark, root).positions)


def coverage_check(spark: SparkSession, root: str) -> DataFrame:
    """Every position flagged inside or outside the datum coverage box."""
    return spatial_op.coverage_check(Inputs(spark, root).positions)


def datum_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Positions converted between WGS-84, GCJ-02 and BD-09."""
    return spatial_op.datum_conversion(Inputs(spark, root).positions)


def stay_hotspots_kmeans(spark: SparkSession, root: str, k: int = 8) -> DataFrame:
    """Stay hotspots: k-means of stay cell centres weighted by minutes."""
    return models_op.stay_hotspots(Inputs(spark, root).stays, k)


# ---------------------------------------------------------------- quality

def feed_quality_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day and feed: lines, rejects by reason, repeated and late lines."""
    return quality_op.feed_quality_daily(Inputs(spark, root).feed_lines)


def duplicate_feed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Line texts delivered more than once on a day."""
    return quality_op.duplicate_feed_lines(Inputs(spark, root).feed_lines)


def late_feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Usable lines delivered after the dates of all their sightings."""
    return quality_op.late_feed_records(Inputs(spark, root).usable)


def unknown_county_codes(spark: SparkSession, root: str) -> DataFrame:
    """County codes in feeds, profiles or sectors that the code list lacks."""
    i = Inputs(spark, root)
    return quality_op.unknown_county_codes(i.usable, i.profiles, i.table("sectors"), i.admin)


def untagged_stay_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stay cells without a land-use tag."""
    i = Inputs(spark, root)
    return quality_op.untagged_stay_cells(i.stays, i.table("grid_tags"))


def tag_stay_cells(spark: SparkSession, root: str) -> DataFrame:
    """Stay points with their cell's urban flag and land-use type."""
    i = Inputs(spark, root)
    return quality_op.tag_stay_cells(i.stays, i.table("grid_tags"))


def urban_share_of_stays(spark: SparkSession, root: str) -> DataFrame:
    """Daily stay minutes per city split by urban, suburban and untagged cells."""
    i = Inputs(spark, root)
    return quality_op.urban_share_of_stays(quality_op.tag_stay_cells(i.stays, i.table("grid_tags")), i.admin)


def idle_sectors(spark: SparkSession, root: str) -> DataFrame:
    """Sectors that served no usable line on a delivered day."""
    i = Inputs(spark, root)
    return quality_op.idle_sectors(i.usable, i.table("sectors"), i.day_ids)


def profile_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per day: active subscribers and the share with a usable profile."""
    i = Inputs(spark, root)
    return quality_op.profile_coverage(i.usable, i.profiles_usable)


def noisy_subscribers(spark: SparkSession, root: str, threshold: float = 0.01) -> DataFrame:
    """Handsets sending more than ``threshold`` of a day's usable lines."""
    return quality_op.noisy_subscribers(Inputs(spark, root).usable, threshold)


# ---------------------------------------------------------------- profiles

def current_profiles_upsert(spark: SparkSession, root: str, warehouse: str | None = None,
                            month_ids: list[str] | None = None) -> DataFrame:
    """Current profile per subscriber after merging the monthly snapshots in order.

    With a ``warehouse`` folder, ``month_ids`` (default: new months) are merged into the table stored there.
    """
    i = Inputs(spark, root)
    if warehouse is None:
        return history_op.current_profiles(i.profiles_usable)
    return daily_plan.merge_months(i.profiles, daily_plan.Warehouse(warehouse).current_profiles, history_op.current_profiles, month_ids)


def profile_changes_history(spark: SparkSession, root: str, warehouse: str | None = None,
                            month_ids: list[str] | None = None) -> DataFrame:
    """Versioned history of each subscriber's profile attributes.

    With a ``warehouse`` folder, ``month_ids`` (default: new months) are merged into the history stored there.
    """
    i = Inputs(spark, root)
    if warehouse is None:
        return history_op.profile_changes_history(i.profiles_usable)
    return daily_plan.merge_months(i.profiles, daily_plan.Warehouse(warehouse).profile_history, history_op.profile_changes_history, month_ids)


def profile_asof_join(spark: SparkSession, root: str) -> DataFrame:
    """Stay points with the latest usable profile not later than their month."""
    i = Inputs(spark, root)
    return history_op.profile_asof_join(i.stays, i.profiles_usable)


def spending_grade_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted spending grade of October profiles, learned from September's."""
    return models_op.spending_grade_model(Inputs(spark, root).profiles_usable)


# ---------------------------------------------------------------- regions and calendar

def admin_children(spark: SparkSession, root: str) -> DataFrame:
    """Cities of each province and counties of each city."""
    return regions_op.admin_children(Inputs(spark, root).admin)


def region_name_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Region names resolved to codes across the three levels."""
    return regions_op.region_name_lookup(Inputs(spark, root).admin)


def named_indicators(spark: SparkSession, root: str) -> DataFrame:
    """City and province indicators as a report for people, with names beside the codes."""
    i = Inputs(spark, root)
    profiles = ind.profiles_of_tourists(i.city_tourists.select("mdn", "day_id").unionByName(i.province_tourists.select("mdn", "day_id")), i.profiles)
    city, province = (
        ind.region_indicators(tourists, profiles, level).withColumnRenamed(tourists_op.REGION_COLUMNS[level], "region_id").withColumn("level", F.lit(level))
        for level, tourists in (("city", i.city_tourists), ("province", i.province_tourists)))
    return regions_op.named_indicators(city.unionByName(province), regions_op.region_names(i.admin_raw))


def stay_point_days(spark: SparkSession, root: str) -> DataFrame:
    """Stay points expanded to the calendar dates they cover."""
    return periods_op.stay_point_days(Inputs(spark, root).stays)


def normalize_feed_times(spark: SparkSession, root: str) -> DataFrame:
    """Every sighting time of the usable lines, with its own date keys."""
    return periods_op.normalize_feed_times(Inputs(spark, root).usable)


def recent_activity(spark: SparkSession, root: str, as_of: str = "2023-10-08", days: int = 7) -> DataFrame:
    """Stay points last seen within ``days`` before ``as_of``, with their age."""
    return periods_op.recent_activity(Inputs(spark, root).stays, as_of, days)


def closed_months(spark: SparkSession, root: str) -> DataFrame:
    """Months whose last calendar day has been delivered."""
    return periods_op.closed_months(Inputs(spark, root).day_ids)


def locate_by_sector(spark: SparkSession, root: str) -> DataFrame:
    """Positions with missing coordinates and county filled from the serving sector."""
    i = Inputs(spark, root)
    return positions_op.locate_by_sector(i.positions, i.table("sectors"))


def sector_places(spark: SparkSession, root: str) -> DataFrame:
    """Where each radio sector serves by its positions, to fill and correct the sector list."""
    i = Inputs(spark, root)
    return positions_op.sector_places(i.positions, i.table("sectors"))


def mask_subscribers(spark: SparkSession, root: str) -> DataFrame:
    """Positions re-keyed by the upper-case MD5 of the subscriber id."""
    return positions_op.mask_subscribers(Inputs(spark, root).positions)


# ---------------------------------------------------------------- sightings

def hourly_city_presence(spark: SparkSession, root: str) -> DataFrame:
    """Distinct subscribers per city and hour of sighting time."""
    i = Inputs(spark, root)
    return sightings_op.hourly_city_presence(periods_op.normalize_feed_times(i.usable), i.admin)


def infer_home_cells(spark: SparkSession, root: str) -> DataFrame:
    """Home cell per subscriber and month from night-time sightings."""
    return sightings_op.infer_home_cells(periods_op.normalize_feed_times(Inputs(spark, root).usable))


def home_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Inferred versus declared home cells, flagging homes over 2 km apart."""
    i = Inputs(spark, root)
    homes = sightings_op.infer_home_cells(periods_op.normalize_feed_times(i.usable))
    return sightings_op.home_mismatch(homes, i.profiles_usable)


def implausible_moves(spark: SparkSession, root: str, max_kmh: float = moves_op.MAX_KMH,
                      min_m: float = moves_op.MIN_MOVE_METRES) -> DataFrame:
    """Successive sightings that no traveller could make: cloned numbers or misplaced sectors."""
    return moves_op.implausible_moves(periods_op.normalize_feed_times(Inputs(spark, root).usable), max_kmh, min_m)


def outing_routes(spark: SparkSession, root: str) -> DataFrame:
    """Outings from leaving the home city to coming back, with the cities visited in order."""
    i = Inputs(spark, root)
    return moves_op.outing_routes(moves_op.sightings_with_home(periods_op.normalize_feed_times(i.usable), i.profiles_usable, i.admin))


def heavy_cells_sketch(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The hundred busiest cells of the span by sightings."""
    return sightings_op.heavy_cells(periods_op.normalize_feed_times(Inputs(spark, root).usable), k)


def unusual_crowds(spark: SparkSession, root: str, min_visitors: int = 4, factor: float = 3.0) -> DataFrame:
    """Places and hours with far more people than usual there at that time of day."""
    return sightings_op.unusual_crowds(periods_op.normalize_feed_times(Inputs(spark, root).usable), min_visitors, factor)


def reidentification_risk(spark: SparkSession, root: str) -> DataFrame:
    """How many subscribers their most-visited places give away, from fine to coarse cells."""
    return sightings_op.reidentification_risk(periods_op.normalize_feed_times(Inputs(spark, root).usable))


def destination_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of destination cities over tourists' moves."""
    return graph_op.destination_rank(Inputs(spark, root).city_tourists)


def tourist_volume_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast of each city's daily tourists for the last four delivered days."""
    i = Inputs(spark, root)
    return models_op.tourist_volume_forecast(i.city_tourists, i.day_ids)


# ---------------------------------------------------------------- scenic areas

def scenic_area_cells(spark: SparkSession, root: str) -> DataFrame:
    """500 m cells whose centre lies inside each scenic area's polygon."""
    return scenic_op.scenic_area_cells(Inputs(spark, root).table("scenic_areas"))


def scenic_radius_visitors(spark: SparkSession, root: str, radius_m: float = 1000.0) -> DataFrame:
    """Positions and subscribers within a radius of each scenic area's centre, per day."""
    i = Inputs(spark, root)
    return scenic_op.scenic_radius_visitors(i.positions, i.table("scenic_areas"), radius_m)


def scenic_visits_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily visits of subscribers to scenic areas."""
    i = Inputs(spark, root)
    cells = scenic_op.scenic_area_cells(i.table("scenic_areas"))
    return scenic_op.scenic_visits_daily(periods_op.normalize_feed_times(i.usable), cells, i.profiles_usable, i.admin)


def scenic_visits_monthly(spark: SparkSession, root: str, month_id: str = "202310") -> DataFrame:
    """Scenic visits chained across consecutive days within a month."""
    return scenic_op.scenic_visits_monthly(scenic_visits_daily(spark, root), month_id)


def scenic_joint_visits(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of scenic areas that the same subscribers visited, for joint tickets and routes."""
    i = Inputs(spark, root)
    return scenic_op.scenic_joint_visits(periods_op.normalize_feed_times(i.usable), scenic_op.scenic_area_cells(i.table("scenic_areas")))


def scenic_cell_list_audit(spark: SparkSession, root: str) -> DataFrame:
    """Hand-kept scenic cell list compared with the polygon cells."""
    i = Inputs(spark, root)
    areas = i.table("scenic_areas")
    return scenic_op.scenic_cell_list_audit(i.table("scenic_cells"), areas, scenic_op.scenic_area_cells(areas))


# ---------------------------------------------------------------- daily chain and sinks

def _warehouse(spark: SparkSession, folder: str | None, job: str) -> tuple[daily_plan.Warehouse, str | None]:
    """The tables under ``folder`` and the prefix of their SQL names.

    Without a folder, the run gets a new one in the session's shared checkpoint folder, and
    its tables get names of their own.
    """
    if folder is not None:
        return daily_plan.Warehouse(folder), ""
    run = f"{job}_{uuid.uuid4().hex}"
    return daily_plan.Warehouse(shared_dir(spark, "staytrace-runs", run)), f"{run}_"


def publish_indicators(spark: SparkSession, root: str, store=None) -> DataFrame:
    """Packed hash fields of both levels, upserted into the indicator store.

    Without a ``store`` the fields go to a file-backed store in a fresh run folder.
    """
    i = Inputs(spark, root)
    # Both levels come from one stay-profile join: materialise it once so the feed is
    # parsed and joined a single time, whatever the optimizer reuses.
    joined = checkpointed(i.stays_with_home)
    city = tourists_op.tourists_from_joined(joined, i.admin, "city")
    province = tourists_op.tourists_from_joined(joined, i.admin, "province")
    packed = checkpointed(daily_plan.packed_indicators(city, province, i.profiles))
    if store is None:
        store = ParquetHashStore(spark, _warehouse(spark, None, "publish")[0].store)
    publish_levels(store, packed)
    return packed


def daily_tourism_report(spark: SparkSession, root: str, day_ids: list[str] | None = None,
                         month_id: str | None = None, store=None, warehouse: str | None = None) -> DataFrame:
    """The whole daily chain from raw feeds to published indicators for the given days.

    Tables are kept in the ``warehouse`` folder, where a later run replaces only its days.
    """
    i = Inputs(spark, root)
    wh, prefix = _warehouse(spark, warehouse, "daily")
    return daily_plan.run_days(spark, i.feed_lines, i.profiles, i.admin_raw, wh, day_ids, month_id, store, prefix)


def backfill_tourism_days(spark: SparkSession, root: str, first_day: str | None = None,
                          last_day: str | None = None, days_per_run: int = 5, warehouse: str | None = None,
                          stop_after: int | None = None) -> DataFrame:
    """Days processed in order with durable progress; tourists per day, level and region.

    Called again with the same ``warehouse`` folder, it goes on at the first unfinished day.
    """
    i = Inputs(spark, root)
    wh, prefix = _warehouse(spark, warehouse, "backfill")
    return daily_plan.backfill(spark, i.feed_lines, i.profiles, i.admin_raw, wh, first_day, last_day,
                               days_per_run=days_per_run, stop_after=stop_after, table_prefix=prefix)


def restate_month_tourists(spark: SparkSession, root: str, month_id: str = "202310", warehouse: str | None = None) -> DataFrame:
    """What a month's own profile snapshot changes in its tourists, counted again from stored stay points.

    Days of the month whose stay points the ``warehouse`` folder lacks are stored there first.
    """
    i = Inputs(spark, root)
    wh, prefix = _warehouse(spark, warehouse, "restate")
    lacking = sorted({d for d in daily_plan.delivered_days(i.feed_lines) if d.startswith(month_id)} - set(stored_days(spark, wh.stay_points)))
    if lacking:
        daily_plan.store_stay_points(feeds.usable_lines(i.feed_lines.where(F.col("day_id").isin(lacking))), wh, lacking, prefix)
    return daily_plan.restate_month(spark, i.profiles, i.admin, wh, month_id, prefix)


def sql_table_catalogue(spark: SparkSession, root: str, warehouse: str | None = None, database: str | None = None) -> DataFrame:
    """Declares all inputs as SQL tables of ``database``, and lists what each of their columns holds.

    Without a ``warehouse`` folder, the run gets a folder and a database of its own.
    """
    wh, prefix = _warehouse(spark, warehouse, "catalogue")
    database = database or f"{prefix}tourism"
    tables.declare_tables(spark, root, f"{wh.root}/tables", database)
    return tables.describe_tables(spark, database)


# ---------------------------------------------------------------- streaming
# With the same ``warehouse`` folder, each of these jobs goes on where it stopped.

def _feed_stream(spark: SparkSession, root: str):
    """The input folder's feed lines, read as a file stream."""
    return stream_jobs.read_feed_stream(spark, root, "feed_lines.parquet")


def streaming_positions_ingest(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Positions appended exactly once by a restartable stream over the feed lines."""
    wh, _ = _warehouse(spark, warehouse, "stream_ingest")
    stream_jobs.ingest_positions(_feed_stream(spark, root), f"{wh.root}/positions", f"{wh.root}/quarantine",
                                 f"{wh.root}/_checkpoints")
    return stream_jobs.read_ingested_positions(spark, f"{wh.root}/positions")


def streaming_city_tourists(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """City tourists per day maintained from the feed stream, late lines included."""
    i = Inputs(spark, root)
    wh, _ = _warehouse(spark, warehouse, "stream_tourists")
    stream_jobs.maintain_city_tourists(_feed_stream(spark, root), f"{wh.root}/spans", f"{wh.root}/_checkpoints")
    return stream_jobs.read_city_tourists(spark, f"{wh.root}/spans", i.profiles_usable, i.admin)


def streaming_hourly_presence(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Live distinct subscribers per city and hour of sighting time."""
    i = Inputs(spark, root)
    wh, _ = _warehouse(spark, warehouse, "stream_hourly")
    stream_jobs.maintain_hourly_presence(_feed_stream(spark, root), i.admin, f"{wh.root}/members",
                                         f"{wh.root}/_checkpoints")
    return stream_jobs.read_hourly_presence(spark, f"{wh.root}/members")


def streaming_scenic_occupancy(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Live distinct visitors per scenic area and 15-minute window."""
    i = Inputs(spark, root)
    wh, _ = _warehouse(spark, warehouse, "stream_scenic")
    cells = scenic_op.scenic_area_cells(i.table("scenic_areas"))
    stream_jobs.maintain_scenic_occupancy(_feed_stream(spark, root), cells, f"{wh.root}/members",
                                          f"{wh.root}/_checkpoints")
    return stream_jobs.read_scenic_occupancy(spark, f"{wh.root}/members")


# ---------------------------------------------------------------- trips

def city_trips_daily(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken city runs per delivered day that pass the tourist test, with their context."""
    i = Inputs(spark, root)
    return trips_op.city_trips(periods_op.normalize_feed_times(i.usable), i.profiles_usable, i.admin, "day_id")


def city_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """City trips over each sighting month, so trips cross midnight and span days."""
    i = Inputs(spark, root)
    return trips_op.city_trips(periods_op.normalize_feed_times(i.usable), i.profiles_usable, i.admin, "seen_month_id")


def province_trips_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Province trips over each sighting month."""
    i = Inputs(spark, root)
    return trips_op.province_trips(periods_op.normalize_feed_times(i.usable), i.profiles_usable, i.admin)
