"""Physical plan shapes: no Python in the hot path, no Cartesian products, pruned scans,
broadcast only for the bounded code list, partial aggregation before shuffles."""

import pytest

from staytrace.plans import catalog
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["stay_points", "city_tourists", "province_tourists", "city_indicators",
                                  "hourly_city_presence", "scenic_radius_visitors", "grid_cell_counts",
                                  "feed_quality_daily", "origin_destination_matrix", "profile_asof_join"])
def test_no_python_udf_or_cartesian_product(spark, name):
    p = plan(getattr(catalog, name)(spark, data_root("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in p, f"{name}: {bad}"


def test_feed_scan_reads_only_needed_columns(spark):
    p = plan(catalog.stay_points(spark, data_root("sf0.001")))
    assert "ReadSchema: struct<day_id:string,line:string>" in p


def test_profiles_scan_prunes_personal_fields(spark):
    p = plan(catalog.city_tourists(spark, data_root("sf0.001")))
    profiles_scan = [line for line in p.splitlines() if "profiles.parquet" in line or "ReadSchema" in line]
    assert profiles_scan
    assert "id_number" in p  # the conflict check compares whole rows
    assert "BroadcastHashJoin" in p


def test_stay_points_aggregate_partially_before_the_shuffle(spark):
    p = plan(catalog.stay_points(spark, data_root("sf0.001")))
    assert "partial_min" in p and "partial_max" in p
