"""Column builders: grid cells, times, distances."""

import math

import pytest
from pyspark.sql import functions as F

from staytrace.functions import geo, grid
from staytrace.functions.times import parse_compact_time, all_times_valid


def test_point_to_cell_known_value(spark):
    df = spark.createDataFrame([(123.4567, 30.1234)], "lon double, lat double")
    assert df.select(grid.point_to_cell(F.col("lon"), F.col("lat"), 4)).first()[0] == 123455030120040


def test_point_on_an_edge_belongs_to_the_cell_starting_there(spark):
    df = spark.createDataFrame([(117.0, 32.035)], "lon double, lat double")
    cell = df.select(grid.point_to_cell(F.col("lon"), F.col("lat"), 4)).first()[0]
    assert grid_y(cell) == 320350


def grid_y(cell: int) -> int:
    return (cell // 100) % 1_000_000


def test_negative_coordinates_give_no_cell(spark):
    df = spark.createDataFrame([(-1.0, 30.0), (None, 30.0)], "lon double, lat double")
    assert [r[0] for r in df.select(grid.point_to_cell(F.col("lon"), F.col("lat"), 4)).collect()] == [None, None]


@pytest.mark.parametrize("level", [0, 3, 7, 10])
def test_reserved_levels_are_rejected(level):
    with pytest.raises(ValueError):
        grid.check_level(level)


@pytest.mark.parametrize("level", grid.LEVELS)
def test_cell_centre_encodes_back_to_its_cell(spark, level):
    rows = [(100.0 + i * 0.01731, 20.0 + i * 0.01377) for i in range(200)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    cells = df.select(grid.point_to_cell(F.col("lon"), F.col("lat"), level).alias("g"))
    lon, lat = grid.cell_center(F.col("g"))
    back = cells.select("g", grid.point_to_cell(lon, lat, level).alias("b"))
    assert back.where(F.col("g") != F.col("b")).count() == 0
    assert cells.select(grid.cell_level(F.col("g")).alias("z")).distinct().first()[0] == level


def test_rollup_uses_the_south_west_corner(spark):
    df = spark.createDataFrame([(117240031975040,)], "g long")
    assert df.select(grid.rollup_cell(F.col("g"), 6)).first()[0] == 117240031960060


def test_time_parsing_rejects_impossible_times(spark):
    df = spark.createDataFrame([("20230931120000",), ("20230229000000",), ("20230924240000",), ("2023092412000",),
                                ("20240229101010",)], "s string")
    got = [r[0] for r in df.select(parse_compact_time(F.col("s"))).collect()]
    assert got[:4] == [None, None, None, None]
    assert got[4].isoformat() == "2024-02-29T10:10:10"


def test_all_times_valid(spark):
    df = spark.createDataFrame([("20230924120000,20230924130000",), ("20230924120000,x",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(all_times_valid(F.col("s"))).collect()] == [True, False, False, False]


def test_haversine_matches_formula(spark):
    df = spark.createDataFrame([(117.2575, 31.8725, 118.0025, 31.5025)], "a double, b double, c double, d double")
    got = df.select(geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0]
    assert got == pytest.approx(81709.94, abs=0.01)
    p1, p2 = math.radians(31.8725), math.radians(31.5025)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(118.0025 - 117.2575) / 2) ** 2
    assert got == pytest.approx(2 * 6378137.0 * math.asin(math.sqrt(h)), rel=1e-12)


def test_haversine_keeps_null(spark):
    df = spark.createDataFrame([(None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    assert df.select(geo.haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).first()[0] is None


def test_levels_by_code_or_metres():
    assert grid.resolve_level(4) == 4
    assert grid.resolve_level(500) == 4
    assert grid.resolve_level(10000) == 9
    with pytest.raises(ValueError):
        grid.resolve_level(300)
    with pytest.raises(ValueError):
        grid.resolve_level(3)


def test_normalize_times_and_dwell(spark):
    from staytrace.operators.periods import normalize_times
    from staytrace.operators.stays import with_dwell_minutes
    df = spark.createDataFrame([("20231001235930",), ("20231032000000",), (None,)], "t string")
    got = [tuple(r) for r in normalize_times(df, ["t"]).select("t_text", "t_day_id", "t_month_id").collect()]
    assert got == [("2023-10-01", "20231001", "202310"), (None, None, None), (None, None, None)]
    spans = df.select(parse_compact_time(F.lit("20231001100000")).alias("grid_first_time"),
                      parse_compact_time(F.lit("20231001130059")).alias("grid_last_time")).limit(1)
    assert with_dwell_minutes(spans).first().duration == 180
