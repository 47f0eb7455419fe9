"""Source readers: raw feed folders, comma-text code list, monthly profiles, closed months."""

import os

import pytest
from pyspark.sql import functions as F

from staytrace.operators import periods
from staytrace.sources import admin, feeds, profiles
from tests.conftest import data_root


def test_feed_text_folders_read_back_lines(spark, scratch):
    # Made-up feed lines for the test: one short line, one with an empty last field.
    lines = {"ddr": ["A\t20230924100000\t1\t100.1\t30.1\tS\t100100030100040\t1\t2\t01", "short\tline"],
             "dpi": ["B\t20230924110000\t1\t100.1\t30.1\tS\t100100030100040\t1\t2\t"]}
    for feed, rows in lines.items():
        os.makedirs(f"{scratch}/{feed}/day_id=20230924")
        with open(f"{scratch}/{feed}/day_id=20230924/part-0.txt", "w", encoding="utf-8") as f:
            f.write("\n".join(rows) + "\n")
    df = feeds.read_feed_text(spark, scratch, ["20230924"], feeds=("ddr", "dpi"))
    got = sorted((r.feed, r.day_id, r.line) for r in df.collect())
    assert got == sorted((f, "20230924", l) for f, rows in lines.items() for l in rows)
    pos = feeds.parse_positions(df)
    assert pos.count() == 2
    assert pos.where(F.col("data_source").isNull()).count() == 1


def test_comma_text_code_list(spark, scratch):
    path = os.path.join(scratch, "admin.txt")
    # Made-up code list: a byte-order mark, padded fields and a county listed twice.
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿901,Prov ,90101,City A,9010101,County 1,1,E,NL,1\n")
        f.write("901,Prov ,90101, City A ,9010102,County 2,1,E,NL,0\n")
        f.write("901,Prov ,90102,City B,9010101,County 1b,2,E,YH,0\n")
    cleaned = admin.load_admin_codes(admin.read_admin_code_text(spark, path))
    got = {r.county_id: (r.prov_id, r.prov_name, r.city_id, r.city_name, r.county_name) for r in cleaned.collect()}
    assert got == {"9010101": ("901", "Prov ", "90102", "City B", "County 1b"),
                   "9010102": ("901", "Prov ", "90101", "City A", "County 2")}


def test_read_profiles_of_one_month(spark):
    df = profiles.read_profiles(spark, f"{data_root('sf0.001')}/profiles.parquet", "202310")
    assert {r[0] for r in df.select("month_id").distinct().collect()} == {"202310"}


def test_closed_month_gate(spark):
    days = spark.createDataFrame([("20240228",), ("20240229",), ("20240330",)], "day_id string")
    rows = spark.createDataFrame([("202402", 1), ("202403", 2)], "month_id string, v int")
    assert [r.v for r in periods.only_closed_months(rows, days).collect()] == [1]
    assert [tuple(r) for r in periods.closed_months(days).collect()] == [("202402", 2)]


def test_rerun_of_several_days_clears_a_day_that_became_empty(spark, scratch):
    from staytrace.sources.sinks import read_day_table, write_day_partitions

    rows = spark.createDataFrame([("a", "20230924"), ("b", "20230925")], "mdn string, day_id string")
    path, days = f"{scratch}/days", ["20230924", "20230925"]
    write_day_partitions(rows, path, days)
    write_day_partitions(rows.where("mdn = 'a'"), path, days)
    assert [tuple(r) for r in read_day_table(spark, path).collect()] == [("a", "20230924")]


def test_a_failed_write_leaves_the_old_rows(spark, scratch):
    from staytrace.sources.sinks import read_day_table, write_day_partitions

    rows = spark.createDataFrame([("a", "20230924")], "mdn string, day_id string")
    write_day_partitions(rows, scratch, ["20230924"])
    broken = rows.withColumn("mdn", F.raise_error(F.lit("made up for the test")).cast("string"))
    with pytest.raises(Exception, match="made up for the test"):
        write_day_partitions(broken, scratch, ["20230924"])
    assert [tuple(r) for r in read_day_table(spark, scratch).collect()] == [("a", "20230924")]


def test_registering_never_drops_a_table(spark, scratch):
    from staytrace.sources.sinks import register_day_table, write_day_partitions

    write_day_partitions(spark.createDataFrame([("a", "20230924")], "mdn string, day_id string"), scratch, ["20230924"])
    name = "owned_by_someone_else"
    spark.sql(f"CREATE TABLE {name} USING parquet AS SELECT 1 AS x")
    try:
        with pytest.raises(ValueError):
            register_day_table(spark, name, scratch, ["20230924"])
        assert spark.table(name).count() == 1
    finally:
        spark.sql(f"DROP TABLE {name}")


def test_coordinates_are_plain_decimal_numbers(spark):
    # Made-up lines with texts that a cast to a number would accept.
    texts = ["100.1", "-3", "NaN", "100.1d", "Infinity", "1e15", ""]
    lines = spark.createDataFrame([("ddr", "20230924", f"M\t20230924120000\t1\t{t}\t30\tS\t1\t1\t1\t1") for t in texts],
                                  "feed string, day_id string, line string").coalesce(1)
    assert [r.longi for r in feeds.parse_positions(lines).collect()] == [100.1, -3.0, None, None, None, None, None]


def test_second_sixty_is_no_time(spark):
    from staytrace.functions.times import parse_compact_time

    times = spark.createDataFrame([("20230924120060",), ("20230924120059",)], "t string")
    assert [r[0] is None for r in times.select(parse_compact_time(F.col("t"))).collect()] == [True, False]
