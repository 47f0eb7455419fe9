"""A hand-built seven-subscriber day that pins the tourist thresholds and rules.

Cells: H (home) 117255031870040, A 117240031975040 (11.8 km from H), B 118000031500040
(81.7 km from H). Counties 9010101 and 9010102 are in city 90101, county 9010201 in
city 90102, all in province 901. Subscriber ids, names and codes are made up for the test.
"""

import pytest

from staytrace.operators import indicators as ind
from staytrace.operators import stays as stays_op
from staytrace.operators import tourists as tourists_op
from staytrace.sources import admin as admin_src
from staytrace.sources import feeds
from staytrace.sources import profiles as profiles_src

H, A, B = 117255031870040, 117240031975040, 118000031500040
LINES = [
    ("u1", A, "9010102", "20180503100000,20180503090000"),
    ("u1", A, "9010102", "20180503120130"),
    ("u2", A, "9010102", "20180503120059,20180503090000"),
    ("u3", H, "9010101", "20180503200000,20180503080000"),
    ("u4", A, "9010102", "20180503104000,20180503090000"),
    ("u4", B, "9010201", "20180503154000,20180503140000"),
    ("u5", H, "9010101", "20180503080000"),
    ("u5", B, "9010201", "20180503120000"),
    ("u5", H, "9010101", "20180503200000"),
    ("u6", B, "9010201", "20180503180000,20180503080000"),
    ("u7", B, "9999999", "20180503120000,20180503080000"),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("ddr", "20180503", "\t".join([m, t, c, "117.1", "31.9", "S1", str(g), "1", "2", "01"]))
            for m, g, c, t in LINES]
    feed_lines = spark.createDataFrame(rows, "feed string, day_id string, line string")
    prof_rows = [(m, "201805", None, "2" if m == "u4" else "1", 30, None, "90101", "Brand", 999.0, "P1", "5", H, "9010101")
                 for m in ("u1", "u2", "u3", "u4", "u5", "u7")]
    profiles = spark.createDataFrame(prof_rows, ", ".join(
        ["mdn string", "month_id string", "name string", "gender string", "age int", "id_number string",
         "number_attr string", "trmnl_brand string", "trmnl_price double", "packg string", "conpot string",
         "resi_grid_id bigint", "resi_county_id string"]))
    admin_rows = [(1, "901", "P", "90101", "C1", "9010101", "K1", "1", "E", "NL", "1"),
                  (2, "901", "P", "90101", "C1", "9010102", "K2", "1", "E", "NL", "0"),
                  (3, "901", "P", "90102", "C2", "9010201", "K3", "2", "E", "YH", "0")]
    admin_raw = spark.createDataFrame(admin_rows, "line_no bigint, prov_id string, prov_name string, city_id string, "
                                      "city_name string, county_id string, county_name string, city_level string, "
                                      "economic_belt string, city_feature1 string, county_type string")
    usable = feeds.usable_lines(feed_lines)
    stays = stays_op.stay_points(usable)
    admin = admin_src.load_admin_codes(admin_raw)
    prof = profiles_src.usable_profiles(profiles)
    city = tourists_op.city_tourists(stays, prof, admin)
    province = tourists_op.province_tourists(stays, prof, admin)
    return {"stays": stays, "city": city, "province": province, "profiles": prof}


def test_stay_minutes_merge_rows_and_truncate(golden):
    got = {(r.mdn, r.grid_id): r.duration for r in golden["stays"].collect()}
    assert got[("u1", A)] == 181
    assert got[("u2", A)] == 180
    assert got[("u3", H)] == 720
    assert got[("u5", H)] == 720 and got[("u5", B)] == 0


def test_city_tourists(golden):
    got = {(r.mdn, r.d_city_id): r.d_stay_time for r in golden["city"].collect()}
    assert got == {("u1", "90101"): 181.0, ("u7", None): 240.0}


def test_province_tourists_are_not_derived_from_cities(golden):
    got = {(r.mdn, r.d_province_id): r.d_stay_time for r in golden["province"].collect()}
    assert got == {("u1", "901"): 181.0, ("u4", "901"): 200.0, ("u5", "901"): 720.0, ("u7", None): 240.0}


def test_home_distance_of_cell_a(golden):
    row = [r for r in golden["city"].collect() if r.mdn == "u1"][0]
    assert row.d_max_distance == pytest.approx(11774.15, abs=0.01)


def test_packed_hash(golden):
    flows = ind.region_indicators(golden["province"], golden["profiles"], "province")
    packed = {(r.key, r.field): r.value for r in ind.pack_indicators(flows, "province").collect()}
    assert packed[("90120180503", "flow")] == "3"
    assert packed[("90120180503", "gender_flow")] == "1:2|2:1"
    assert packed[("null20180503", "flow")] == "1"
    assert packed[("90120180503", "d_stay_time_flow")] == "181.0:1|200.0:1|720.0:1"
