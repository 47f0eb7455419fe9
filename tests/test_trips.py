"""Trip runs checked against a sequential Python scan of the same located sightings."""

import math

import pytest

from staytrace.operators import trips
from staytrace.plans import catalog
from staytrace.plans.inputs import Inputs
from tests.conftest import data_root


def hav(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, h)))


def scan_runs(rows):
    """Runs of equal region over rows sorted by (seen_at, grid_id, county_id)."""
    runs = []
    for r in rows:
        if runs and runs[-1]["region"] == r["region"]:
            cur = runs[-1]
            cur["track"] += hav(cur["last_lon"], cur["last_lat"], r["lon"], r["lat"])
            cur.update(last=r["seen_at"], last_lon=r["lon"], last_lat=r["lat"], far=max(cur["far"], r["home_m"]))
        else:
            runs.append(dict(region=r["region"], home=r["home_region"], first=r["seen_at"], last=r["seen_at"],
                             last_lon=r["lon"], last_lat=r["lat"], track=0.0, far=r["home_m"]))
    return runs


@pytest.mark.parametrize("part_col,bucket", [("day_id", 15), ("seen_month_id", 60), ("day_id", 180)])
def test_city_runs_match_a_sequential_scan(spark, part_col, bucket):
    root = data_root("sf0.01")
    i = Inputs(spark, root)
    sightings = catalog.normalize_feed_times(spark, root)
    loc = trips.located_sightings(sightings, i.profiles_usable, i.admin, "city", part_col)
    got = trips.trips(trips.region_runs(loc, bucket)).toPandas()
    rows = loc.toPandas().sort_values(["part", "mdn", "seen_at", "grid_id", "county_id"])
    want = {}
    for (part, mdn), g in rows.groupby(["part", "mdn"], sort=False):
        runs = scan_runs(g.to_dict("records"))
        for k, run in enumerate(runs):
            minutes = (run["last"] - run["first"]).total_seconds() / 60
            if minutes > 180 and run["far"] > 10000:
                prev = runs[k - 1]["region"] if k else None
                homes = [x["last"] for x in runs[:k] if x["region"] == x["home"]]
                want[(part, mdn, run["first"])] = (run["region"], run["last"], round(run["track"], 3),
                                                  round(run["far"], 3), 1 if k == len(runs) - 1 else 0, prev,
                                                  homes[-1] if homes else None)
    have = {}
    for r in got.itertuples():
        dep = None if r.departure_time is None or r.departure_time != r.departure_time else r.departure_time
        have[(r.part, r.mdn, r.first["seen_at"])] = (r.region, r.last["seen_at"], round(r.track_m, 3),
                                                     round(r.max_home_m, 3), r.status, r.o_region, dep)
    assert len(want) > 0
    assert have.keys() == want.keys()
    for k in want:
        w, h = want[k], have[k]
        assert (h[0], h[1], h[4], h[5]) == (w[0], w[1], w[4], w[5])
        assert h[2] == pytest.approx(w[2], abs=0.01) and h[3] == pytest.approx(w[3], abs=0.01)
        assert (h[6] is None and w[6] is None) or h[6] == w[6]


def test_a_handset_that_jumps_between_cities_leaves_two_rows_a_bucket(spark):
    # Made-up sightings: a minute in one city, the next in the other, for two hours.
    located = spark.sql("""
        SELECT 'd' AS part, 'm' AS mdn, timestamp_ntz'2023-10-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id) AS seen_at,
               id AS grid_id, 'c' AS county_id, if(id % 2 = 0, 'a', 'b') AS region, 'a' AS home_region,
               100.0D AS lon, 30.0D AS lat, 0.0D AS home_m FROM range(120)""")
    assert trips.region_runs(located).count() <= 2 * 120 / trips.BUCKET_MINUTES


def test_trip_tables_have_their_columns(spark):
    root = data_root("sf0.001")
    daily = catalog.city_trips_daily(spark, root)
    assert daily.columns == ["day_id", "mdn", "source_city_id", "source_city_type", "departure_time", "d_city_id",
                             "d_arrive_time", "d_leave_time", "status", "o_city_id", "d_stay_time",
                             "d_stay_time_day", "d_max_distance", "d_arrive_means", "d_track_distance"]
    prov = catalog.province_trips_monthly(spark, root)
    assert prov.columns == ["month_id", "mdn", "source_city_id", "source_city_type", "d_province_id", "d_arrive_time",
                            "d_leave_time", "status", "d_stay_time", "d_stay_time_day", "d_arrive_means"]
    assert prov.where("d_stay_time * 60 <= 180").count() == 0
