"""Jobs without exact SQL checked against brute-force versions, round trips and bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from staytrace.operators import graph
from staytrace.plans import catalog
from staytrace.plans.inputs import Inputs
from tests.conftest import data_root


def haversine(lon1, lat1, lon2, lat2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(min(1.0, h)))


@pytest.fixture(scope="module")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="module")
def tourists(spark, root):
    return Inputs(spark, root).city_tourists.toPandas()


def test_scenic_area_cells_match_a_python_polygon_test(spark, root):
    areas = spark.read.parquet(f"{root}/scenic_areas.parquet").toPandas()
    got = {(r.scenic_id, r.grid_id) for r in catalog.scenic_area_cells(spark, root).collect()}
    want = set()
    for a in areas.itertuples():
        try:
            poly = [tuple(float(x) for x in v.split(",")) for v in a.boundary.strip().split(";")]
        except ValueError:
            continue
        if len(poly) < 3 or any(len(v) != 2 for v in poly):
            continue
        xs = [v[0] for v in poly]
        ys = [v[1] for v in poly]
        for x in range(int(math.floor(min(xs) * 10000 / 50)) * 50 - 50, int(max(xs) * 10000) + 100, 50):
            for y in range(int(math.floor(min(ys) * 10000 / 50)) * 50 - 50, int(max(ys) * 10000) + 100, 50):
                px, py = (x + 25) / 10000.0, (y + 25) / 10000.0
                inside = False
                for i in range(len(poly)):
                    (ax, ay), (bx, by) = poly[i], poly[i - 1]
                    if (ay > py) != (by > py) and px < (bx - ax) * (py - ay) / (by - ay) + ax:
                        inside = not inside
                if inside:
                    want.add((a.scenic_id, x * 100000000 + y * 100 + 40))
    assert got == want and len(want) > 0


def test_scenic_visits_daily_against_pandas(spark, root):
    got = catalog.scenic_visits_daily(spark, root).toPandas()
    s = catalog.normalize_feed_times(spark, root).select("day_id", "mdn", "grid_id", "seen_at").toPandas()
    cells = catalog.scenic_area_cells(spark, root).select("scenic_id", "grid_id").toPandas()
    inside = s.merge(cells, on="grid_id")
    want = inside.groupby(["day_id", "mdn", "scenic_id"]).seen_at.agg(["min", "max"]).reset_index()
    last = s.groupby(["day_id", "mdn"]).seen_at.max().rename("last").reset_index()
    want = want.merge(last, on=["day_id", "mdn"])
    want["want_status"] = np.where(want["last"] > want["max"], 0, 1)
    m = got.merge(want, on=["day_id", "mdn", "scenic_id"], how="outer", indicator=True)
    assert (m["_merge"] == "both").all()
    assert (m.d_arrive_time == m["min"]).all() and (m.d_leave_time == m["max"]).all()
    assert (m.status == m.want_status).all()
    assert np.allclose(m.d_stay_time, (m["max"] - m["min"]).dt.total_seconds() / 3600.0)


def test_destination_rank_matches_power_iteration(spark, root):
    t = Inputs(spark, root).city_tourists
    edges = graph.city_moves(t).toPandas()
    got = {r.d_city_id: r.rank for r in catalog.destination_rank(spark, root).collect()}
    nodes = sorted(set(edges.src) | set(edges.dst))
    idx = {c: k for k, c in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for e in edges.itertuples():
        w[idx[e.src], idx[e.dst]] += e.w
    r = np.full(n, 1.0 / n)
    out = w.sum(1)
    for _ in range(3000):
        dangling = r[out == 0].sum()
        r = 0.15 / n + 0.85 * ((r[out > 0] / out[out > 0]) @ w[out > 0] + dangling / n)
    assert set(got) == set(nodes)
    assert max(abs(got[c] - r[idx[c]]) for c in nodes) < 1e-9
    assert sum(got.values()) == pytest.approx(1.0)


def test_approx_distinct_visitors_within_bounds(spark, root, tourists):
    got = {r.d_city_id: r.visitors_estimate for r in catalog.approx_distinct_visitors(spark, root).collect()}
    exact = tourists[tourists.d_city_id.notna()].groupby("d_city_id").mdn.nunique()
    assert set(got) == set(exact.index)
    for city, n in exact.items():
        if n < 100:
            assert got[city] == n
        else:
            assert abs(got[city] - n) <= 0.05 * n


def test_approx_stay_quantiles_rank_error(spark, root, tourists):
    got = catalog.approx_stay_quantiles(spark, root).toPandas()
    t = tourists[tourists.d_city_id.notna()]
    for r in got.itertuples():
        vals = sorted(t[(t.day_id == r.day_id) & (t.d_city_id == r.d_city_id)].d_stay_time)
        n = len(vals)
        assert r.tourists == n
        for p, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            lo = min(max(math.floor((p - 0.01) * n), 1), n)
            hi = min(max(math.ceil((p + 0.01) * n), 1), n)
            assert v in vals[lo - 1: hi]


def test_sample_panel_is_a_repeatable_subset(spark, root, tourists):
    a = catalog.sample_tourist_panel(spark, root).toPandas()
    b = catalog.sample_tourist_panel(spark, root).toPandas()
    key = ["day_id", "mdn", "d_city_id"]
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))
    merged = a.merge(tourists, how="left", on=list(a.columns), indicator=True)
    assert (merged["_merge"] == "both").all()
    n = len(tourists)
    assert abs(len(a) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)


def test_heavy_cells_bounds(spark, root):
    s = catalog.normalize_feed_times(spark, root).where("grid_id is not null").toPandas()
    exact = s.groupby("grid_id").size().sort_values(ascending=False)
    got = {r.grid_id: r.sightings_estimate for r in catalog.heavy_cells_sketch(spark, root).collect()}
    slack = 0.001 * len(s)
    assert len(got) <= 100
    for g, est in got.items():
        assert exact[g] <= est <= exact[g] + slack
    hundredth = exact.iloc[min(99, len(exact) - 1)]
    assert set(exact[exact > hundredth + slack].index) <= set(got)


def test_overnight_tourists_against_pandas(spark, root, tourists):
    got = {tuple(r) for r in catalog.overnight_tourists(spark, root).collect()}
    s = catalog.normalize_feed_times(spark, root).toPandas()
    adm = catalog.load_admin_codes(spark, root).select("county_id", "city_id").toPandas()
    s = s.merge(adm, on="county_id")
    s = s[s.seen_at.dt.hour < 5]
    s["day_id"] = (s.seen_at.dt.normalize() - pd.Timedelta(days=1)).dt.strftime("%Y%m%d")
    keys = set(zip(s.day_id, s.mdn, s.city_id))
    want = {(r.day_id, r.mdn, r.d_city_id) for r in tourists.itertuples()
            if r.d_city_id is not None and (r.day_id, r.mdn, r.d_city_id) in keys}
    assert got == want


def test_spending_model_beats_the_median(spark, root):
    i = Inputs(spark, root)
    pred = catalog.spending_grade_model(spark, root)
    act = i.profiles_usable.where("month_id = '202310' and conpot is not null").select(
        "mdn", F.col("conpot").cast("int").alias("a"))
    train = i.profiles_usable.where("month_id = '202309' and conpot is not null").toPandas()
    med = float(np.median(train.conpot.astype(int)))
    j = pred.join(act, "mdn").toPandas()
    mae = (j.predicted_conpot.astype(int) - j.a).abs().mean()
    base = (j.a - med).abs().mean()
    assert mae <= 0.85 * base
    assert pred.count() == i.profiles_usable.where("month_id = '202310'").count()


def test_hotspots_cover_every_stay(spark, root):
    h = catalog.stay_hotspots_kmeans(spark, root).toPandas()
    stays = catalog.stay_points(spark, root).toPandas()
    assert len(h) == 8
    assert h.stay_points.sum() == len(stays)
    assert h.minutes.sum() == stays.duration.sum()


def test_grid_dimension_sizes(spark, root):
    d = catalog.grid_cell_dimension(spark, root).toPandas()
    for r in d.head(50).itertuples():
        assert r.width_m == pytest.approx(haversine(r.min_lon, r.min_lat, r.max_lon, r.min_lat))
        assert r.height_m == pytest.approx(haversine(r.min_lon, r.min_lat, r.min_lon, r.max_lat))
        nw, ne, se, sw = r.outline
        assert (nw["lon"], nw["lat"], se["lon"], se["lat"]) == (r.min_lon, r.max_lat, r.max_lon, r.min_lat)
        assert r.area_m2 == r.nominal_m ** 2


def test_scenic_audit_is_the_symmetric_difference(spark, root):
    audit = catalog.scenic_cell_list_audit(spark, root).toPandas()
    poly = {tuple(r) for r in catalog.scenic_area_cells(spark, root).select("scenic_id", "grid_id").collect()}
    missing = {(r.scenic_id, r.grid_id) for r in audit.itertuples() if r.status == "missing"}
    listed_only = {(r.scenic_id, r.grid_id) for r in audit.itertuples() if r.status == "listed_only"}
    assert missing <= poly and not (listed_only & poly)
    assert audit[audit.status == "unknown_name"].scenic_id.isna().all()
