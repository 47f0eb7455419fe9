"""Moves, outings and joint visits against plain scans of all sightings."""

import collections
import itertools
import math

import pytest
from pyspark.sql import functions as F

from staytrace.functions import grid
from staytrace.operators import moves, periods
from staytrace.plans import catalog
from staytrace.plans.inputs import Inputs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, request):
    return Inputs(spark, data_root(request.param))


def centre(cell):
    half = grid.LEVEL_STEPS[cell % 100 // 10] // 2
    return (cell // 10**8 + half) / 1e4, (cell // 100 % 10**6 + half) / 1e4


def metres(a, b):
    (x1, y1), (x2, y2) = ([math.radians(c) for c in centre(cell)] for cell in (a, b))
    h = math.sin((y2 - y1) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x2 - x1) / 2) ** 2
    return 2 * 6378137.0 * math.asin(math.sqrt(h))


@pytest.mark.parametrize("minutes", [15, 240])
def test_implausible_moves_equal_a_scan(inputs, minutes):
    sightings = periods.normalize_feed_times(inputs.usable)
    want = {}
    for mdn, seen in itertools.groupby(sorted({(r.mdn, r.seen_at, r.grid_id) for r in sightings.collect()}), lambda r: r[0]):
        for (_, t0, g0), (_, t1, g1) in itertools.pairwise(seen):
            far, hours = metres(g0, g1), (t1 - t0).total_seconds() / 3600
            if far > 10_000 and (not hours or far / 1000 / hours > 400):
                want[mdn, t1, g1] = (t0, g0, far, far / 1000 / hours if hours else None)
    got = {(r.mdn, r.seen_at, r.grid_id): (r.from_seen_at, r.from_grid_id, r.distance_m, r.speed_kmh)
           for r in moves.implausible_moves(sightings, max_kmh=400, bucket_minutes=minutes).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k][:2] == v[:2] and got[k][2:] == pytest.approx(v[2:]) for k, v in want.items())


def scan_outings(located):
    """Every subscriber's sightings in order, cut where they leave or reach the home city."""
    rows = sorted({tuple(r) for r in located.select("mdn", "seen_at", "grid_id", "county_id", "city_id", "home_city_id", "home_m").collect()})
    for mdn, seen in itertools.groupby(rows, lambda r: r[0]):
        stretches = [(away, list(part)) for away, part in itertools.groupby(seen, lambda r: r[4] != r[5])]
        for i, (away, part) in enumerate(stretches):
            first, last, far = part[0], part[-1], max((r[6] for r in part if r[6]), default=0)
            if away and (last[1] - first[1]).total_seconds() // 60 > 180 and far > 10_000:
                yield (mdn, first[5], stretches[i - 1][1][-1][1] if i else None, first[1], last[1],
                       stretches[i + 1][1][0][1] if i + 1 < len(stretches) else None, [c for c, _ in itertools.groupby(r[4] for r in part)], far)


@pytest.mark.parametrize("minutes", [15, 180])
def test_outings_equal_a_scan(inputs, minutes):
    located = moves.sightings_with_home(periods.normalize_feed_times(inputs.usable), inputs.profiles_usable, inputs.admin)
    want = sorted(scan_outings(located), key=str)
    assert want and sorted(map(tuple, moves.outing_routes(located, bucket_minutes=minutes).collect()), key=str) == want


def test_short_outings_between_long_ones_stay_apart(spark):
    """Made-up sightings, a minute apart where cities change, with a home that moves between months."""
    def at(day, minute, city, home="H"):
        return ("m", f"2023-{day} {minute // 60:02}:{minute % 60:02}:00", 1, city, city, home, 20_000.0)

    rows = [at("09-30", 0, "H"), at("09-30", 1, "A"), at("09-30", 200, "A"), at("09-30", 201, "H"), at("09-30", 202, "B"), at("09-30", 203, "H"),
            at("09-30", 204, "A"), at("09-30", 300, "B"), at("09-30", 301, "A"), at("09-30", 400, "A"), at("10-01", 1, "H", "A"), at("10-01", 2, "A", "A")]
    located = (spark.createDataFrame(rows, "mdn string, at string, grid_id long, county_id string, city_id string, home_city_id string, home_m double")
               .withColumn("seen_at", F.col("at").cast("timestamp_ntz")))
    want = sorted(scan_outings(located), key=str)
    got = sorted(map(tuple, moves.outing_routes(located).collect()), key=str)
    assert got == want and [r[6] for r in got] == [["A"], ["A", "B", "A", "H"]]


def test_a_busy_handset_is_ordered_in_many_tasks(inputs):
    """Sightings are sorted per subscriber and time bucket; only bucket ends per subscriber alone."""
    plan = catalog.implausible_moves(inputs.spark, inputs.root)._jdf.queryExecution().sparkPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert "bucket" in windows[-1].split("windowspecdefinition(")[1].split("seen_at")[0] and len(windows) == 2
