"""Crowds, give-away places and sector places against plain counts."""

import collections
import statistics

import pytest
from pyspark.sql import functions as F

from staytrace.functions import grid
from staytrace.operators import periods
from staytrace.plans import catalog
from staytrace.plans.inputs import Inputs
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def inputs(spark, request):
    return Inputs(spark, data_root(request.param))


@pytest.fixture(scope="module")
def sightings(inputs):
    return {(r.mdn, r.grid_id, r.seen_at) for r in periods.normalize_feed_times(inputs.usable).collect()}


def test_unusual_crowds(inputs, sightings):
    visitors = collections.defaultdict(set)
    for mdn, cell, at in sightings:
        visitors[cell, at.replace(minute=0, second=0)].add(mdn)
    dates = {at.date() for *_, at in sightings}
    usual = lambda cell, at: sum(len(v) for (c, t), v in visitors.items() if c == cell and t.hour == at.hour and t != at) / (len(dates) - 1)
    want = {(c, t, len(v), usual(c, t)) for (c, t), v in visitors.items() if len(v) >= 2 and len(v) > 3 * usual(c, t)}
    assert {tuple(r) for r in catalog.unusual_crowds(inputs.spark, inputs.root, min_visitors=2).collect()} == want and want


def test_reidentification_risk(inputs, sightings):
    want = set()
    for level in (4, 5, 6, 8, 9):
        step = grid.LEVEL_STEPS[level]
        days = collections.defaultdict(lambda: collections.defaultdict(set))
        for mdn, cell, at in sightings:
            x, y = cell // 10**8, cell // 100 % 10**6
            days[mdn][(x - x % step) * 10**8 + (y - y % step) * 100 + level * 10].add(at.date())
        for places in range(1, 5):
            sets = collections.Counter(frozenset(sorted(own, key=lambda c: (-len(own[c]), c))[:places]) for own in days.values())
            want.add((level, places, len(days), sum(n for n in sets.values() if n == 1), sum(n for n in sets.values() if n < 10)))
    assert {tuple(r) for r in catalog.reidentification_risk(inputs.spark, inputs.root).collect()} == want


def test_sector_places(inputs):
    rows = collections.defaultdict(list)
    for r in inputs.positions.where(F.col("bsid").isNotNull()).collect():
        rows[r.bsid].append(r)
    listed = {r.bsid: r for r in inputs.table("sectors").collect()}
    found = {r.bsid: r for r in catalog.sector_places(inputs.spark, inputs.root).collect()}
    assert found.keys() == rows.keys()
    for bsid, own in rows.items():
        got, placed = found[bsid], [r for r in own if r.longi is not None and r.lati is not None]
        counties = collections.Counter(r.county_id for r in own if r.county_id is not None)
        county = min(counties, key=lambda c: (-counties[c], c)) if counties else None
        assert (got.positions, got.county_id, got.listed) == (len(own), county, bsid in listed)
        assert got.longi == (pytest.approx(statistics.median(r.longi for r in placed)) if placed else None)
        there = listed.get(bsid)
        assert got.county_agrees == (county == there.country_id if county and there and there.country_id else None)
        assert (got.offset_m is None) == (not placed or not there or not there.center_longi or not there.center_lati)
