"""The daily chain: idempotent reruns, empty days, resumable backfill and the hash store."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from staytrace.operators import tourists
from staytrace.plans import catalog, daily
from staytrace.plans.inputs import Inputs
from staytrace.sources.sinks import ClientHashStore, ParquetHashStore, publish_levels, read_day_table
from staytrace.sources.tables import TABLE_NAMES, read_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def tables(spark):
    root = data_root("sf0.001")
    return {n: read_table(spark, root, n) for n in ("feed_lines", "profiles", "admin_codes")}


def rows(df):
    """The rows of ``df`` as a multiset (order and nulls do not matter)."""
    return Counter(tuple(r) for r in df.collect())


def test_rerun_of_a_day_replaces_only_that_day(spark, tables, scratch):
    wh = daily.Warehouse(scratch)
    days = daily.delivered_days(tables["feed_lines"])[:3]
    first = rows(daily.run_days(spark, tables["feed_lines"], tables["profiles"], tables["admin_codes"], wh, days, table_prefix=None))
    stays_before = rows(read_day_table(spark, wh.stay_points))
    again = rows(daily.run_days(spark, tables["feed_lines"], tables["profiles"], tables["admin_codes"], wh, days[1:2],
                                table_prefix=None))
    assert not (again - first)
    assert rows(read_day_table(spark, wh.stay_points)) == stays_before
    store = rows(ParquetHashStore(spark, wh.store).read().select("key", "field"))
    assert set(store.values()) == {1}
    assert set(store) == {(key, field) for _, key, field, _ in first}


def test_day_with_only_rejected_lines_leaves_empty_tables(spark, tables, scratch):
    wh = daily.Warehouse(scratch)
    day = daily.delivered_days(tables["feed_lines"])[0]
    daily.run_days(spark, tables["feed_lines"], tables["profiles"], tables["admin_codes"], wh, [day], table_prefix=None)
    assert read_day_table(spark, wh.stay_points).where(F.col("day_id") == day).count() > 0
    # A made-up delivery of the same day in which every line is too short.
    broken = tables["feed_lines"].withColumn("line", F.lit("only\tthree\tfields"))
    out = daily.run_days(spark, broken, tables["profiles"], tables["admin_codes"], wh, [day], table_prefix=None)
    assert out.count() == 0
    for path in (wh.positions, wh.stay_points, wh.city_tourists, wh.province_tourists):
        assert read_day_table(spark, path).where(F.col("day_id") == day).count() == 0
    assert read_day_table(spark, wh.rejects).where(F.col("day_id") == day).count() == tables["feed_lines"].where(
        F.col("day_id") == day).count()


def test_backfill_resumes_after_a_stop(spark, tables, scratch):
    args = (spark, tables["feed_lines"], tables["profiles"], tables["admin_codes"])
    days = daily.delivered_days(tables["feed_lines"])
    first, last = days[0], days[3]
    whole = rows(daily.backfill(*args, daily.Warehouse(os.path.join(scratch, "whole")), first, last, table_prefix=None))
    wh = daily.Warehouse(os.path.join(scratch, "resumed"))
    daily.backfill(*args, wh, first, last, stop_after=2, table_prefix=None)
    assert daily.finished_days(spark, wh) == set(days[:2])
    resumed = rows(daily.backfill(*args, wh, first, last, table_prefix=None))
    assert resumed == whole
    assert daily.finished_days(spark, wh) == set(days[:4])
    batched = rows(daily.backfill(*args, daily.Warehouse(os.path.join(scratch, "batched")), first, last,
                                  days_per_run=3, table_prefix=None))
    assert batched == whole


def test_hash_store_upsert_keeps_absent_fields(spark, scratch):
    store = ParquetHashStore(spark, os.path.join(scratch, "store"))
    a = spark.createDataFrame([("city", "9012023", "flow", "3"), ("city", "9022023", "flow", "1")],
                              "level string, key string, field string, value string")
    store.upsert(a)
    store.upsert(spark.createDataFrame([("city", "9012023", "flow", "5")], a.schema))
    got = {(r.key, r.field): r.value for r in store.read().collect()}
    assert got == {("9012023", "flow"): "5", ("9022023", "flow"): "1"}


class FileClient:
    """A stand-in key-value client that appends hash-sets to a file (made up for the test)."""

    def __init__(self, path):
        self.f = open(path, "a", encoding="utf-8")

    def hset(self, key, mapping):
        for field, value in mapping.items():
            self.f.write(f"{key}\t{field}\t{value}\n")

    def close(self):
        self.f.write("#closed\n")
        self.f.close()


def test_client_store_publishes_and_closes(spark, scratch):
    out = os.path.join(scratch, "kv.txt")
    packed = spark.createDataFrame([("city", f"k{i}", "flow", str(i)) for i in range(50)],
                                   "level string, key string, field string, value string").repartition(3)
    ClientHashStore(lambda: FileClient(out), key_prefix="p:", batch=7).upsert(packed)
    lines = open(out, encoding="utf-8").read().splitlines()
    data = [l for l in lines if not l.startswith("#")]
    assert len(data) == 50 and all(l.startswith("p:k") for l in data)
    assert lines.count("#closed") == 3


def test_written_days_are_registered_for_sql(spark, tables, scratch):
    wh = daily.Warehouse(scratch)
    days = daily.delivered_days(tables["feed_lines"])[:2]
    daily.run_days(spark, tables["feed_lines"], tables["profiles"], tables["admin_codes"], wh, days,
                   table_prefix="reg_test_")
    parts = {r[0] for r in spark.sql("SHOW PARTITIONS reg_test_stay_points").collect()}
    assert parts == {f"day_id={d}" for d in days}
    assert spark.sql("SELECT count(*) FROM reg_test_stay_points").first()[0] == read_day_table(spark, wh.stay_points).count()


def test_unknown_regions_keep_the_value_of_the_last_level(spark, scratch):
    packed = spark.createDataFrame([("province", "null20231001", "flow", "2"), ("city", "null20231001", "flow", "7")],
                                   "level string, key string, field string, value string")
    store = ParquetHashStore(spark, os.path.join(scratch, "store"))
    publish_levels(store, packed)
    assert [r.value for r in store.read().collect()] == ["2"]


def test_jobs_run_one_after_another_from_stored_tables(spark, scratch):
    root = data_root("sf0.001")
    for job in ("merge_location", "stay_points", "city_tourists", "province_tourists"):
        run = getattr(catalog, job)
        assert rows(run(spark, root, scratch)) == rows(run(spark, root)), job


def test_backfill_job_goes_on_in_its_warehouse(spark, scratch, monkeypatch):
    root = data_root("sf0.001")
    monkeypatch.setattr(daily, "register_day_table", lambda *a: None)  # other tests use the same names
    dates = ("20230924", "20230927")
    catalog.backfill_tourism_days(spark, root, *dates, days_per_run=2, warehouse=scratch, stop_after=2)
    assert len(daily.finished_days(spark, daily.Warehouse(scratch))) == 2
    assert rows(catalog.backfill_tourism_days(spark, root, *dates, warehouse=scratch)) == rows(
        catalog.backfill_tourism_days(spark, root, *dates))
    assert len(daily.finished_days(spark, daily.Warehouse(scratch))) == 4


@pytest.mark.parametrize("job", [catalog.current_profiles_upsert, catalog.profile_changes_history])
def test_merging_month_by_month_equals_all_months_at_once(spark, scratch, job):
    root = data_root("sf0.001")
    months = sorted(r[0] for r in read_table(spark, root, "profiles").select("month_id").distinct().collect())
    expected = rows(job(spark, root))
    assert len(months) > 1 and rows(job(spark, root, scratch)) == expected
    assert rows(job(spark, root, scratch)) == expected  # nothing new to merge
    assert rows(job(spark, root, scratch, months[:1])) == expected  # a month merged again, with those after it


def files_of(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_publishing_a_day_leaves_other_days_files(spark, scratch):
    store = ParquetHashStore(spark, scratch)
    schema = "level string, key string, field string, value string"
    publish_levels(store, spark.createDataFrame([("city", f"901{d}", f, "1") for d in ("20231001", "20231002") for f in ("flow", "age_flow")], schema))
    before = files_of(scratch)
    publish_levels(store, spark.createDataFrame([("city", "90120231002", "flow", "9")], schema))
    rewritten = [f for f in files_of(scratch) - before if f.endswith(".parquet") and "day_id=" in f]
    assert rewritten and all("day_id=20231002" in f for f in rewritten)
    assert before <= files_of(scratch)
    assert {(r.key, r.field): r.value for r in store.read().collect()} == {
        ("90120231001", "flow"): "1", ("90120231001", "age_flow"): "1", ("90120231002", "flow"): "9", ("90120231002", "age_flow"): "1"}


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_restating_a_month_tells_what_changed(spark, scratch, monkeypatch, sf):
    monkeypatch.setattr(daily, "register_day_table", lambda *a: None)  # other tests use the same names
    root, wh = data_root(sf), daily.Warehouse(scratch)
    i = Inputs(spark, root)
    daily.store_stay_points(i.usable, wh, daily.delivered_days(i.feed_lines))
    for level in ("city", "province"):
        daily.store_tourists(getattr(i, f"{level}_tourists"), level, wh, daily.delivered_days(i.feed_lines))
    september = {level: rows(read_day_table(spark, path).where("day_id < '20231001'")) for level, path in
                 (("city", wh.city_tourists), ("province", wh.province_tourists))}
    old_stays = files_of(wh.stay_points)

    want = Counter()
    for level, region in (("city", "d_city_id"), ("province", "d_province_id")):
        stays = i.stays.where("day_id like '202310%'")
        was, now = ({(r.day_id, r[region], r.mdn) for r in tourists.region_tourists(stays, i.profiles_usable, i.admin, level, m).collect()}
                    for m in ("202309", "202310"))
        for day, place in {k[:2] for k in was | now}:
            a, b = ({k for k in s if k[:2] == (day, place)} for s in (was, now))
            want[day, level, place, len(a), len(b), len(b - a), len(a - b)] += 1
    got = catalog.restate_month_tourists(spark, root, "202310", scratch)
    assert got.columns == ["day_id", "level", "region_id", "published", "restated", "gained", "lost"]
    assert rows(got) == want and any(k[5] or k[6] for k in want)
    assert files_of(wh.stay_points) == old_stays
    for level, path in (("city", wh.city_tourists), ("province", wh.province_tourists)):
        assert rows(read_day_table(spark, path).where("day_id < '20231001'")) == september[level]
        assert rows(read_day_table(spark, path).select(*getattr(i, f"{level}_tourists").columns)) == rows(getattr(i, f"{level}_tourists"))
    with pytest.raises(ValueError):
        catalog.restate_month_tourists(spark, root, "202401", scratch)


def test_inputs_are_declared_as_sql_tables(spark, scratch):
    """A day that arrives later is added, and what was declared before stays as it was."""
    source, inputs = data_root("odd"), os.path.join(scratch, "inputs")
    lines = read_table(spark, source, "feed_lines")
    last = max(daily.delivered_days(lines))
    for name in TABLE_NAMES:
        table = read_table(spark, source, name)
        (table.where(F.col("day_id") < last) if name == "feed_lines" else table).write.parquet(f"{inputs}/{name}.parquet")
    database = f"declared_{os.path.basename(scratch).replace('-', '_')}".lower()
    first = rows(catalog.sql_table_catalogue(spark, inputs, scratch, database))
    before = files_of(os.path.join(scratch, "tables"))
    assert rows(catalog.sql_table_catalogue(spark, inputs, scratch, database)) == first and files_of(os.path.join(scratch, "tables")) == before
    lines.where(F.col("day_id") == last).write.mode("append").parquet(f"{inputs}/feed_lines.parquet")
    both = rows(catalog.sql_table_catalogue(spark, inputs, scratch, database))
    assert first < both and {k[1] for k in both - first} == {last} and before < files_of(os.path.join(scratch, "tables"))

    other = spark.newSession()
    want = Counter((r.day_id, *(r.line.removesuffix("\r").split("\t") + [None] * 10)[:10]) for r in lines.where("feed = 'dpi'").collect())
    assert Counter((r.day_id, *r[:10]) for r in other.table(f"{database}.dpi").collect()) == want
    assert rows(other.table(f"{database}.profiles").select(*read_table(spark, source, "profiles").columns)) == rows(read_table(spark, source, "profiles"))
    brand = next(k for k in both if k[:3] == ("profiles", "202310", "trmnl_brand"))
    october = read_table(spark, source, "profiles").where("month_id = '202310'")
    assert brand[3:] == ("string", october.count(), october.where("trmnl_brand <> ''").count())
