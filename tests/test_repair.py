"""Facts repaired after late site and device changes equal a full rebuild, and other days keep their files."""

import datetime as dt

import pytest
from golden import A, B, T0, golden_tables

from climatrail.operators.temporal import changed_intervals
from climatrail.plans import job_queries as jq
from climatrail.plans import jobs
from climatrail.plans.warehouse import Warehouse
from climatrail.sources.schemas import RAW_DEVICES, RAW_SENSOR_DATA
from climatrail.sources.tables import read_landed

GRAIN = ("event_day_sk", "device_sk", "site_sk", "total_readings")


def by_day(fact):
    days = {}
    for r in fact.select(*GRAIN).collect():
        days.setdefault(r[0], set()).add(tuple(r)[1:])
    return days


def files(folder):
    return {str(p): p.stat().st_mtime_ns for p in folder.rglob("*.parquet") if "fct_daily" in str(p)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_landed_tables(spark, data_dir, name):
    folder, run_at = f"{data_dir}/{name}", dt.datetime(2025, 3, 9, 1)
    early = {n: read_landed(spark, folder, n).where(f"CAST(updated_at AS TIMESTAMP_NTZ) <= TIMESTAMP_NTZ'{run_at}'")
             for n in ("site_changes", "device_changes")}
    before = by_day(Warehouse(spark, folder, tables=early).fct_daily_sensor_reading())
    after = by_day(Warehouse(spark, folder).fct_daily_sensor_reading())
    want = {(d, len(b), len(a), sum(x[-1] for x in b), sum(x[-1] for x in a), a != b)
            for d in before.keys() | after.keys() for b, a in [(before.get(d, set()), after.get(d, set()))]}
    assert {tuple(r) for r in jq.repair_facts_after_moves(spark, folder, run_at).collect()} == want
    assert 0 < sum(r[-1] for r in want) < len(want)


def test_only_wrong_days_are_replaced(spark, tmp_path):
    # Made-up late changes: device B moves on the 10th at noon; on the 12th, its only day, A moves to a site nobody knows.
    tables = golden_tables(spark)
    tables["raw_sensor_data"] = tables["raw_sensor_data"].unionByName(spark.createDataFrame(
        [("2024-01-09 08:00:00", B, "18", "40", T0), ("2024-01-12 08:00:00", A, "18", "40", T0)], RAW_SENSOR_DATA))
    late = tables["device_changes"].unionByName(spark.createDataFrame([("10", A, "NOWHERE", T0, "2024-01-11 00:00:00")], RAW_DEVICES))
    out = jobs.FactStore(spark, str(tmp_path))
    jobs.build_reading_fact(Warehouse(spark, "unused", tables=tables | {"device_changes": late.limit(0)}), out)
    stored = files(tmp_path)
    w = Warehouse(spark, "unused", tables=tables | {"device_changes": late})
    report = {r[0].day: tuple(r)[1:] for r in jobs.repair_reading_fact(w, out).collect()}
    assert report == {9: (1, 1, 1, 1, False), 10: (2, 3, 5, 5, True), 12: (1, 0, 1, 0, True)}
    kept = {p: t for p, t in files(tmp_path).items() if "2024-01-09" in p}
    assert kept and kept.items() <= stored.items()
    full = w.fct_daily_sensor_reading()
    assert sorted(out.read(jobs.READING_FACT, full).collect()) == sorted(full.collect())
    now = files(tmp_path)
    assert not any(r.is_changed for r in jobs.repair_reading_fact(w, out).collect()) and files(tmp_path) == now


def test_changed_intervals(spark):
    # Made-up segments of one device: unchanged, closed earlier, gone, and new.
    day = lambda n: n and dt.datetime(2025, 1, n)
    schema = "device_mac_addr string, device_sk string, site_sk string, seg_from timestamp_ntz, seg_to timestamp_ntz"
    make = lambda rows: spark.createDataFrame([("m", d, "s", day(a), day(b)) for d, a, b in rows], schema)
    found = changed_intervals(make([("same", 1, 5), ("closed", 5, None), ("gone", 2, 3)]),
                              make([("same", 1, 5), ("closed", 5, 9), ("new", 9, None)]))
    assert sorted((r[1].day, r[2] and r[2].day) for r in found.collect()) == [(2, 3), (9, None), (9, None)]
