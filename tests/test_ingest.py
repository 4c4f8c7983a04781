"""Incremental loads: marks, text landing, appends, upserts and reruns."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from climatrail.operators.history import change_mark
from climatrail.operators.ingest import as_text, upsert
from climatrail.plans import job_queries as jq
from climatrail.plans.raw_layer import RawLayer, ingest_daily
from climatrail.sources.schemas import RAW_SITES, RAW_SENSOR_DATA, SENSOR_DATA_SOURCE
from climatrail.sources.tables import read_landed


def test_mark_compares_timestamps_not_text(spark):
    df = spark.createDataFrame(
        [("2025-03-10T08:00:00",), ("2025-03-10 09:00:00",), (None,), ("2025-03-10 08:30:00+00:00",)],
        "reception_time string")
    assert change_mark(df, "reception_time") == dt.datetime(2025, 3, 10, 9)
    assert change_mark(df.where("false"), "reception_time") == dt.datetime(1900, 1, 1)


def test_text_landing_round_trips(spark):
    rows = [
        (dt.datetime(2025, 3, 1, 10, 0, 0, 123400), "AA:BB:CC:DD:EE:FF", float("nan"), None,
         dt.datetime(2025, 3, 1, 10, 0, 5)),
        (dt.datetime(2025, 3, 1, 10, 1), None, 21.1, 1e-05, dt.datetime(2025, 3, 1, 10, 1, 5)),
    ]
    src = spark.createDataFrame(rows, SENSOR_DATA_SOURCE)
    text = as_text(src)
    assert [f.dataType.simpleString() for f in text.schema] == ["string"] * 5
    back = text.select(
        F.col("time").cast("timestamp_ntz"), "device_mac_addr", F.col("temperature").cast("double"),
        F.col("humidity").cast("double"), F.col("reception_time").cast("timestamp_ntz"),
    ).collect()
    t = text.collect()
    assert t[0].humidity is None and t[1].device_mac_addr is None
    assert back[0][0] == rows[0][0] and back[1][3] == 1e-05 and back[1][2] == 21.1
    assert back[0][2] != back[0][2]


def test_append_takes_rows_strictly_after_mark_and_reruns_add_nothing(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.bootstrap()
    landed = spark.createDataFrame(
        [("2025-03-01 10:00:00", "AA:BB:CC:DD:EE:01", "20", "40", "2025-03-01 10:00:05")], RAW_SENSOR_DATA)
    raw.append_text("raw_sensor_data", landed, "0-landed")
    arrivals = spark.createDataFrame([
        (dt.datetime(2025, 3, 1, 10, 0), "AA:BB:CC:DD:EE:01", 20.0, 40.0, dt.datetime(2025, 3, 1, 10, 0, 5)),
        (dt.datetime(2025, 2, 1, 10, 0), "AA:BB:CC:DD:EE:02", 21.0, None, dt.datetime(2025, 3, 1, 10, 0, 6)),
        (dt.datetime(2025, 2, 1, 10, 0), "AA:BB:CC:DD:EE:02", 21.0, None, dt.datetime(2025, 3, 1, 10, 0, 6)),
        (dt.datetime(2025, 3, 1, 11, 0), "AA:BB:CC:DD:EE:03", 22.0, 41.0, None),
    ], SENSOR_DATA_SOURCE)
    n, _ = raw.append_events("raw_sensor_data", arrivals)
    assert n == 2  # equal to the mark and NULL arrival are not taken; repeats are
    assert raw.table("raw_sensor_data").count() == 3
    assert raw.table("raw_sensor_data").where("humidity is null").count() == 2
    n2, _ = raw.append_events("raw_sensor_data", arrivals)
    assert n2 == 0
    assert raw.table("raw_sensor_data").count() == 3


def brute_upsert(table, changes, key, update_cols):
    table = [dict(r) for r in table]
    ts = [dt.datetime.fromisoformat(r["updated_at"]) for r in table if r["updated_at"]]
    mark = max(ts) if ts else dt.datetime(1900, 1, 1)
    for c in sorted(changes, key=lambda c: c["updated_at"]):
        if dt.datetime.fromisoformat(c["updated_at"]) <= mark:
            continue
        hit = [r for r in table if c[key] is not None and r[key] == c[key]]
        for r in hit:
            for col in update_cols:
                r[col] = c[col]
        if not hit:
            table.append(dict(c))
    return sorted(tuple((v is None, str(v)) for v in r.values()) for r in table)


def test_upsert_matches_one_at_a_time_model(spark):
    # Made-up sites: an apostrophe, a NULL description, an id change that must not apply,
    # a NULL reference, a repeated landed row, and an update to NULL.
    cols = RAW_SITES.fieldNames()
    table = [
        ("1", "S1", "North", None, "2024-01-01 00:00:00", "2025-01-01 00:00:00"),
        ("2", "S2", "South", "d", "2024-01-01 00:00:00", "2025-01-02 00:00:00"),
        ("2", "S2", "South", "d", "2024-01-01 00:00:00", "2025-01-02 00:00:00"),
        ("3", None, "Nowhere", None, "2024-01-01 00:00:00", "2025-01-03 00:00:00"),
    ]
    changes = [
        ("9", "S1", "Client's loft", "entrepôt", "2020-01-01 00:00:00", "2025-02-01 00:00:00"),
        ("1", "S1", "North 2", None, "2024-01-01 00:00:00", "2025-02-03 00:00:00"),
        ("2", "S2", "South", None, "2024-01-01 00:00:00", "2025-02-02 00:00:00"),
        ("4", "S4", "New", "n", "2025-02-01 00:00:00", "2025-02-04 00:00:00"),
        ("44", "S4", "New 2", "m", "2025-02-05 00:00:00", "2025-02-06 00:00:00"),
        ("5", None, "Ghost", None, "2025-02-01 00:00:00", "2025-02-07 00:00:00"),
        ("1", "S1", "Too old", None, "2024-01-01 00:00:00", "2025-01-03 00:00:00"),
    ]
    new, taken = upsert(spark.createDataFrame(table, RAW_SITES), spark.createDataFrame(changes, RAW_SITES),
                        key="site_ref", update_cols=["site_name", "description", "updated_at"])
    got = sorted(tuple((v is None, str(v)) for v in r) for r in new.collect())
    want = brute_upsert([dict(zip(cols, r)) for r in table], [dict(zip(cols, r)) for r in changes],
                        "site_ref", ["site_name", "description", "updated_at"])
    assert got == want
    assert taken.count() == 6


@pytest.mark.parametrize("name", ["ingest_upsert_sites", "ingest_upsert_devices"])
def test_upsert_queries_match_model(spark, sf001, name):
    table_name, changes_name, key, update = {
        "ingest_upsert_sites": ("raw_sites", "site_changes", "site_ref", ["site_name", "description", "updated_at"]),
        "ingest_upsert_devices": ("raw_devices", "device_changes", "device_mac_addr", ["site_ref", "updated_at"]),
    }[name]
    got = sorted(tuple((v is None, str(v)) for v in r) for r in getattr(jq, name)(spark, sf001).collect())
    table = [r.asDict() for r in read_landed(spark, sf001, table_name).collect()]
    changes = [r.asDict() for r in read_landed(spark, sf001, changes_name).collect()]
    assert got == brute_upsert(table, changes, key, update)


def test_daily_ingest_second_run_loads_nothing(spark, sf0001, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.adopt(sf0001)
    sources = jq.source_tables(spark, sf0001)
    first = {r.table_name: (r.rows_loaded, r.rows_after) for r in ingest_daily(raw, sources).collect()}
    second = {r.table_name: (r.rows_loaded, r.rows_after) for r in ingest_daily(raw, sources).collect()}
    assert all(v[0] > 0 for v in first.values())
    assert {k: v[0] for k, v in second.items()} == dict.fromkeys(second, 0)
    assert {k: v[1] for k, v in second.items()} == {k: v[1] for k, v in first.items()}


def test_bootstrap_never_replaces(spark, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    assert sorted(raw.bootstrap()) == sorted(["raw_sites", "raw_devices", "raw_sensor_data",
                                               "raw_device_heartbeats"])
    assert raw.bootstrap() == []
    assert raw.table("raw_sensor_data").count() == 0


def test_recorded_marks_equal_a_scan(spark, sf0001, tmp_path):
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.adopt(sf0001)
    ingest_daily(raw, jq.source_tables(spark, sf0001))
    for name in ("raw_sensor_data", "raw_device_heartbeats"):
        assert all(v is not None for v in raw.store.load_summaries(name).values())
        assert raw.mark(name) == change_mark(raw.table(name), "reception_time")


def test_rerun_after_stop_equals_uninterrupted_run(spark, sf0001, tmp_path):
    from climatrail.plans.raw_layer import RAW_TABLES, with_event_day

    sources = jq.source_tables(spark, sf0001)
    once = RawLayer(spark, str(tmp_path / "once"))
    once.adopt(sf0001)
    ingest_daily(once, sources)

    stopped = RawLayer(spark, str(tmp_path / "stopped"))
    stopped.adopt(sf0001)
    ingest_daily(stopped, sources, only=["raw_sensor_data", "raw_sites"])
    # A heartbeat load interrupted before its commit leaves only a hidden staging folder.
    partial = with_event_day(read_landed(spark, sf0001, "raw_device_heartbeats").limit(10))
    partial.write.parquet(stopped.store.path("raw_device_heartbeats") + "/_staging-interrupted")
    # Readers never see the half-written load.
    landed = read_landed(spark, sf0001, "raw_device_heartbeats").count()
    assert stopped.table("raw_device_heartbeats").count() == landed
    ingest_daily(stopped, sources)
    ingest_daily(stopped, sources)  # a second rerun changes nothing
    for name in RAW_TABLES:
        a, b = once.table(name), stopped.table(name)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, name
