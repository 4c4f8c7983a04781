"""Calendar, rules file reader, MAC format, version keys and anomaly scores."""

import datetime as dt
import math
import statistics
from decimal import Decimal

from pyspark.sql import functions as F

from climatrail.functions.mac import is_mac_violation
from climatrail.operators.analytics import reading_anomaly_scores
from climatrail.operators.calendar import dim_dates
from climatrail.sources.tables import read_rules_csv


def test_calendar(spark):
    d = dim_dates(spark)
    assert d.count() == 22280
    r = d.where(F.col("date_day") == F.lit("2025-01-05").cast("date")).first()
    assert r.date_sk == 20250105
    assert r.day_of_week == 1 and r.day_name == "Sunday"
    assert r.month_name == "January"
    assert r.week_start_date == dt.date(2025, 1, 5) and r.week_end_date == dt.date(2025, 1, 11)
    assert d.agg(F.min("date_day"), F.max("date_day")).first() == (dt.date(1990, 1, 1), dt.date(2050, 12, 31))


def test_rules_csv_reader(spark, tmp_path):
    # A made-up rules file: quoted text with a comma and an apostrophe, an empty bound.
    path = tmp_path / "rules.csv"
    path.write_text(
        "id,site_ref,metric_type,min_allowed,max_allowed,criticality,description,created_at,updated_at\n"
        '1,ST000001,humidity_floor,35.5,,LOW,"floor, client\'s room",2024-12-01 00:00:00,2024-12-02 00:00:00\n'
        '2,ST000001,uptime_ratio,0.95,,HIGH,uptime,2024-12-01,2024-12-03 10:00:00\n'
    )
    rows = read_rules_csv(spark, str(path)).orderBy("id").collect()
    assert rows[0].min_allowed == Decimal("35.500000") and rows[0].max_allowed is None
    assert rows[0].description == "floor, client's room"
    assert rows[1].min_allowed == Decimal("0.950000")
    assert rows[1].created_at == dt.datetime(2024, 12, 1)


def test_mac_format(spark):
    cases = {
        "AA:BB:CC:DD:EE:FF": False, "aa:bb:cc:dd:ee:ff": False, "AA-BB-CC-DD-EE-FF": True,
        "AA:BB:CC:DD:EE:GG": True, "AA:BB:CC:DD:EE": True, "AA:BB:CC:DD:EE:F\n": True, None: False,
    }
    df = spark.createDataFrame([(k,) for k in cases], "m string")
    got = {r.m: r.v for r in df.select("m", is_mac_violation("m").alias("v")).collect()}
    assert got == cases


def test_anomaly_scores_match_brute_force(spark):
    # Made-up readings: one device-hour group with spread, one constant group, one NaN.
    rows = []
    for i, t in enumerate([20.0, 21.0, 22.0, 35.0]):
        rows.append(("d", "s", dt.datetime(2025, 2, 1 + i, 8, 0), dt.date(2025, 2, 1 + i), t, 50.0))
    rows.append(("d", "s", dt.datetime(2025, 2, 1, 9, 0), dt.date(2025, 2, 1), 20.0, 50.0))
    rows.append(("d", "s", dt.datetime(2025, 2, 2, 9, 0), dt.date(2025, 2, 2), 20.0, 50.0))
    rows.append(("d", "s", dt.datetime(2025, 2, 3, 9, 0), dt.date(2025, 2, 3), float("nan"), 50.0))
    df = spark.createDataFrame(rows, "device_sk string, site_sk string, event_ts timestamp_ntz, "
                                     "event_day date, temperature_celsius double, humidity_percentage double")
    out = {r.event_ts: r for r in reading_anomaly_scores(df, z_threshold=1.5).collect()}
    temps = [20.0, 21.0, 22.0, 35.0]
    mean, sd = statistics.fmean(temps), statistics.pstdev(temps)
    for i, t in enumerate(temps):
        r = out[dt.datetime(2025, 2, 1 + i, 8, 0)]
        assert math.isclose(r.temperature_z, abs(t - mean) / sd)
        assert r.is_anomaly == (abs(t - mean) / sd > 1.5)
    assert out[dt.datetime(2025, 2, 1, 9, 0)].anomaly_score == 0.0
    assert out[dt.datetime(2025, 2, 3, 9, 0)].is_anomaly is True


def test_device_health_alerts_match_brute_force(spark):
    from climatrail.operators.analytics import device_health_alerts

    # Made-up device-day health rows, including NULL measures.
    rows = [
        ("a", "s", dt.date(2025, 2, 1), 720, 50, -60.0, 50_000, 720),    # healthy
        ("b", "s", dt.date(2025, 2, 1), 100, 6, -90.0, 10_000, 50),      # every alert
        ("c", "s", dt.date(2025, 2, 1), 1440, 100, None, None, 1440),    # NULLs raise nothing
        ("d", "s", dt.date(2025, 2, 1), 1440, 100, -70.0, 30_000, 1295), # 0.899 in sync
    ]
    df = spark.createDataFrame(rows, "device_sk string, site_sk string, event_day_sk date, "
                                     "total_heartbeats bigint, heartbeat_coverage_percentage bigint, "
                                     "avg_rssi_dbm double, min_free_heap_bytes int, ntp_sync_count bigint")
    got = {r.device_sk: (r.low_coverage, r.weak_signal, r.low_memory, r.clock_unsynced, r.alerts)
           for r in device_health_alerts(df).collect()}
    assert got == {"b": (True, True, True, True, 4), "d": (False, False, False, True, 1)}
