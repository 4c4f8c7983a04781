"""Missing rows and the site scorecard on small made-up tables."""

import datetime as dt
from decimal import Decimal

from climatrail.operators.analytics import site_scorecard
from climatrail.operators.ingest import missing_rows
from climatrail.sources.schemas import RAW_SENSOR_DATA, SENSOR_DATA_SOURCE


def test_missing_rows(spark):
    t = lambda d: dt.datetime(2025, 3, d, 12)
    nan = float("nan")
    source = spark.createDataFrame(
        [(t(1), "A", 20.5, 40.0, t(1))] * 3 + [(t(1), "A", nan, None, t(2)), (t(1), "a", 1.0, 1.0, t(2)), (None, "B", 1.0, 1.0, None)],
        SENSOR_DATA_SOURCE)
    landed = spark.createDataFrame(
        [("2025-03-01T12:00:00+00:00", "A", "20.50", "40", "2025-03-01 12:00:00"),
         ("2025-03-01 12:00:00", "A", "NaN", None, "2025-03-02 12:00:00.000000"),
         ("2025-03-01 12:00:00", "A", "1.0", "1.0", "2025-03-02 12:00:00"),
         ("2025-02-01 12:00:00", "C", "1.0", "1.0", "2025-02-01 12:00:00")], RAW_SENSOR_DATA)
    assert sorted(map(tuple, missing_rows(source, landed).collect()), key=str) == [
        (None, 1, 1), (dt.date(2025, 3, 1), 3, 2), (dt.date(2025, 3, 2), 2, 1)]
    assert missing_rows(source.limit(0), landed).count() == 0


def test_scorecard_counts_devices_once(spark):
    day, next_day = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    fact = "device_sk string, site_sk string, event_day_sk date, {} long"
    # Device 1 has two versions and site 7 has two, on one day; device 2 only sends heartbeats.
    reading = spark.createDataFrame([("d1", "s1", day, 5), ("d1b", "s2", day, 6)], fact.format("total_readings"))
    health = spark.createDataFrame([("d1", "s1", day, 3), ("d2", "s2", day, 4), ("d2", "s2", next_day, 1)],
                                   fact.format("total_heartbeats"))
    summary = spark.createDataFrame([("s2", day, Decimal("0.50"), 1)], "site_sk string, event_day_sk date, "
                                    "compliance_rate decimal(3,2), nb_critical_violations long")
    devices = spark.createDataFrame([("d1", 1), ("d1b", 1), ("d2", 2)], "device_sk string, device_source_id int")
    sites = spark.createDataFrame([("s1", 7, "Old", False), ("s2", 7, "New", True)],
                                  "site_sk string, site_source_id int, site_name string, is_current boolean")
    found = site_scorecard(reading, health, summary, devices, sites).orderBy("event_day_sk").collect()
    assert [tuple(r) for r in found] == [(7, day, "New", 11, 1, 7, 2, 1, Decimal("0.50"), 1),
                                         (7, next_day, "New", 0, 0, 1, 1, 1, None, None)]
