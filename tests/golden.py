"""Golden case tables: two sites, two devices (one moving mid-day), one unknown device.

Every site, device, reading and rule here is made up for the test.
"""

import datetime as dt
from decimal import Decimal

from climatrail.sources.schemas import (
    CONFORMITY_RULES,
    RAW_DEVICE_HEARTBEATS,
    RAW_DEVICES,
    RAW_SENSOR_DATA,
    RAW_SITES,
)

A, B, C = "0A:00:00:00:00:0A", "0A:00:00:00:00:0B", "0A:00:00:00:00:0C"
T0 = "2024-01-01 00:00:00"


def rule(i, metric, lo, hi, crit):
    def d(v):
        return None if v is None else Decimal(str(v))

    return (i, "SITE0001", metric, d(lo), d(hi), crit, f"rule {i}",
            dt.datetime(2023, 12, 1), dt.datetime(2024, 1, 1))


def golden_tables(spark):
    sites = [("1", "SITE0001", "Main Office", None, T0, T0), ("2", "SITE0002", "Lab", "x", T0, T0)]
    devices = [("10", A, "SITE0001", T0, T0), ("11", B, "SITE0001", T0, T0)]
    device_changes = [("11", B, "SITE0002", T0, "2024-01-10 12:00:00")]
    readings = [
        ("2024-01-10 08:00:00", A, "18", "40", "2024-01-10 08:00:05"),
        ("2024-01-10 16:00:00", A, "22", "50", "2024-01-10 16:00:05"),
        ("2024-01-10 09:00:00", B, "20", "60", "2024-01-10 09:00:05"),
        ("2024-01-10 11:59:59", B, "21", "70", "2024-01-10 12:00:05"),
        ("2024-01-10 12:00:00", B, "30", "20", "2024-01-10 12:00:05"),
        ("2024-01-10 10:00:00", C, "25", "55", "2024-01-10 10:00:05"),
        # A clock that was never set: outside the calendar, dropped.
        ("1970-01-01 00:00:10", A, "19", "45", "2024-01-10 10:00:05"),
    ]
    rules = [
        rule(1, "temperature_range", 18, 24, "HIGH"),
        rule(2, "humidity_ceiling", None, 60, "MEDIUM"),
        rule(3, "humidity_floor", 35, None, "LOW"),
        rule(4, "temperature_stability", None, 3, "MEDIUM"),
        rule(5, "uptime_ratio", 0.95, None, "HIGH"),
        rule(6, "data_validity", 1, None, "LOW"),
    ]
    tables = {
        "raw_sites": spark.createDataFrame(sites, RAW_SITES),
        "site_changes": spark.createDataFrame([], RAW_SITES),
        "raw_devices": spark.createDataFrame(devices, RAW_DEVICES),
        "device_changes": spark.createDataFrame(device_changes, RAW_DEVICES),
        "raw_sensor_data": spark.createDataFrame(readings, RAW_SENSOR_DATA),
        "raw_device_heartbeats": spark.createDataFrame([], RAW_DEVICE_HEARTBEATS),
        "conformity_rules": spark.createDataFrame(rules, CONFORMITY_RULES),
    }
    return tables
