"""Declared schemas of the landing layer and the operational sources.

Raw tables are all text: loads keep values exactly as received and typing
happens in staging.  Schemas are never inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _text(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


RAW_SITES = _text("id", "site_ref", "site_name", "description", "created_at", "updated_at")
RAW_DEVICES = _text("id", "device_mac_addr", "site_ref", "created_at", "updated_at")
RAW_SENSOR_DATA = _text("time", "device_mac_addr", "temperature", "humidity", "reception_time")
RAW_DEVICE_HEARTBEATS = _text(
    "time", "device_mac_addr", "rssi", "free_heap", "uptime", "min_heap", "ntp_sync",
    "reception_time",
)

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_sites": RAW_SITES,
    "raw_devices": RAW_DEVICES,
    "raw_sensor_data": RAW_SENSOR_DATA,
    "raw_device_heartbeats": RAW_DEVICE_HEARTBEATS,
    # Later extracts of the operational entity tables have the raw layout.
    "site_changes": RAW_SITES,
    "device_changes": RAW_DEVICES,
}

# Column that marks how far each raw table has been loaded.
MARK_COLUMNS: dict[str, str] = {
    "raw_sites": "updated_at",
    "raw_devices": "updated_at",
    "raw_sensor_data": "reception_time",
    "raw_device_heartbeats": "reception_time",
}

SENSOR_DATA_SOURCE = T.StructType([
    T.StructField("time", T.TimestampNTZType(), True),
    T.StructField("device_mac_addr", T.StringType(), True),
    T.StructField("temperature", T.DoubleType(), True),
    T.StructField("humidity", T.DoubleType(), True),
    T.StructField("reception_time", T.TimestampNTZType(), True),
])

HEARTBEAT_SOURCE = T.StructType([
    T.StructField("time", T.TimestampNTZType(), True),
    T.StructField("device_mac_addr", T.StringType(), True),
    T.StructField("rssi", T.IntegerType(), True),
    T.StructField("free_heap", T.IntegerType(), True),
    T.StructField("uptime", T.IntegerType(), True),
    T.StructField("min_heap", T.IntegerType(), True),
    T.StructField("ntp_sync", T.BooleanType(), True),
    T.StructField("reception_time", T.TimestampNTZType(), True),
])

# The rules file, loaded with declared types.
CONFORMITY_RULES = T.StructType([
    T.StructField("id", T.LongType(), True),
    T.StructField("site_ref", T.StringType(), True),
    T.StructField("metric_type", T.StringType(), True),
    T.StructField("min_allowed", T.DecimalType(18, 6), True),
    T.StructField("max_allowed", T.DecimalType(18, 6), True),
    T.StructField("criticality", T.StringType(), True),
    T.StructField("description", T.StringType(), True),
    T.StructField("created_at", T.TimestampNTZType(), True),
    T.StructField("updated_at", T.TimestampNTZType(), True),
])

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "sensor_data_arrivals": SENSOR_DATA_SOURCE,
    "heartbeat_arrivals": HEARTBEAT_SOURCE,
    "conformity_rules": CONFORMITY_RULES,
}

ALL_SCHEMAS: dict[str, T.StructType] = {**RAW_SCHEMAS, **SOURCE_SCHEMAS}
