"""Staging: cast and rename landed text, dropping rows that miss required fields.

Required fields are tested on the raw text, before casting.  A value that
does not cast raises (ANSI casts), it is never turned into NULL.  Repeated
rows are kept: staging never deduplicates.  ``keep`` passes extra columns
through unchanged (used when staging replayed table states).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.functions.casts import (
    cut,
    to_boolean,
    to_decimal,
    to_double,
    to_int,
    to_timestamp_ntz,
)

SITE_REF_LEN = 8
SITE_NAME_LEN = 30
SITE_DESCRIPTION_LEN = 255
MAC_LEN = 17


def _require(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def stg_sites(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _require(raw, "id", "site_ref", "created_at").select(
        to_int("id").alias("site_source_id"),
        cut("site_ref", SITE_REF_LEN).alias("site_ref"),
        cut("site_name", SITE_NAME_LEN).alias("site_name"),
        cut("description", SITE_DESCRIPTION_LEN).alias("site_description"),
        to_timestamp_ntz("created_at").alias("created_ts"),
        to_timestamp_ntz("updated_at").alias("updated_ts"),
        *keep,
    )


def stg_devices(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _require(raw, "id", "device_mac_addr", "site_ref").select(
        to_int("id").alias("device_source_id"),
        cut("device_mac_addr", MAC_LEN).alias("device_mac_addr"),
        cut("site_ref", SITE_REF_LEN).alias("site_ref"),
        to_timestamp_ntz("created_at").alias("created_ts"),
        to_timestamp_ntz("updated_at").alias("updated_ts"),
        *keep,
    )


def stg_sensor_data(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _require(raw, "time", "device_mac_addr", "temperature", "humidity").select(
        to_timestamp_ntz("time").alias("event_ts"),
        cut("device_mac_addr", MAC_LEN).alias("device_mac_addr"),
        to_double("temperature").alias("temperature_celsius"),
        to_double("humidity").alias("humidity_percentage"),
        to_timestamp_ntz("reception_time").alias("reception_ts"),
        *keep,
    )


def stg_device_heartbeats(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return _require(raw, "time", "device_mac_addr").select(
        to_timestamp_ntz("time").alias("event_ts"),
        cut("device_mac_addr", MAC_LEN).alias("device_mac_addr"),
        to_int("rssi").alias("rssi_dbm"),
        to_int("free_heap").alias("free_heap_bytes"),
        to_int("uptime").alias("uptime_secs"),
        to_int("min_heap").alias("min_heap_bytes"),
        to_boolean("ntp_sync").alias("ntp_sync"),
        to_timestamp_ntz("reception_time").alias("reception_ts"),
        *keep,
    )


def stg_conformity_rules(rules: DataFrame) -> DataFrame:
    """Rename and type the rules file; no row is filtered and no text normalised."""
    return rules.select(
        F.col("id").cast("int").alias("rule_id"),
        F.col("site_ref").cast("string").alias("site_ref"),
        F.col("metric_type").cast("string").alias("metric_type"),
        to_decimal("min_allowed").alias("min_allowed"),
        to_decimal("max_allowed").alias("max_allowed"),
        F.col("criticality").cast("string").alias("criticality_level"),
        F.col("description").cast("string").alias("description"),
        to_timestamp_ntz("created_at").alias("created_ts"),
        to_timestamp_ntz("updated_at").alias("updated_ts"),
    )
