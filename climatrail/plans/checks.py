"""The declared checks of every warehouse table.

These are the constraints each table is expected to meet; the jobs run
them after building a table and stop its consumers when one fails.
"""

from __future__ import annotations

from climatrail.operators.compliance import CRITICALITY_LEVELS, KNOWN_METRICS
from climatrail.operators.quality import (
    accepted_range,
    accepted_values,
    mac_format,
    not_null,
    unique,
    unique_combination,
)

# Landed, all-text tables.
RAW_SOURCES = {
    "raw_device_heartbeats": [
        not_null("time"), not_null("device_mac_addr"), not_null("rssi"), not_null("ntp_sync"),
        not_null("reception_time"),
    ],
    "raw_devices": [
        not_null("id"), unique("id"), not_null("device_mac_addr"), unique("device_mac_addr"),
        not_null("site_ref"), not_null("created_at"), not_null("updated_at"),
    ],
    "raw_sensor_data": [
        not_null("time"), not_null("device_mac_addr"), not_null("temperature"), not_null("humidity"),
        not_null("reception_time"),
    ],
    "raw_sites": [
        not_null("id"), unique("id"), not_null("site_ref"), unique("site_ref"), not_null("site_name"),
        not_null("created_at"), not_null("updated_at"),
    ],
}

# Staged tables (checks that only apply to the raw text are left to RAW_SOURCES).
STAGING = {
    "stg_sites": [
        not_null("site_source_id"), unique("site_source_id"), not_null("site_ref"), unique("site_ref"),
        not_null("created_ts"), not_null("updated_ts"),
    ],
    "stg_devices": [
        not_null("device_source_id"), unique("device_source_id"), not_null("device_mac_addr"),
        unique("device_mac_addr"), mac_format("device_mac_addr"), not_null("site_ref"),
        not_null("created_ts"), not_null("updated_ts"),
    ],
    "stg_sensor_data": [
        not_null("event_ts"), not_null("device_mac_addr"), mac_format("device_mac_addr"),
        not_null("temperature_celsius"), accepted_range("temperature_celsius", -50, 80),
        not_null("humidity_percentage"), accepted_range("humidity_percentage", 0, 100),
        not_null("reception_ts"),
    ],
    "stg_device_heartbeats": [
        not_null("event_ts"), not_null("device_mac_addr"), mac_format("device_mac_addr"),
        not_null("rssi_dbm"), accepted_range("rssi_dbm", -120, 0),
        accepted_range("free_heap_bytes", 0, 1_000_000), accepted_range("uptime_secs", 0, None),
        accepted_range("min_heap_bytes", 0, 1_000_000), not_null("reception_ts"),
    ],
    "stg_conformity_rules": [
        not_null("rule_id"), unique("rule_id"), not_null("site_ref"), not_null("metric_type"),
        accepted_values("metric_type", KNOWN_METRICS), accepted_range("min_allowed", -50, 100),
        accepted_range("max_allowed", -50, 100), not_null("criticality_level"),
        accepted_values("criticality_level", CRITICALITY_LEVELS), not_null("description"),
        not_null("created_ts"), not_null("updated_ts"),
    ],
}

_SITE_VERSIONS = [
    not_null("site_sk"), unique("site_sk"), not_null("site_source_id"), not_null("site_ref"),
    not_null("valid_from_ts"),
]
_DEVICE_VERSIONS = [
    not_null("device_sk"), unique("device_sk"), not_null("device_source_id"),
    not_null("device_mac_addr"), mac_format("device_mac_addr"), not_null("site_source_id"),
    not_null("valid_from_ts"),
]
_RULE_ATTRS = [
    not_null("rule_id"), not_null("site_source_id"), not_null("metric_type"),
    accepted_values("metric_type", KNOWN_METRICS), not_null("criticality_level"),
    accepted_values("criticality_level", CRITICALITY_LEVELS), not_null("description"),
]

DIMENSIONS = {
    "int_devices": [
        not_null("device_source_id"), unique("device_source_id"), not_null("device_mac_addr"),
        unique("device_mac_addr"), mac_format("device_mac_addr"), not_null("site_source_id"),
        not_null("created_ts"), not_null("updated_ts"),
    ],
    "int_conformity_rules": [
        not_null("rule_id"), unique("rule_id"), *_RULE_ATTRS[1:], not_null("created_ts"),
        not_null("updated_ts"),
    ],
    "snapshot_sites": _SITE_VERSIONS,
    "snapshot_devices": _DEVICE_VERSIONS,
    "snapshot_rules": [not_null("rule_sk"), unique("rule_sk"), *_RULE_ATTRS, not_null("valid_from_ts")],
    "dim_sites": [*_SITE_VERSIONS, not_null("is_current")],
    "dim_devices": [*_DEVICE_VERSIONS, not_null("is_current")],
    "dim_conformity_rules": [
        not_null("rule_sk"), unique("rule_sk"), *_RULE_ATTRS, not_null("valid_from_ts"),
        not_null("is_current"),
    ],
}

_DEVICE_GRAIN = ("device_sk", "site_sk", "event_day_sk")

FACTS = {
    "fct_daily_sensor_reading": [
        not_null("device_sk"), not_null("site_sk"), not_null("event_day_sk"),
        not_null("total_readings"), unique_combination(*_DEVICE_GRAIN),
    ],
    "fct_daily_sensor_health": [
        not_null("device_sk"), not_null("site_sk"), not_null("event_day_sk"),
        not_null("total_heartbeats"), unique_combination(*_DEVICE_GRAIN),
    ],
    "int_daily_site_env": [
        not_null("site_sk"), not_null("event_day_sk"), accepted_range("uptime_ratio_on_site", 0, 1),
        accepted_values("data_validity_on_site", (0.0, 1.0)), not_null("total_readings_on_site"),
        unique_combination("site_sk", "event_day_sk"),
    ],
    "fct_daily_site_compliance": [
        not_null("rule_sk"), not_null("event_day_sk"), not_null("metric_type"),
        accepted_values("metric_type", KNOWN_METRICS), not_null("is_compliant"),
        unique_combination("rule_sk", "event_day_sk", "metric_type"),
    ],
    "daily_site_compliance_summary": [
        not_null("site_sk"), not_null("event_day_sk"), not_null("compliance_rate"),
        accepted_range("compliance_rate", 0.0, 1.0), not_null("nb_critical_violations"),
        accepted_range("nb_critical_violations", 0, 10), not_null("total_metrics_evaluated"),
        accepted_range("total_metrics_evaluated", 1, 20),
        unique_combination("site_sk", "event_day_sk"),
    ],
}
