"""Warehouse queries over a folder of landed tables.

Each function takes a Spark session and the folder holding the landed
tables (``<folder>/<table>.parquet``) and returns a DataFrame; nothing is
collected.  Histories, dimensions and daily facts are written as tables under
the shared working folder first, and what was stored is returned.  They are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climatrail.operators import analytics
from climatrail.plans import quality_reports
from climatrail.plans.jobs import DimensionStore, FactStore
from climatrail.plans.warehouse import Warehouse
from climatrail.session import materialize, work_dir


def _w(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse(spark, folder)


def _stored(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a history or dimension as a table and return what was stored."""
    return DimensionStore(spark, work_dir(spark, "warehouse")).write(name, df)


def _stored_by_day(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Write a fact as a table partitioned by day and return what was stored."""
    return FactStore(spark, work_dir(spark, "warehouse")).rebuild(name, df)


# -- staging ------------------------------------------------------------------
def stg_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sites; rows without id, reference or creation time dropped."""
    return _w(spark, folder).stg_sites


def stg_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Typed devices; rows without id, MAC or site reference dropped."""
    return _w(spark, folder).stg_devices


def stg_sensor_data(spark: SparkSession, folder: str) -> DataFrame:
    """Typed readings; rows missing time, MAC, temperature or humidity dropped."""
    return _w(spark, folder).stg_sensor_data


def stg_device_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Typed heartbeats; rows missing time or MAC dropped, measures may be NULL."""
    return _w(spark, folder).stg_device_heartbeats


def stg_conformity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, renamed rules file, unfiltered."""
    return _w(spark, folder).stg_conformity_rules


# -- histories and dimensions ------------------------------------------------
def int_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Staged devices with their site resolved to a source id (orphans kept, NULL)."""
    return _w(spark, folder).int_devices


def int_conformity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules of known sites with the site's source id; others dropped."""
    return _w(spark, folder).int_conformity_rules


def snapshot_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Site history after the landed state and each later site change."""
    return _stored(spark, "snapshot_sites", _w(spark, folder).snapshot_sites)


def snapshot_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device history after the landed state and each later device change."""
    return _stored(spark, "snapshot_devices", _w(spark, folder).snapshot_devices)


def snapshot_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule history: one snapshot of the current rules file."""
    return _stored(spark, "snapshot_rules", _w(spark, folder).snapshot_rules)


def weekly_snapshot_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device history as a Sunday 01:00 weekly snapshot schedule builds it."""
    return _w(spark, folder).weekly_snapshot_devices


def dim_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Site dimension: every site version with validity and a current flag."""
    return _stored(spark, "dim_sites", _w(spark, folder).dim_sites)


def dim_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Device dimension: every device version with its site, validity and a current flag."""
    return _stored(spark, "dim_devices", _w(spark, folder).dim_devices)


def dim_conformity_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule dimension: every rule version with thresholds, criticality, validity and a current flag."""
    return _stored(spark, "dim_conformity_rules", _w(spark, folder).dim_conformity_rules)


def device_site_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a device's site, with the time it took effect."""
    return analytics.device_site_moves(_w(spark, folder).snapshot_devices)


def current_device_site_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each device's current version with its current site's reference and name."""
    w = _w(spark, folder)
    return analytics.current_device_site_map(w.dim_devices, w.dim_sites)


# -- events at event time and facts -------------------------------------------
def readings_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged reading with the device and site versions in force when measured."""
    return _w(spark, folder).readings_at_event_time()


def heartbeats_at_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged heartbeat with the device and site versions in force at its time."""
    return _w(spark, folder).heartbeats_at_event_time()


def fct_daily_sensor_reading(spark: SparkSession, folder: str) -> DataFrame:
    """Daily temperature and humidity per device version, site version and day."""
    return _stored_by_day(spark, "fct_daily_sensor_reading", _w(spark, folder).fct_daily_sensor_reading())


def fct_daily_sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Daily signal, memory, uptime, clock sync and coverage per device version and day."""
    return _stored_by_day(spark, "fct_daily_sensor_health", _w(spark, folder).fct_daily_sensor_health())


def int_daily_site_env(spark: SparkSession, folder: str) -> DataFrame:
    """Daily environment per site version from the device-day facts."""
    return _w(spark, folder).int_daily_site_env()


def fct_daily_site_compliance(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of every current rule on every day of its site's current version."""
    return _stored_by_day(spark, "fct_daily_site_compliance", _w(spark, folder).fct_daily_site_compliance())


def daily_site_compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Share of rules passed, failed critical rules and rules evaluated per site-day."""
    return _w(spark, folder).daily_site_compliance_summary()


def monthly_compliance_report(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Mean daily compliance percentage and critical violations per site name and month."""
    return _w(spark, folder).monthly_compliance_report(year)


def violation_log(spark: SparkSession, folder: str) -> DataFrame:
    """Failed verdicts: site, rule, day, criticality and thresholds."""
    return _w(spark, folder).violation_log()


# -- analytics -------------------------------------------------------------------
def approx_distinct_devices_per_site_day(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct devices reporting per site and day (HyperLogLog++)."""
    return analytics.approx_distinct_devices(_w(spark, folder).readings_with_ids())


def approx_daily_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per site version and day."""
    return analytics.approx_temperature_quantiles(_w(spark, folder).readings_at_event_time())


def approx_top_talker_devices(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` devices sending the most readings, to spot chatty or stuck gateways."""
    return analytics.top_talker_devices(_w(spark, folder).stg_sensor_data, k)


def approx_late_arrival_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay per event day."""
    return analytics.approx_late_arrival_quantiles(_w(spark, folder).stg_sensor_data)


def reading_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's z-score against its device, site and hour-of-day baseline."""
    return analytics.reading_anomaly_scores(_w(spark, folder).readings_at_event_time())


def device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Last heartbeat and reading per MAC and whole hours silent until the latest arrival."""
    w = _w(spark, folder)
    return analytics.device_last_seen(w.stg_sensor_data, w.stg_device_heartbeats)


def heartbeat_gaps(spark: SparkSession, folder: str, gap_minutes: float = 30.0) -> DataFrame:
    """Silences longer than ``gap_minutes`` in each device's heartbeats."""
    return analytics.heartbeat_gaps(_w(spark, folder).heartbeats_with_ids(), gap_minutes)


def device_health_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Device-days with low coverage, weak signal, low memory or an unsynced clock."""
    return analytics.device_health_alerts(_w(spark, folder).fct_daily_sensor_health())


def device_reboots(spark: SparkSession, folder: str) -> DataFrame:
    """Reboots per device and day: the uptime counter going down between heartbeats."""
    return analytics.device_reboots(_w(spark, folder).heartbeats_with_ids())


def site_outage_days(spark: SparkSession, folder: str) -> DataFrame:
    """Site-days with devices placed but no reading in the facts."""
    w = _w(spark, folder)
    return analytics.site_outage_days(w.readings_with_ids(), w.dim_devices)


def site_daily_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices reporting, readings and the top device's share per site-day."""
    return analytics.site_daily_active_devices(_w(spark, folder).readings_with_ids())


def violation_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of consecutive failing days per rule."""
    return analytics.violation_streaks(_w(spark, folder).fct_daily_site_compliance())


def site_risk_ranking(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top ``k`` sites by failed HIGH, then MEDIUM, then LOW rules."""
    w = _w(spark, folder)
    return analytics.site_risk_ranking(w.violation_log(), w.dim_sites.where("is_current"), k)


def compliance_trend_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly mean compliance per site, its change from the previous week, and critical violations."""
    return analytics.compliance_trend_by_week(_w(spark, folder).daily_site_compliance_summary())


def site_temperature_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares slope of daily mean temperature per site."""
    return analytics.site_temperature_trend(_w(spark, folder).readings_with_ids())


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: readings, those arriving on a later date, and the largest delay."""
    return analytics.late_arrival_report(_w(spark, folder).stg_sensor_data)


def duplicate_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw readings landed more than once (identical text in all columns)."""
    return analytics.duplicate_readings(_w(spark, folder).landed("raw_sensor_data"))


# -- data quality -------------------------------------------------------------------
def dq_raw_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The declared not-null and unique checks of the four raw tables, with failures."""
    return quality_reports.raw_source_checks(_w(spark, folder))


def dq_staging_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The declared checks of the five staged tables, with failures."""
    return quality_reports.staging_checks(_w(spark, folder))


def dq_mac_address_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed staged MAC addresses per table, with row counts."""
    return quality_reports.mac_address_violations(_w(spark, folder))


def dq_orphan_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Staged devices whose site reference matches no staged site."""
    return quality_reports.orphan_devices(_w(spark, folder))


def dq_history_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """History keys with overlapping versions or not exactly one open version."""
    return quality_reports.history_overlaps(_w(spark, folder))


def dq_out_of_range_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible staged readings per device, day and measure."""
    return quality_reports.out_of_range_readings(_w(spark, folder))


def dq_fact_grain_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated or NULL grain keys in the five daily outputs."""
    return quality_reports.fact_grain_check(_w(spark, folder))


def rule_file_problems(spark: SparkSession, folder: str) -> DataFrame:
    """Rules that can never be evaluated as intended, with the reason."""
    return quality_reports.rule_file_problems(_w(spark, folder))


def unmatched_events_report(spark: SparkSession, folder: str) -> DataFrame:
    """Landed events per table and first reason they never reach the facts."""
    return quality_reports.unmatched_events(_w(spark, folder))


def daily_site_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Readings, heartbeats, reporting and mute devices, and compliance per site and day."""
    w = _w(spark, folder)
    reading = materialize(w.fct_daily_sensor_reading())
    summary = w.daily_site_compliance_summary(w.int_daily_site_env(reading))
    return analytics.site_scorecard(reading, w.fct_daily_sensor_health(), summary, w.dim_devices, w.dim_sites)
