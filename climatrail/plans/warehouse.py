"""The warehouse layers derived from one folder of landed tables.

:class:`Warehouse` builds, lazily and once per instance, every layer of
the warehouse from the landed tables: staging, the three histories and
their dimensions, the readings and heartbeats attached to the versions in
force at event time, the daily facts, the site environment, the rule
verdicts and the daily compliance summary.

Histories and dimensions are small next to the event tables; they are
materialized into the shared checkpoint folder once (cutting their
lineage) so every fact plan reuses them and their size can be checked
before a broadcast.  The event-side plans are left lazy: each fact is one
scan, one as-of join and one partial-then-final aggregate.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from climatrail.functions.keys import version_key
from climatrail.operators import compliance, facts, history, staging
from climatrail.operators.calendar import dim_dates
from climatrail.operators.temporal import attach_versions, bounded_broadcast, version_segments
from climatrail.session import materialize
from climatrail.sources.tables import read_landed

SITE_UPDATABLE = ["site_name", "description", "updated_at"]
DEVICE_UPDATABLE = ["site_ref", "updated_at"]

SNAPSHOT_SITES_COLUMNS = [
    "site_sk", "site_source_id", "site_ref", "site_name", "site_description",
    "created_ts", "updated_ts", "valid_from_ts", "valid_to_ts",
]
SNAPSHOT_DEVICES_COLUMNS = [
    "device_sk", "device_source_id", "device_mac_addr", "site_source_id",
    "created_ts", "updated_ts", "valid_from_ts", "valid_to_ts",
]
SNAPSHOT_RULES_COLUMNS = [
    "rule_sk", "rule_id", "site_source_id", "metric_type", "min_allowed", "max_allowed",
    "criticality_level", "description", "created_ts", "updated_ts", "valid_from_ts",
    "valid_to_ts",
]
INT_RULES_COLUMNS = [
    "rule_id", "site_source_id", "metric_type", "min_allowed", "max_allowed",
    "criticality_level", "description", "created_ts", "updated_ts",
]

# The weekly dimension schedule: Sundays at 01:00 over the event span.
WEEKLY_FIRST_RUN = dt.datetime(2025, 2, 2, 1, 0, 0)
WEEKLY_RUNS = 9


def site_history_from_states(site_events: DataFrame, order=None) -> DataFrame:
    """Site versions from replayed states of the raw sites table."""
    staged = staging.stg_sites(site_events, keep=[c for c in site_events.columns if c.startswith("_")])
    kwargs = {} if order is None else {"order": order}
    v = history.versions_from_states(staged, key="site_source_id", **kwargs)
    v = v.withColumn("site_sk", version_key(F.col("site_source_id"), F.col("updated_ts")))
    return v.select(*SNAPSHOT_SITES_COLUMNS)


def device_history_from_states(device_events: DataFrame, site_pairs: DataFrame, order=None) -> DataFrame:
    """Device versions from replayed states, sites resolved through known pairs."""
    staged = staging.stg_devices(
        device_events, keep=[c for c in device_events.columns if c.startswith("_")]
    )
    # Resolve the device's site reference through the known (site_ref, id) pairs.
    resolved = staged.join(bounded_broadcast(site_pairs), "site_ref", "left")
    kwargs = {} if order is None else {"order": order}
    v = history.versions_from_states(resolved, key="device_source_id", **kwargs)
    v = v.withColumn("device_sk", version_key(F.col("device_source_id"), F.col("updated_ts")))
    return v.select(*SNAPSHOT_DEVICES_COLUMNS)


class Warehouse:
    """All derived layers of the warehouse over the landed tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, *, tables: dict[str, DataFrame] | None = None,
                 replay_from: dict[str, DataFrame] | None = None):
        """``replay_from``: sites and devices as they were before the changes, where ``tables`` holds them after."""
        self.spark = spark
        self.folder = folder
        self._tables = dict(tables or {})
        self._replay_from = dict(replay_from or {})

    def landed(self, name: str) -> DataFrame:
        """A landed table; ``tables`` given at construction override the folder."""
        if name in self._tables:
            return self._tables[name]
        return read_landed(self.spark, self.folder, name)

    def with_dimensions(self, dimensions: dict[str, DataFrame]) -> Warehouse:
        """The same landed tables, joined to the given dimensions."""
        w = Warehouse(self.spark, self.folder, tables=self._tables, replay_from=self._replay_from)
        for name, df in dimensions.items():
            setattr(w, name, df)
        return w

    # -- staging -------------------------------------------------------
    @cached_property
    def stg_sites(self) -> DataFrame:
        return staging.stg_sites(self.landed("raw_sites"))

    @cached_property
    def stg_devices(self) -> DataFrame:
        return staging.stg_devices(self.landed("raw_devices"))

    @cached_property
    def stg_sensor_data(self) -> DataFrame:
        return staging.stg_sensor_data(self.landed("raw_sensor_data"))

    @cached_property
    def stg_device_heartbeats(self) -> DataFrame:
        return staging.stg_device_heartbeats(self.landed("raw_device_heartbeats"))

    @cached_property
    def stg_conformity_rules(self) -> DataFrame:
        return staging.stg_conformity_rules(self.landed("conformity_rules"))

    # -- histories -----------------------------------------------------
    @cached_property
    def site_events(self) -> DataFrame:
        return history.replay_upserts(
            self._replay_from.get("raw_sites", self.landed("raw_sites")), self.landed("site_changes"),
            match_col="site_ref", update_cols=SITE_UPDATABLE,
        )

    @cached_property
    def device_events(self) -> DataFrame:
        return history.replay_upserts(
            self._replay_from.get("raw_devices", self.landed("raw_devices")), self.landed("device_changes"),
            match_col="device_mac_addr", update_cols=DEVICE_UPDATABLE,
        )

    @cached_property
    def snapshot_sites(self) -> DataFrame:
        return materialize(site_history_from_states(self.site_events))

    @cached_property
    def site_pairs(self) -> DataFrame:
        """Distinct (site_ref, site_source_id) of all site versions."""
        return self.snapshot_sites.select("site_ref", "site_source_id").distinct()

    @cached_property
    def snapshot_devices(self) -> DataFrame:
        return materialize(device_history_from_states(self.device_events, self.site_pairs))

    @cached_property
    def weekly_snapshot_devices(self) -> DataFrame:
        runs = history.states_at_runs(
            self.device_events, first_run=WEEKLY_FIRST_RUN, runs=WEEKLY_RUNS
        )
        return device_history_from_states(
            runs, self.site_pairs,
            order=["_run", history.ORDER_TS, "updated_ts", history.ORDER_TB],
        )

    @cached_property
    def int_devices_with_ref(self) -> DataFrame:
        """Staged devices left-joined to staged sites on the (cut) site reference."""
        sites = self.stg_sites.select("site_ref", "site_source_id")
        return self.stg_devices.join(sites, "site_ref", "left")

    @cached_property
    def int_devices(self) -> DataFrame:
        return self.int_devices_with_ref.select(
            "device_source_id", "device_mac_addr", "site_source_id", "created_ts", "updated_ts"
        )

    @cached_property
    def int_conformity_rules(self) -> DataFrame:
        rules = self.stg_conformity_rules.where(F.col("rule_id").isNotNull())
        return rules.join(bounded_broadcast(self.site_pairs), "site_ref", "inner").select(*INT_RULES_COLUMNS)

    @cached_property
    def snapshot_rules(self) -> DataFrame:
        # One snapshot step from an empty history: one version per rule id.  A rule without
        # a change time is in force all the same; its version has no start.
        w = Window.partitionBy("rule_id").orderBy(
            F.col("updated_ts").desc_nulls_last(), history.tie_break_key(INT_RULES_COLUMNS).desc()
        )
        one = (
            self.int_conformity_rules.withColumn("_rk", F.row_number().over(w))
            .where("_rk = 1")
            .drop("_rk")
        )
        v = one.withColumn("valid_from_ts", F.col("updated_ts")).withColumn(
            "valid_to_ts", F.lit(None).cast("timestamp_ntz")
        ).withColumn("rule_sk", version_key(F.col("rule_id"), F.col("updated_ts")))
        return materialize(v.select(*SNAPSHOT_RULES_COLUMNS))

    # -- dimensions ----------------------------------------------------
    @cached_property
    def dim_sites(self) -> DataFrame:
        return history.as_dimension(
            self.snapshot_sites,
            ["site_sk", "site_source_id", "site_ref", "site_name", "site_description"],
        )

    @cached_property
    def dim_devices(self) -> DataFrame:
        return history.as_dimension(
            self.snapshot_devices, ["device_sk", "device_source_id", "device_mac_addr", "site_source_id"]
        )

    @cached_property
    def dim_conformity_rules(self) -> DataFrame:
        return history.as_dimension(
            self.snapshot_rules,
            ["rule_sk", "rule_id", "site_source_id", "metric_type", "min_allowed", "max_allowed",
             "criticality_level", "description"],
        )

    @cached_property
    def dim_dates(self) -> DataFrame:
        return dim_dates(self.spark)

    # -- events at event time -----------------------------------------
    @cached_property
    def segments(self) -> DataFrame:
        # A join of two materialized dimensions: cheaper to recompute than to checkpoint.
        return version_segments(self.dim_devices, self.dim_sites)

    def readings_at_event_time(self, readings: DataFrame | None = None) -> DataFrame:
        src = self.stg_sensor_data if readings is None else readings
        return attach_versions(src, self.segments).select(
            "device_sk", "site_sk", "event_ts", F.to_date("event_ts").alias("event_day"),
            "temperature_celsius", "humidity_percentage",
        )

    def heartbeats_at_event_time(self, beats: DataFrame | None = None) -> DataFrame:
        src = self.stg_device_heartbeats if beats is None else beats
        return attach_versions(src, self.segments).select(
            "device_sk", "site_sk", "event_ts", F.to_date("event_ts").alias("event_day"),
            "rssi_dbm", "free_heap_bytes", "min_heap_bytes", "uptime_secs", "ntp_sync",
        )

    # -- facts -----------------------------------------------------------
    def fct_daily_sensor_reading(self, readings: DataFrame | None = None) -> DataFrame:
        return facts.daily_sensor_reading(self.readings_at_event_time(readings))

    def fct_daily_sensor_health(self, beats: DataFrame | None = None) -> DataFrame:
        return facts.daily_sensor_health(self.heartbeats_at_event_time(beats))

    def int_daily_site_env(self, daily_reading: DataFrame | None = None) -> DataFrame:
        src = self.fct_daily_sensor_reading() if daily_reading is None else daily_reading
        return facts.daily_site_env(src)

    def compliance_detail(self, env: DataFrame | None = None) -> DataFrame:
        src = self.int_daily_site_env() if env is None else env
        return compliance.compliance_detail(src, self.dim_sites, self.dim_conformity_rules)

    def fct_daily_site_compliance(self, env: DataFrame | None = None) -> DataFrame:
        return compliance.site_compliance_fact(self.compliance_detail(env))

    def daily_site_compliance_summary(self, env: DataFrame | None = None) -> DataFrame:
        return compliance.daily_summary(self.compliance_detail(env))

    def monthly_compliance_report(self, year: int = 2025) -> DataFrame:
        return compliance.monthly_report(
            self.daily_site_compliance_summary(), self.dim_sites, self.dim_dates, year
        )

    def violation_log(self) -> DataFrame:
        return compliance.violation_log(self.compliance_detail())

    def current_sites(self) -> DataFrame:
        return bounded_broadcast(self.dim_sites.where("is_current"))

    def readings_with_ids(self) -> DataFrame:
        """Readings at event time that also carry the device and site source ids and the MAC."""
        cols = ("device_sk", "site_sk", "device_source_id", "site_source_id")
        return attach_versions(self.stg_sensor_data, self.segments, segment_cols=cols).select(
            *cols, "device_mac_addr", "event_ts", F.to_date("event_ts").alias("event_day"),
            "temperature_celsius", "humidity_percentage",
        )

    def heartbeats_with_ids(self) -> DataFrame:
        cols = ("device_sk", "site_sk", "device_source_id", "site_source_id")
        return attach_versions(self.stg_device_heartbeats, self.segments, segment_cols=cols).select(
            *cols, "device_mac_addr", "event_ts", F.to_date("event_ts").alias("event_day"),
            "rssi_dbm", "free_heap_bytes", "min_heap_bytes", "uptime_secs", "ntp_sync",
        )
