"""Operational analytics over the warehouse layers.

Reports on device liveness, reboots, silences, lateness, duplicates,
site coverage, compliance trends and risk, plus approximate aggregates
cheap enough for dashboards over all history.  All are grouped
aggregates or windows partitioned by bounded keys (rule, site, week,
device and time bucket), so none funnels a hot device through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climatrail.functions.casts import ntz_literal
from climatrail.operators.calendar import week_start
from climatrail.operators.sequence import PAIR_BUCKET_SECONDS, bucket_edges, consecutive_pairs
from climatrail.operators.temporal import bounded_broadcast, in_calendar
from climatrail.session import materialize

# Relative accuracy of the approximate aggregates.
DISTINCT_RSD = 0.01
PERCENTILE_ACCURACY = 10_000


def _seconds_between(start: str, end: str) -> F.Column:
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1_000_000.0)


# -- approximate aggregates -------------------------------------------------
def approx_distinct_devices(readings_with_ids: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct MACs per site id and day."""
    return readings_with_ids.groupBy("site_source_id", "event_day").agg(
        F.approx_count_distinct("device_mac_addr", rsd).cast("long").alias("approx_devices")
    )


def approx_temperature_quantiles(readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """5th, 50th and 95th percentile of temperature per site version and day, NaN excluded."""
    ok = readings.where(~F.isnan("temperature_celsius"))
    q = F.percentile_approx("temperature_celsius", [0.05, 0.5, 0.95], accuracy)
    g = ok.groupBy("site_sk", "event_day").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return g.select(
        "site_sk", "event_day", "readings",
        F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"),
    )


def approx_late_arrival_quantiles(stg_readings: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 95th and 99th percentile of arrival delay (seconds) per event day."""
    d = stg_readings.where(F.col("reception_ts").isNotNull()).select(
        F.to_date("event_ts").alias("event_day"),
        _seconds_between("event_ts", "reception_ts").alias("delay"),
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    g = d.groupBy("event_day").agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
    return g.select(
        "event_day", "readings",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"),
    )


def top_talker_devices(stg_readings: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` MACs sending the most readings.

    Counting per MAC is a partially aggregated group-by whose output has
    one row per device, so the counts are exact at the cost of an
    approximate sketch; the top ``k`` is taken per partition and merged.
    """
    counts = stg_readings.groupBy("device_mac_addr").agg(
        F.count(F.lit(1)).alias("approx_readings")
    )
    return counts.orderBy(F.col("approx_readings").desc(), F.col("device_mac_addr").asc_nulls_last()).limit(k)


# -- liveness ---------------------------------------------------------------
def device_last_seen(stg_readings: DataFrame, stg_beats: DataFrame) -> DataFrame:
    """Last heartbeat and reading per MAC, and whole hours silent until the latest arrival.

    The events are read once: the per-MAC maxima (one row per device,
    materialized) also carry each MAC's latest arrival, whose maximum is
    the latest arrival overall.
    """
    none = F.lit(None).cast("timestamp_ntz")
    r = stg_readings.where(in_calendar("event_ts")).select(
        "device_mac_addr", none.alias("hb"), F.col("event_ts").alias("rd"), "reception_ts",
    )
    h = stg_beats.where(in_calendar("event_ts")).select(
        "device_mac_addr", F.col("event_ts").alias("hb"), none.alias("rd"), "reception_ts",
    )
    latest = materialize(
        r.unionByName(h).groupBy("device_mac_addr").agg(
            F.max("hb").alias("last_heartbeat_ts"),
            F.max("rd").alias("last_reading_ts"),
            F.max("reception_ts").alias("_last_reception"),
        )
    )
    now = latest.agg(F.max("_last_reception").alias("now")).first()["now"]
    return last_seen_from_latest(latest.drop("_last_reception"), now)


def last_seen_from_latest(latest: DataFrame, now: dt.datetime | None) -> DataFrame:
    """Add ``hours_silent`` to per-MAC latest times, given the latest arrival ``now``."""
    later = F.greatest("last_heartbeat_ts", "last_reading_ts")
    if now is None:
        silent = F.lit(None).cast("long")
    else:
        hours = F.timestamp_diff("HOUR", later, ntz_literal(now))
        silent = F.when(later > ntz_literal(now), F.lit(0)).otherwise(hours).cast("long")
    return latest.select(
        "device_mac_addr", "last_heartbeat_ts", "last_reading_ts", silent.alias("hours_silent")
    )


def heartbeat_gaps(beats_with_ids: DataFrame, gap_minutes: float = 30.0) -> DataFrame:
    """Silences longer than ``gap_minutes`` between a device's distinct heartbeat times.

    Time is cut into buckets ``gap_minutes`` long: two heartbeats in one
    bucket are less than the threshold apart, so every longer silence runs
    from the last heartbeat of an occupied bucket to the first of the next
    occupied one.  Only per-bucket edges are windowed, never the events.
    """
    edges = bucket_edges(
        beats_with_ids.select("device_source_id", "event_ts"),
        key="device_source_id", ts="event_ts", seconds=gap_minutes * 60.0,
    )
    minutes = F.timestamp_diff("MICROSECOND", F.col("prev_last_ts"), F.col("first_ts")) / F.lit(
        60_000_000.0
    )
    return (
        edges.where(F.col("prev_last_ts").isNotNull())
        .select(
            F.col("device_source_id").cast("int"),
            F.col("prev_last_ts").alias("gap_start"),
            F.col("first_ts").alias("gap_end"),
            minutes.alias("gap_minutes"),
        )
        .where(F.col("gap_minutes") > F.lit(float(gap_minutes)))
    )


def device_reboots(beats_with_ids: DataFrame, bucket_seconds: float = PAIR_BUCKET_SECONDS) -> DataFrame:
    """Reboots per device and day: the uptime counter lower than on the previous heartbeat."""
    rows = beats_with_ids.where(F.col("uptime_secs").isNotNull()).select(
        "device_source_id", "event_ts", "uptime_secs"
    )
    pairs = consecutive_pairs(
        rows, key="device_source_id", order=["event_ts", "uptime_secs"], values=["uptime_secs"],
        bucket_seconds=bucket_seconds,
    )
    reboots = pairs.where(F.col("uptime_secs") < F.col("prev_uptime_secs"))
    return reboots.groupBy(
        F.col("device_source_id").cast("int").alias("device_source_id"),
        F.to_date("event_ts").alias("event_day"),
    ).agg(
        F.count(F.lit(1)).alias("reboots"),
        F.max("prev_uptime_secs").cast("int").alias("max_uptime_before_reboot"),
    )


# Default thresholds of the device health alerts.
ALERT_MIN_COVERAGE = 50          # heartbeat coverage, percent of one a minute
ALERT_MIN_RSSI = -85             # average signal, dBm
ALERT_MIN_FREE_HEAP = 20_000     # lowest free heap, bytes
ALERT_MIN_NTP_SHARE = 0.9        # share of heartbeats with the clock in sync


def device_health_alerts(
    health_fact: DataFrame,
    *,
    min_coverage: int = ALERT_MIN_COVERAGE,
    min_rssi: float = ALERT_MIN_RSSI,
    min_free_heap: int = ALERT_MIN_FREE_HEAP,
    min_ntp_share: float = ALERT_MIN_NTP_SHARE,
) -> DataFrame:
    """Device-days whose health fact crosses an alert threshold, one flag per cause.

    A NULL measure raises no alert on its own; ``alerts`` counts the raised
    flags and only device-days with at least one are kept.
    """
    flags = {
        "low_coverage": F.col("heartbeat_coverage_percentage") < F.lit(min_coverage),
        "weak_signal": F.col("avg_rssi_dbm") < F.lit(float(min_rssi)),
        "low_memory": F.col("min_free_heap_bytes") < F.lit(min_free_heap),
        "clock_unsynced": (F.col("ntp_sync_count") / F.col("total_heartbeats")) < F.lit(min_ntp_share),
    }
    cols = {name: F.coalesce(cond, F.lit(False)).alias(name) for name, cond in flags.items()}
    count = sum((F.coalesce(cond, F.lit(False)).cast("int") for cond in flags.values()), F.lit(0))
    return health_fact.select(
        "device_sk", "site_sk", "event_day_sk", *cols.values(), count.alias("alerts"),
    ).where(F.col("alerts") > 0)


# -- coverage -----------------------------------------------------------------
def site_daily_active_devices(readings_with_ids: DataFrame) -> DataFrame:
    """Devices reporting, readings and the largest single device's share per site-day."""
    per_device = readings_with_ids.groupBy("site_source_id", "event_day", "device_source_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    g = per_device.groupBy("site_source_id", "event_day").agg(
        F.count("device_source_id").alias("devices_reporting"),
        F.sum("n").alias("readings"),
        F.max("n").alias("_top"),
    )
    return g.select(
        F.col("site_source_id").cast("int"), "event_day", "devices_reporting",
        F.col("readings").cast("long"),
        (F.col("_top") / F.col("readings")).cast("double").alias("max_device_share"),
    )


def site_outage_days(readings_with_ids: DataFrame, dim_devices: DataFrame) -> DataFrame:
    """Site-days with devices placed at the site but no reading in the facts.

    Days run from the earliest to the latest reading day.  Each device
    version is expanded to the days it overlaps within that span, so the
    work grows with versions times days, never with pairs of devices.  The
    readings are read once: their distinct site-days (small) are
    materialized and give both the span and the days with readings.
    """
    seen = materialize(readings_with_ids.select("site_source_id", "event_day").distinct())
    span = seen.agg(F.min("event_day").alias("lo"), F.max("event_day").alias("hi")).first()
    if span is None or span["lo"] is None:
        return readings_with_ids.sparkSession.createDataFrame(
            [], "site_source_id int, event_day date, devices_placed bigint"
        )
    lo = F.lit(span["lo"].isoformat()).cast("date")
    hi = F.lit(span["hi"].isoformat()).cast("date")
    first = F.greatest(F.to_date("valid_from_ts"), lo)
    last_day = F.when(
        F.col("valid_to_ts").isNull(), hi
    ).otherwise(F.least(F.to_date(F.col("valid_to_ts") - F.expr("INTERVAL 1 MICROSECOND")), hi))
    placed = (
        dim_devices.where(F.col("site_source_id").isNotNull())
        .select("site_source_id", "device_source_id", first.alias("_f"), last_day.alias("_l"))
        .where(F.col("_f") <= F.col("_l"))
        .select("site_source_id", "device_source_id", F.explode(F.sequence("_f", "_l")).alias("event_day"))
    )
    per_day = placed.groupBy("site_source_id", "event_day").agg(
        F.countDistinct("device_source_id").alias("devices_placed")
    )
    return per_day.join(seen, ["site_source_id", "event_day"], "left_anti").select(
        F.col("site_source_id").cast("int"), "event_day", F.col("devices_placed").cast("long")
    )


# -- compliance analytics --------------------------------------------------
def violation_streaks(compliance_fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive calendar days on which a rule failed."""
    failed = compliance_fact.where(F.col("is_compliant") == F.lit(False)).select("rule_sk", "event_day_sk")
    w = Window.partitionBy("rule_sk").orderBy("event_day_sk")
    islands = failed.withColumn("_grp", F.date_sub("event_day_sk", F.row_number().over(w).cast("int")))
    g = islands.groupBy("rule_sk", "_grp").agg(
        F.min("event_day_sk").alias("streak_start"), F.max("event_day_sk").alias("streak_end")
    )
    return g.select(
        "rule_sk", "streak_start", "streak_end",
        (F.datediff("streak_end", "streak_start") + 1).cast("int").alias("days"),
    )


def site_risk_ranking(violations: DataFrame, current_sites: DataFrame, k: int = 10) -> DataFrame:
    """Sites ranked by failed HIGH, then MEDIUM, then LOW rules; top ``k``."""
    crit = F.col("criticality_level")
    per_site = violations.groupBy("site_source_id").agg(
        F.count_if(crit == "HIGH").alias("high_failures"),
        F.count_if(crit == "MEDIUM").alias("medium_failures"),
        F.count_if(crit == "LOW").alias("low_failures"),
    )
    order = [
        F.col("high_failures").desc(), F.col("medium_failures").desc(),
        F.col("low_failures").desc(), F.col("site_source_id").asc(),
    ]
    top = per_site.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    names = current_sites.select("site_source_id", "site_name")
    return ranked.join(names, "site_source_id", "left").select(
        "rank", F.col("site_source_id").cast("int"), "site_name",
        "high_failures", "medium_failures", "low_failures",
    ).orderBy("rank")


def compliance_trend_by_week(summary: DataFrame) -> DataFrame:
    """Mean daily rate per site and Sunday-started week, its change, and critical violations."""
    g = summary.groupBy("site_sk", week_start(F.col("event_day_sk")).alias("week_start_date")).agg(
        F.count(F.lit(1)).alias("days"),
        # The rates are exact decimals: average them exactly, then round once to a double.
        F.avg(F.col("compliance_rate").cast("decimal(38,20)")).cast("double").alias("avg_rate"),
        F.sum("nb_critical_violations").cast("long").alias("critical_violations"),
    )
    w = Window.partitionBy("site_sk").orderBy("week_start_date")
    return g.withColumn("rate_change", F.col("avg_rate") - F.lag("avg_rate").over(w))


def site_temperature_trend(readings_with_ids: DataFrame, origin: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Least-squares slope of daily mean temperature against days since ``origin``."""
    daily = (
        readings_with_ids.where(~F.isnan("temperature_celsius"))
        .groupBy("site_source_id", "event_day")
        .agg(F.avg("temperature_celsius").alias("y"))
        .withColumn("x", F.datediff("event_day", F.lit(origin.isoformat()).cast("date")).cast("double"))
    )
    g = daily.groupBy("site_source_id").agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("slope_per_day"),
        F.avg("y").alias("mean_temperature"),
    )
    return g.where(F.col("days") >= 2).select(
        F.col("site_source_id").cast("int"), "days", "slope_per_day", "mean_temperature"
    )


# -- dimension analytics ------------------------------------------------------
def device_site_moves(snapshot_devices: DataFrame) -> DataFrame:
    """Consecutive device versions whose site differs (NULL and a value differ)."""
    w = Window.partitionBy("device_source_id").orderBy("valid_from_ts")
    v = snapshot_devices.withColumn("_prev_site", F.lag("site_source_id").over(w)).withColumn(
        "_has_prev", F.lag(F.lit(1)).over(w).isNotNull()
    )
    return v.where(F.col("_has_prev") & ~F.col("_prev_site").eqNullSafe(F.col("site_source_id"))).select(
        "device_source_id", "device_mac_addr",
        F.col("_prev_site").alias("from_site_source_id"),
        F.col("site_source_id").alias("to_site_source_id"),
        F.col("valid_from_ts").alias("moved_at"),
    )


def current_device_site_map(dim_devices: DataFrame, dim_sites: DataFrame) -> DataFrame:
    devices = dim_devices.where("is_current").select("device_source_id", "device_mac_addr", "site_source_id")
    sites = dim_sites.where("is_current").select("site_source_id", "site_sk", "site_ref", "site_name")
    return devices.join(bounded_broadcast(sites), "site_source_id", "left").select(
        "device_source_id", "device_mac_addr", "site_source_id", "site_sk", "site_ref", "site_name"
    )


# -- arrival and duplicate reports --------------------------------------------
def late_arrival_report(stg_readings: DataFrame) -> DataFrame:
    """Per event day: readings, those arriving on a later date, and the largest delay."""
    d = stg_readings.where(F.col("reception_ts").isNotNull())
    return d.groupBy(F.to_date("event_ts").alias("event_day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.to_date("reception_ts") > F.to_date("event_ts")).alias("late_readings"),
        F.max(F.timestamp_diff("SECOND", F.col("event_ts"), F.col("reception_ts"))).cast("long").alias(
            "max_delay_seconds"
        ),
    )


# Distinct rows that one task holds while it counts copies (about 200 bytes each).
DUPLICATE_ROWS_PER_TASK = 500_000


def duplicate_readings(raw_readings: DataFrame) -> DataFrame:
    """Raw rows landed more than once: equal text in all five columns, NULL equal to NULL.

    Nearly every row is a group of its own, so a task's memory grows with its
    rows.  They are dealt out by content before they are counted, into as many
    parts as the table needs; copies of a row only add to its count.
    """
    cols = ["time", "device_mac_addr", "temperature", "humidity", "reception_time"]
    parts = raw_readings.count() // DUPLICATE_ROWS_PER_TASK + 1
    return (
        raw_readings.repartition(parts, *cols)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


# -- anomaly scores ----------------------------------------------------------
ANOMALY_Z = 4.0


def reading_anomaly_scores(readings: DataFrame, z_threshold: float = ANOMALY_Z) -> DataFrame:
    """Score each reading against its device version, site version and hour of day.

    The baseline is the mean and standard deviation of finite readings in
    the same (device_sk, site_sk, hour) over all days; the score is the
    larger absolute z-score of temperature and humidity.  NaN and infinite readings
    are always anomalous and have no score of their own; a group whose finite readings are all equal scores 0,
    whatever the last digit of their computed mean.
    """
    t, h = F.col("temperature_celsius"), F.col("humidity_percentage")
    keyed = readings.withColumn("hour", F.hour("event_ts"))
    # NaN is greater than every number, so it fails this test too.
    finite = lambda v: F.abs(v) < F.lit(float("inf"))
    finite_t, finite_h = F.when(finite(t), t), F.when(finite(h), h)
    base = keyed.groupBy("device_sk", "site_sk", "hour").agg(
        F.avg(finite_t).alias("t_mean"), F.stddev_pop(finite_t).alias("t_sd"),
        F.avg(finite_h).alias("h_mean"), F.stddev_pop(finite_h).alias("h_sd"),
        (F.min(finite_t) < F.max(finite_t)).alias("t_spread"), (F.min(finite_h) < F.max(finite_h)).alias("h_spread"),
        F.count(F.lit(1)).alias("baseline_readings"),
    )

    def z(v, measure):
        dev = F.abs(v - F.col(f"{measure}_mean"))
        return F.when(~finite(v), F.lit(None)).when(F.col(f"{measure}_spread"), dev / F.col(f"{measure}_sd")).otherwise(
            F.lit(0.0))

    scored = keyed.join(base, ["device_sk", "site_sk", "hour"], "inner")
    zt, zh = z(t, "t"), z(h, "h")
    return scored.select(
        "device_sk", "site_sk", "event_ts", "event_day", "hour", "temperature_celsius",
        "humidity_percentage", "baseline_readings",
        zt.alias("temperature_z"), zh.alias("humidity_z"),
        F.greatest(zt, zh).alias("anomaly_score"),
        (~finite(t) | ~finite(h) | (F.greatest(zt, zh) > F.lit(z_threshold))).alias("is_anomaly"),
    )


def site_scorecard(reading: DataFrame, health: DataFrame, summary: DataFrame, dim_devices: DataFrame,
                   dim_sites: DataFrame) -> DataFrame:
    """Readings, heartbeats, reporting devices and compliance of every site and day.

    A site's versions count as one site and a device's versions as one device.
    Mute devices send heartbeats but no reading that day.  Days that were not
    scored have no compliance rate.
    """
    sites = bounded_broadcast(dim_sites.select("site_sk", "site_source_id"))
    devices = bounded_broadcast(dim_devices.select("device_sk", "device_source_id"))
    no_events = F.lit(0).cast("long")
    keys = ["site_sk", "device_sk", "event_day_sk"]
    both = reading.select(*keys, F.col("total_readings").alias("readings"), no_events.alias("beats"), F.lit(True).alias("reads")).unionByName(
        health.select(*keys, no_events.alias("readings"), F.col("total_heartbeats").alias("beats"), F.lit(False).alias("reads")))
    per_device = both.join(sites, "site_sk").join(devices, "device_sk").groupBy(
        "site_source_id", "event_day_sk", "device_source_id").agg(
        F.sum("readings").alias("readings"), F.sum("beats").alias("beats"),
        F.bool_or("reads").alias("reads"), F.bool_or(~F.col("reads")).alias("alive"))
    per_site = per_device.groupBy("site_source_id", "event_day_sk").agg(
        F.sum("readings").alias("total_readings"), F.count_if("reads").alias("devices_reading"),
        F.sum("beats").alias("total_heartbeats"), F.count_if("alive").alias("devices_alive"),
        F.count_if(F.col("alive") & ~F.col("reads")).alias("mute_devices"))
    current = bounded_broadcast(dim_sites.where("is_current").select("site_source_id", "site_sk", "site_name"))
    scores = summary.select("site_sk", "event_day_sk", "compliance_rate", "nb_critical_violations")
    return per_site.join(current, "site_source_id", "left").join(scores, ["site_sk", "event_day_sk"], "left").select(
        "site_source_id", "event_day_sk", "site_name", "total_readings", "devices_reading", "total_heartbeats",
        "devices_alive", "mute_devices", "compliance_rate", "nb_critical_violations")
