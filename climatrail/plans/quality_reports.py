"""Data-quality reports over the warehouse layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from climatrail.functions.mac import is_mac_violation
from climatrail.operators import compliance, quality
from climatrail.operators.compliance import CRITICALITY_LEVELS, KNOWN_METRICS, NEEDS_MAX, NEEDS_MIN
from climatrail.operators.staging import stg_devices
from climatrail.operators.temporal import bounded_broadcast, in_calendar
from climatrail.plans import checks
from climatrail.plans.warehouse import Warehouse


def raw_source_checks(w: Warehouse) -> DataFrame:
    return quality.run_suite({n: w.landed(n) for n in checks.RAW_SOURCES}, checks.RAW_SOURCES)


def staging_checks(w: Warehouse) -> DataFrame:
    tables = {
        "stg_sites": w.stg_sites,
        "stg_devices": w.stg_devices,
        "stg_sensor_data": w.stg_sensor_data,
        "stg_device_heartbeats": w.stg_device_heartbeats,
        "stg_conformity_rules": w.stg_conformity_rules,
    }
    return quality.run_suite(tables, checks.STAGING)


def mac_address_violations(w: Warehouse) -> DataFrame:
    """Distinct malformed staged MACs per table, with the rows carrying each."""
    staged = {
        "raw_devices": w.stg_devices,
        "raw_sensor_data": w.stg_sensor_data,
        "raw_device_heartbeats": w.stg_device_heartbeats,
        "device_changes": stg_devices(w.landed("device_changes")),
    }
    parts = [
        df.where(is_mac_violation("device_mac_addr"))
        .groupBy("device_mac_addr")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "device_mac_addr", "rows")
        for name, df in staged.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_devices(w: Warehouse) -> DataFrame:
    """Staged devices whose site reference matches no staged site (kept with NULL site)."""
    return w.int_devices_with_ref.where(F.col("site_source_id").isNull()).select(
        "device_source_id", "device_mac_addr", "site_ref"
    )


def history_overlaps(w: Warehouse) -> DataFrame:
    """Keys whose versions overlap or that have other than one open version.

    Overlapping pairs are counted by a sweep over start and end events per
    key, never by pairing versions: a start overlaps every earlier-started
    version that has not ended by then.
    """
    parts = [
        _overlaps(w.snapshot_sites, "site", "site_source_id"),
        _overlaps(w.snapshot_devices, "device", "device_source_id"),
        _overlaps(w.snapshot_rules, "rule", "rule_id"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _overlaps(hist: DataFrame, entity: str, key: str) -> DataFrame:
    v = hist.select(F.col(key).alias("source_id"), "valid_from_ts", "valid_to_ts")
    starts = v.select("source_id", F.col("valid_from_ts").alias("t"), F.lit(1).alias("kind"))
    ends = v.where(F.col("valid_to_ts").isNotNull()).select(
        "source_id", F.col("valid_to_ts").alias("t"), F.lit(0).alias("kind")
    )
    w = Window.partitionBy("source_id").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ev = starts.unionByName(ends).withColumn(
        "_ends", F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(w)
    ).withColumn("_starts", F.sum("kind").over(w))
    per_start = ev.where("kind = 1").select(
        "source_id", (F.col("_starts") - 1 - F.col("_ends")).alias("_ov")
    )
    overlaps = per_start.groupBy("source_id").agg(F.sum("_ov").cast("long").alias("overlaps"))
    opened = v.groupBy("source_id").agg(
        F.count_if(F.col("valid_to_ts").isNull()).cast("long").alias("open_versions")
    )
    return (
        opened.join(overlaps, "source_id", "left")
        .select(
            F.lit(entity).alias("entity"),
            F.col("source_id").cast("int"),
            F.coalesce("overlaps", F.lit(0)).cast("long").alias("overlaps"),
            "open_versions",
        )
        .where((F.col("overlaps") > 0) | (F.col("open_versions") != 1))
    )


def out_of_range_readings(w: Warehouse) -> DataFrame:
    """Implausible staged readings per MAC, day and measure (NaN counts as outside)."""
    t, h = F.col("temperature_celsius"), F.col("humidity_percentage")
    outside_t = ~((t >= -50) & (t <= 80))
    outside_h = ~((h >= 0) & (h <= 100))
    stacked = w.stg_sensor_data.where(outside_t | outside_h).select(
        "device_mac_addr",
        F.to_date("event_ts").alias("event_day"),
        F.explode(
            F.array(
                F.struct(F.lit("temperature").alias("measure"), t.alias("v"), outside_t.alias("bad")),
                F.struct(F.lit("humidity").alias("measure"), h.alias("v"), outside_h.alias("bad")),
            )
        ).alias("m"),
    ).where("m.bad")
    return stacked.groupBy("device_mac_addr", "event_day", F.col("m.measure").alias("measure")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("m.v").alias("min_value"),
        F.max("m.v").alias("max_value"),
    )


def _grain(df: DataFrame, name: str, grain: list[str]) -> DataFrame:
    null_any = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in grain])
    per = df.groupBy(*grain).agg(
        F.count(F.lit(1)).alias("n"), F.max(null_any.cast("int")).alias("has_null")
    )
    g = per.agg(
        F.sum("n").alias("total_rows"),
        F.count_if(F.col("n") > 1).alias("repeated_grains"),
        F.sum(F.when(F.col("has_null") == 1, F.col("n")).otherwise(0)).alias("null_grains"),
    )
    return g.select(
        F.lit(name).alias("table_name"),
        F.coalesce("total_rows", F.lit(0)).cast("long").alias("total_rows"),
        F.col("repeated_grains").cast("long"),
        F.coalesce("null_grains", F.lit(0)).cast("long").alias("null_grains"),
    ).withColumn("passed", (F.col("repeated_grains") == 0) & (F.col("null_grains") == 0))


def fact_grain_check(w: Warehouse) -> DataFrame:
    reading = w.fct_daily_sensor_reading()
    env = w.int_daily_site_env(reading)
    detail = w.compliance_detail(env)
    device_grain = ["device_sk", "site_sk", "event_day_sk"]
    site_grain = ["site_sk", "event_day_sk"]
    parts = [
        _grain(reading, "fct_daily_sensor_reading", device_grain),
        _grain(w.fct_daily_sensor_health(), "fct_daily_sensor_health", device_grain),
        _grain(env, "int_daily_site_env", site_grain),
        _grain(detail, "fct_daily_site_compliance", ["rule_sk", "event_day_sk"]),
        _grain(
            compliance.daily_summary(detail), "daily_site_compliance_summary", site_grain,
        ),
    ]
    return reduce(DataFrame.unionByName, parts)


def rule_file_problems(w: Warehouse) -> DataFrame:
    """Rules that can never be evaluated as intended, one row per rule and problem."""
    rules = w.landed("conformity_rules").select("id", "site_ref", "metric_type", "min_allowed",
                                                "max_allowed", "criticality")
    known_refs = w.site_pairs.select("site_ref").distinct().withColumn("_known", F.lit(True))
    same = Window.partitionBy("site_ref", "metric_type")
    m = F.col("metric_type")
    flagged = (
        rules.join(bounded_broadcast(known_refs), "site_ref", "left")
        .withColumn("_same", F.count(F.lit(1)).over(same))
    )
    problems = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown_site")),
        F.when(~F.coalesce(m.isin(list(KNOWN_METRICS)), F.lit(False)), F.lit("unknown_metric")),
        F.when(
            (m.isin(list(NEEDS_MIN)) & F.col("min_allowed").isNull())
            | (m.isin(list(NEEDS_MAX)) & F.col("max_allowed").isNull()),
            F.lit("missing_bound"),
        ),
        F.when(
            ~F.coalesce(F.col("criticality").isin(list(CRITICALITY_LEVELS)), F.lit(False)),
            F.lit("bad_criticality"),
        ),
        F.when(
            F.col("site_ref").isNotNull() & m.isNotNull() & (F.col("_same") > 1),
            F.lit("repeated_type"),
        ),
    )
    return flagged.select(
        F.col("id").cast("long").alias("id"), "site_ref", "metric_type",
        F.explode(problems).alias("problem"),
    ).where(F.col("problem").isNotNull())


def unmatched_events(w: Warehouse) -> DataFrame:
    """Why landed events never reach the facts: rows per table and first failing reason.

    One pass per event table: each event is joined (at most once) to its
    MAC's summary, a row per MAC holding the intervals of its device
    versions and of its device-and-site segments, and the first failing
    reason is picked with array predicates.  The summary grows with the
    dimensions; it is broadcast when under the bound.
    """
    summary = _mac_intervals(w)
    parts = [
        _reasons(w.landed("raw_sensor_data"), "raw_sensor_data",
                 ["time", "device_mac_addr", "temperature", "humidity"], summary),
        _reasons(w.landed("raw_device_heartbeats"), "raw_device_heartbeats",
                 ["time", "device_mac_addr"], summary),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("rows") > 0)


def _mac_intervals(w: Warehouse) -> DataFrame:
    versions = w.dim_devices.groupBy(F.col("device_mac_addr").alias("_mac")).agg(
        F.collect_list(F.struct(F.col("valid_from_ts").alias("f"), F.col("valid_to_ts").alias("t")))
        .alias("_versions")
    )
    segments = w.segments.groupBy(F.col("device_mac_addr").alias("_mac")).agg(
        F.collect_list(F.struct(F.col("seg_from").alias("f"), F.col("seg_to").alias("t")))
        .alias("_segments")
    )
    return versions.join(segments, "_mac", "left")


def _reasons(raw: DataFrame, name: str, required: list[str], summary: DataFrame) -> DataFrame:
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
    staged = raw.select(
        missing.alias("_missing"),
        F.when(~missing, F.substring("device_mac_addr", 1, 17)).alias("_ev_mac"),
        F.when(~missing, F.col("time").cast("timestamp_ntz")).alias("_ts"),
    )
    joined = staged.join(bounded_broadcast(summary), staged["_ev_mac"] == summary["_mac"], "left")
    ts = F.col("_ts")

    def holds(arr: str):
        return F.coalesce(
            F.exists(arr, lambda iv: (iv["f"] <= ts) & (iv["t"].isNull() | (ts < iv["t"]))), F.lit(False)
        )

    reason = (
        F.when(F.col("_missing"), F.lit("staging_null"))
        .when(F.col("_mac").isNull(), F.lit("unknown_device"))
        .when(~holds("_versions"), F.lit("no_device_version"))
        .when(~holds("_segments"), F.lit("no_site_version"))
        .when(~in_calendar("_ts"), F.lit("outside_calendar"))
        .otherwise(F.lit("matched"))
    )
    return joined.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(name).alias("table_name"), "reason", "rows"
    )
