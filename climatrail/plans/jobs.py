"""Scheduled jobs: dimensions, daily facts, backfill and incremental refresh.

Each job writes its tables into a warehouse folder and returns one status
row per step.  A step's declared checks run right after it is built; a
failed check stops every later step of that branch (the other branch
finishes).  Facts are written partitioned by event day, histories and
dimensions as atomic table versions.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.operators import compliance, facts, history, quality, staging
from climatrail.operators.temporal import attach_versions, changed_intervals
from climatrail.plans import checks
from climatrail.plans.warehouse import Warehouse
from climatrail.sources.store import TableStore, overwrite_partitions
from climatrail.session import materialize

STATUS_DIMENSIONS = "table_name string, built boolean, failed_checks bigint"
STATUS_FACTS = "step_name string, built boolean, failed_checks bigint"

DATE_CHECKS = [
    quality.not_null("date_sk"), quality.unique("date_sk"),
    quality.not_null("date_ts"), quality.unique("date_ts"),
]


@dataclass
class Step:
    name: str
    built: bool = False
    failed: int | None = None


class _Branch:
    """Runs steps in order until one fails its checks; ``strict`` reports that one as not built."""

    def __init__(self, steps: list[Step], ok: bool = True, strict: bool = False):
        self.ok = ok
        self.strict = strict
        self.steps = steps

    def run(self, name: str, build, table_checks) -> DataFrame | None:
        step = Step(name)
        self.steps.append(step)
        if not self.ok:
            return None
        df = build()
        step.built = True
        if table_checks:
            results = quality.run_checks(df, name, table_checks)
            step.failed = quality.failed_count(results)
        else:
            step.failed = 0
        if step.failed:
            self.ok = False
            step.built = not self.strict
        return df


def _status(spark: SparkSession, steps: list[Step], schema: str) -> DataFrame:
    return spark.createDataFrame(
        [(s.name, s.built, None if s.failed is None else int(s.failed)) for s in steps], schema
    )


# -- dimensions -------------------------------------------------------------------
class DimensionStore:
    """Histories and dimensions kept as replace tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        self.store.replace(name, df)
        return self.read(name, df)

    def read(self, name: str, like: DataFrame | None = None) -> DataFrame:
        versions = self.store.versions(name)
        path = f"{self.store.path(name)}/version={versions[-1]:010d}"
        reader = self.spark.read if like is None else self.spark.read.schema(like.schema)
        return reader.parquet(path)

    def exists(self, name: str) -> bool:
        return self.store.exists(name)

    def history(self, name: str, candidates: DataFrame, key: str) -> DataFrame:
        """Merge new versions into the persisted history; a rerun adds nothing."""
        if not self.exists(name):
            return candidates
        merged = history.extend_history(self.read(name, candidates), candidates, key=key)
        return merged.select(*candidates.columns)


def build_dimensions(w: Warehouse, dims: DimensionStore) -> DataFrame:
    """Calendar, then sites; then devices and rules in two independent branches."""
    steps: list[Step] = []

    cal = _Branch(steps)
    cal.run("dim_dates", lambda: dims.write("dim_dates", w.dim_dates), DATE_CHECKS)

    sites = _Branch(steps)
    sites.run("stg_sites", lambda: w.stg_sites, checks.STAGING["stg_sites"])
    site_hist = sites.run(
        "snapshot_sites",
        lambda: dims.write(
            "snapshot_sites",
            materialize(dims.history("snapshot_sites", w.snapshot_sites, "site_source_id")),
        ),
        checks.DIMENSIONS["snapshot_sites"],
    )
    sites.run(
        "dim_sites",
        lambda: dims.write(
            "dim_sites",
            history.as_dimension(site_hist, ["site_sk", "site_source_id", "site_ref", "site_name",
                                             "site_description"]),
        ),
        checks.DIMENSIONS["dim_sites"],
    )

    devices = _Branch(steps)
    devices.ok = sites.ok
    devices.run("stg_devices", lambda: w.stg_devices, checks.STAGING["stg_devices"])
    devices.run("int_devices", lambda: dims.write("int_devices", w.int_devices),
                checks.DIMENSIONS["int_devices"])
    dev_hist = devices.run(
        "snapshot_devices",
        lambda: dims.write(
            "snapshot_devices",
            materialize(dims.history("snapshot_devices", w.snapshot_devices, "device_source_id")),
        ),
        checks.DIMENSIONS["snapshot_devices"],
    )
    devices.run(
        "dim_devices",
        lambda: dims.write(
            "dim_devices",
            history.as_dimension(dev_hist, ["device_sk", "device_source_id", "device_mac_addr",
                                            "site_source_id"]),
        ),
        checks.DIMENSIONS["dim_devices"],
    )

    rules = _Branch(steps)
    rules.ok = sites.ok
    rules.run("stg_conformity_rules", lambda: w.stg_conformity_rules, checks.STAGING["stg_conformity_rules"])
    rules.run("int_conformity_rules", lambda: dims.write("int_conformity_rules", w.int_conformity_rules),
              checks.DIMENSIONS["int_conformity_rules"])
    rule_hist = rules.run(
        "snapshot_rules",
        lambda: dims.write(
            "snapshot_rules",
            materialize(dims.history("snapshot_rules", w.snapshot_rules, "rule_id")),
        ),
        checks.DIMENSIONS["snapshot_rules"],
    )
    rules.run(
        "dim_conformity_rules",
        lambda: dims.write(
            "dim_conformity_rules",
            history.as_dimension(rule_hist, ["rule_sk", "rule_id", "site_source_id", "metric_type",
                                             "min_allowed", "max_allowed", "criticality_level",
                                             "description"]),
        ),
        checks.DIMENSIONS["dim_conformity_rules"],
    )
    return _status(w.spark, steps, STATUS_DIMENSIONS)


# -- facts -------------------------------------------------------------------------
class FactStore:
    """Day-partitioned fact tables under ``root``."""

    PARTITION = "event_day_sk"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.store = TableStore(spark, self.root)

    def path(self, name: str) -> str:
        return self.store.current_path(name) or f"{self.root}/{name}/version={0:010d}"

    def rebuild(self, name: str, df: DataFrame) -> DataFrame:
        """Write the whole table anew, so days that have no rows any more are gone; returns what was stored."""
        self.store.replace(name, df, partition_by=self.PARTITION)
        return self.read(name, df)

    def write_days(self, name: str, df: DataFrame) -> None:
        """Replace the day partitions present in ``df``."""
        overwrite_partitions(df, self.path(name), self.PARTITION)

    def clear_day(self, name: str, day: dt.date, like: DataFrame) -> None:
        """Leave a day without rows, which a write of the days present can't do."""
        none = like.drop(self.PARTITION).limit(0)
        none.write.mode("overwrite").parquet(f"{self.path(name)}/{self.PARTITION}={day.isoformat()}")

    def refreshed(self, load_id: str) -> bool:
        """Whether the days of a landed load have been refreshed."""
        return self.store.path_exists(f"{self.root}/_refreshed/{load_id}")

    def mark_refreshed(self, load_id: str) -> None:
        self.store.make_marker(f"{self.root}/_refreshed/{load_id}")

    def read(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(self.path(name)).select(*like.columns)


DIMENSIONS = ("dim_sites", "dim_devices", "dim_conformity_rules")


def build_daily_facts(w: Warehouse, dims: DimensionStore, out: FactStore) -> DataFrame:
    """Source checks, then the readings and heartbeats branches, each table gated by its checks."""
    spark = w.spark
    steps: list[Step] = []
    raw_results = quality.run_suite({n: w.landed(n) for n in checks.RAW_SOURCES}, checks.RAW_SOURCES)
    failed = quality.failed_count(raw_results)
    steps.append(Step("check_raw_sources", built=not failed, failed=failed))
    v = w
    if not failed:
        # Dimensions are read as built; one that the dimension job stopped before is read as its query gives it.
        v = w.with_dimensions({n: dims.read(n) if dims.exists(n) else getattr(w, n) for n in DIMENSIONS})

    reading = _Branch(steps, ok=not failed, strict=True)
    reading.run("stg_sensor_data", lambda: v.stg_sensor_data, checks.STAGING["stg_sensor_data"])
    daily = reading.run(
        "int_daily_sensor_reading", lambda: out.rebuild("int_daily_sensor_reading", v.fct_daily_sensor_reading()),
        checks.FACTS["fct_daily_sensor_reading"]
    )
    fct = reading.run(
        "fct_daily_sensor_reading", lambda: out.rebuild("fct_daily_sensor_reading", daily),
        checks.FACTS["fct_daily_sensor_reading"],
    )
    env = reading.run(
        "int_daily_site_env", lambda: out.rebuild("int_daily_site_env", facts.daily_site_env(fct)),
        checks.FACTS["int_daily_site_env"],
    )
    comp = reading.run(
        "fct_daily_site_compliance",
        lambda: out.rebuild("fct_daily_site_compliance", v.fct_daily_site_compliance(env)),
        checks.FACTS["fct_daily_site_compliance"],
    )
    reading.run(
        "daily_site_compliance_summary",
        lambda: _publish_summary(
            compliance.summary_from_fact(comp, v.dim_conformity_rules, v.dim_sites)
        ),
        checks.FACTS["daily_site_compliance_summary"],
    )

    health = _Branch(steps, ok=not failed, strict=True)
    health.run("stg_device_heartbeats", lambda: v.stg_device_heartbeats, checks.STAGING["stg_device_heartbeats"])
    hdaily = health.run(
        "int_daily_sensor_health", lambda: out.rebuild("int_daily_sensor_health", v.fct_daily_sensor_health()),
        checks.FACTS["fct_daily_sensor_health"]
    )
    health.run(
        "fct_daily_sensor_health", lambda: out.rebuild("fct_daily_sensor_health", hdaily),
        checks.FACTS["fct_daily_sensor_health"],
    )
    return _status(spark, steps, STATUS_FACTS)


def _publish_summary(summary: DataFrame) -> DataFrame:
    """The summary is a view over the stored compliance fact, not a stored table."""
    summary.createOrReplaceTempView("daily_site_compliance_summary")
    return summary


# -- backfill ------------------------------------------------------------------------
def backfill_daily_reading(w: Warehouse, out: FactStore, staging_root: str) -> DataFrame:
    """Rebuild the reading fact one event day at a time, resumable after a stop.

    Readings are attached to their versions once and written partitioned by
    event day; then each day, in date order, is rolled up from its own
    partition only and replaces that day's fact partition, and a marker
    records it as done.  A rerun skips days already marked.
    """
    spark, like = w.spark, w.fct_daily_sensor_reading()
    if out.store.current_path("fct_daily_sensor_reading") is None:
        out.rebuild("fct_daily_sensor_reading", like.limit(0))
    done_root = f"{out.path('fct_daily_sensor_reading')}/_done"
    store = TableStore(spark, staging_root)
    readings = w.readings_at_event_time()
    if store.current_path("readings_by_day") is None:
        store.replace("readings_by_day", readings, partition_by="event_day")
    staged = spark.read.schema(readings.schema).parquet(store.current_path("readings_by_day"))
    days = [r["event_day"] for r in staged.select("event_day").distinct().orderBy("event_day").collect()]
    for day in days:
        marker = f"{done_root}/{day.isoformat()}"
        if store.path_exists(marker):
            continue
        one_day = staged.where(F.col("event_day") == F.lit(day.isoformat()).cast("date"))
        out.write_days("fct_daily_sensor_reading", facts.daily_sensor_reading(one_day))
        store.make_marker(marker)
    return out.read("fct_daily_sensor_reading", like)


# -- repair after late dimension changes ------------------------------------------------
READING_FACT = "fct_daily_sensor_reading"
# The version segments that the stored readings are attached by.
ATTACHED = "reading_segments"


def build_reading_fact(w: Warehouse, out: FactStore) -> None:
    """Store the reading fact, and with it the version segments it was attached by."""
    segments = materialize(w.segments)
    out.rebuild(READING_FACT, w.fct_daily_sensor_reading())
    out.store.replace(ATTACHED, segments)


def repair_reading_fact(w: Warehouse, out: FactStore) -> DataFrame:
    """Rebuild the stored days that changes of sites and devices have made wrong.

    The segments the fact was built with are compared with today's: only events
    of the devices and periods that differ can attach elsewhere, so only their
    days are rolled up again, and only days whose result differs are written.
    The new segments are recorded last; after a stop the next run repairs again
    what is left.

    Returns for each day with facts before or after: ``event_day_sk``, ``rows_before``,
    ``rows_after``, ``readings_before``, ``readings_after`` and ``is_changed``.
    """
    day, like = FactStore.PARTITION, w.fct_daily_sensor_reading()
    segments = materialize(w.segments)
    moved = materialize(changed_intervals(out.store.read_current(ATTACHED, segments.schema), segments))
    stored = out.read(READING_FACT, like)

    def totals(fact: DataFrame, side: str) -> DataFrame:
        return fact.groupBy(day).agg(F.count("*").alias(f"rows_{side}"), F.sum("total_readings").alias(f"readings_{side}"))

    before = materialize(totals(stored, "before"))
    periods = attach_versions(w.stg_sensor_data, moved.select(
        "device_mac_addr", F.col("changed_from").alias("seg_from"), F.col("changed_to").alias("seg_to")), segment_cols=())
    days = touched_days(periods)
    rows = w.stg_sensor_data.where(F.to_date("event_ts").isin(days))
    rebuilt = materialize(w.fct_daily_sensor_reading(rows))

    grain = [day, "device_sk", "site_sk", "total_readings"]
    sides = stored.where(F.col(day).isin(days)).select(*grain, F.lit(1).alias("side")).unionByName(
        rebuilt.select(*grain, F.lit(-1).alias("side")))
    differing = sides.groupBy(*grain).agg(F.sum("side").alias("side")).where("side <> 0")
    changed = {r[0] for r in differing.select(day).distinct().collect()}
    fresh = rebuilt.where(F.col(day).isin(sorted(changed)))
    if changed:
        out.write_days(READING_FACT, fresh)
        for emptied in changed - {r[0] for r in fresh.select(day).distinct().collect()}:
            out.clear_day(READING_FACT, emptied, like)
    out.store.replace(ATTACHED, segments)

    return before.join(totals(out.read(READING_FACT, like), "after"), day, "full_outer").select(
        day, *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
               for c in ("rows_before", "rows_after", "readings_before", "readings_after")],
        F.col(day).isin(sorted(changed)).alias("is_changed"))


# -- incremental refresh ------------------------------------------------------------
def touched_days(stg_rows: DataFrame) -> list[dt.date]:
    """Distinct event dates of newly landed staged rows.

    Bounded by the calendar span (a few thousand values at most), so the
    list is small enough to prune partitions with.
    """
    return [
        r["d"] for r in stg_rows.select(F.to_date("event_ts").alias("d")).distinct().collect()
        if r["d"] is not None
    ]


def refresh_reading_days(w: Warehouse, raw, out: FactStore, days: list[dt.date]) -> None:
    """Replace the reading fact of ``days`` by a rollup of all landed readings of those days."""
    if days:
        rows = staging.stg_sensor_data(raw.events_on_days("raw_sensor_data", days))
        out.write_days("fct_daily_sensor_reading", w.fct_daily_sensor_reading(rows))


def refresh_landed_readings(w: Warehouse, raw, out: FactStore, arrivals: DataFrame) -> None:
    """Land new readings, then refresh the days of every load that has not been refreshed yet.

    After a stop between the two, the next run finds the load without its
    mark and completes it, whether or not anything new arrived.
    """
    name = "raw_sensor_data"
    if out.store.current_path("fct_daily_sensor_reading") is None:
        known = raw.loads(name)
        out.rebuild("fct_daily_sensor_reading", w.fct_daily_sensor_reading())
        for load_id in known:
            out.mark_refreshed(load_id)
    raw.append_events(name, arrivals)
    pending = [x for x in raw.loads(name) if not out.refreshed(x)]
    days = {d for x in pending for d in touched_days(staging.stg_sensor_data(raw.load(name, x)))}
    refresh_reading_days(w, raw, out, sorted(days))
    for load_id in pending:
        out.mark_refreshed(load_id)


def refresh_health_days(w: Warehouse, raw, out: FactStore, days: list[dt.date]) -> None:
    """Replace the health fact of ``days`` by a rollup of all landed heartbeats of those days."""
    if days:
        rows = staging.stg_device_heartbeats(raw.events_on_days("raw_device_heartbeats", days))
        out.write_days("fct_daily_sensor_health", w.fct_daily_sensor_health(rows))


def refresh_compliance_days(w: Warehouse, out: FactStore, days: list[dt.date]) -> None:
    """Recompute site environment, verdicts and summary of ``days`` from the stored reading fact."""
    if not days:
        return
    like = w.fct_daily_sensor_reading()
    day_facts = out.read("fct_daily_sensor_reading", like).where(F.col("event_day_sk").isin(days))
    env = facts.daily_site_env(day_facts)
    out.write_days("int_daily_site_env", env)
    detail = w.compliance_detail(env)
    out.write_days("fct_daily_site_compliance", compliance.site_compliance_fact(detail))
    out.write_days("daily_site_compliance_summary", compliance.daily_summary(detail))
