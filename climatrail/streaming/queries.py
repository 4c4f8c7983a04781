"""Streaming entry points over a folder of landed tables and operational sources.

Each function adopts the landed tables it writes into a fresh warehouse
folder under the shared checkpoint folder, runs the stream until the
available arrivals are processed (``availableNow``), and returns the
resulting table.  All waiting arrivals make one micro-batch: each batch costs
a refresh of the days it touches, so a batch per file would make the work grow
with files times days.  Rerunning a stream with the same checkpoint resumes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.operators import analytics, staging
from climatrail.operators.temporal import in_calendar
from climatrail.plans import jobs
from climatrail.plans.raw_layer import RawLayer
from climatrail.plans.warehouse import Warehouse
from climatrail.session import work_dir
from climatrail.sources.schemas import HEARTBEAT_SOURCE, SENSOR_DATA_SOURCE
from climatrail.sources.store import TableStore
from climatrail.streaming.landing import (
    LAST_SEEN,
    arrivals_stream,
    land_stream,
    last_seen_stream,
    run_to_end,
)


# The streaming health fact leads with its counts.
STREAM_HEALTH_COLUMNS = [
    "device_sk", "site_sk", "event_day_sk", "total_heartbeats", "ntp_sync_count",
    "heartbeat_coverage_percentage", "avg_rssi_dbm", "min_rssi_dbm", "max_rssi_dbm",
    "avg_free_heap_bytes", "min_free_heap_bytes", "max_free_heap_bytes", "avg_min_heap_bytes",
    "min_min_heap_bytes", "max_min_heap_bytes", "avg_uptime_secs", "min_uptime_secs", "max_uptime_secs",
]


def _readings_source(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals_stream(spark, f"{folder}/sensor_data_arrivals.parquet", SENSOR_DATA_SOURCE)


def _beats_source(spark: SparkSession, folder: str) -> DataFrame:
    return arrivals_stream(spark, f"{folder}/heartbeat_arrivals.parquet", HEARTBEAT_SOURCE)


def stream_append_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Land the readings arrivals as a stream; returns the raw readings table."""
    root = work_dir(spark, "stream")
    raw = RawLayer(spark, f"{root}/raw")
    raw.adopt(folder, ["raw_sensor_data"])
    run_to_end(land_stream(raw, "raw_sensor_data", _readings_source(spark, folder), f"{root}/ckpt"))
    return raw.table("raw_sensor_data")


def stream_append_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Land the heartbeat arrivals as a stream; returns the raw heartbeats table."""
    root = work_dir(spark, "stream")
    raw = RawLayer(spark, f"{root}/raw")
    raw.adopt(folder, ["raw_device_heartbeats"])
    run_to_end(land_stream(raw, "raw_device_heartbeats", _beats_source(spark, folder), f"{root}/ckpt"))
    return raw.table("raw_device_heartbeats")


def _refreshing(spark: SparkSession, folder: str, name: str):
    root = work_dir(spark, "stream")
    raw = RawLayer(spark, f"{root}/raw")
    raw.adopt(folder, [name])
    w = Warehouse(spark, folder, tables={name: raw.table(name)})
    out = jobs.FactStore(spark, f"{root}/facts")
    return root, raw, w, out


def stream_daily_refresh_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Land each micro-batch of readings and rebuild the reading fact of the days it touches."""
    root, raw, w, out = _refreshing(spark, folder, "raw_sensor_data")
    out.rebuild("fct_daily_sensor_reading", w.fct_daily_sensor_reading())

    def refresh(load_id: str, _batch: int) -> None:
        days = jobs.touched_days(staging.stg_sensor_data(raw.load("raw_sensor_data", load_id)))
        jobs.refresh_reading_days(w, raw, out, days)

    run_to_end(land_stream(raw, "raw_sensor_data", _readings_source(spark, folder), f"{root}/ckpt",
                           after_batch=refresh))
    return out.read("fct_daily_sensor_reading", w.fct_daily_sensor_reading())


def stream_daily_refresh_health(spark: SparkSession, folder: str) -> DataFrame:
    """Land each micro-batch of heartbeats and rebuild the health fact of the days it touches."""
    root, raw, w, out = _refreshing(spark, folder, "raw_device_heartbeats")
    out.rebuild("fct_daily_sensor_health", w.fct_daily_sensor_health())

    def refresh(load_id: str, _batch: int) -> None:
        days = jobs.touched_days(
            staging.stg_device_heartbeats(raw.load("raw_device_heartbeats", load_id))
        )
        jobs.refresh_health_days(w, raw, out, days)

    run_to_end(land_stream(raw, "raw_device_heartbeats", _beats_source(spark, folder), f"{root}/ckpt",
                           after_batch=refresh))
    return out.read("fct_daily_sensor_health", w.fct_daily_sensor_health()).select(*STREAM_HEALTH_COLUMNS)


def stream_site_compliance_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Re-score the site-days touched by each micro-batch of readings; returns the summary."""
    root, raw, w, out = _refreshing(spark, folder, "raw_sensor_data")
    out.rebuild("fct_daily_sensor_reading", w.fct_daily_sensor_reading())
    all_days = [r["d"] for r in out.read("fct_daily_sensor_reading", w.fct_daily_sensor_reading()).select(
        F.col("event_day_sk").alias("d")).distinct().collect()]
    for table in ("int_daily_site_env", "fct_daily_site_compliance", "daily_site_compliance_summary"):
        out.rebuild(table, getattr(w, table)().limit(0))
    jobs.refresh_compliance_days(w, out, all_days)

    def refresh(load_id: str, _batch: int) -> None:
        days = jobs.touched_days(staging.stg_sensor_data(raw.load("raw_sensor_data", load_id)))
        jobs.refresh_reading_days(w, raw, out, days)
        jobs.refresh_compliance_days(w, out, days)

    run_to_end(land_stream(raw, "raw_sensor_data", _readings_source(spark, folder), f"{root}/ckpt",
                           after_batch=refresh))
    return out.read("daily_site_compliance_summary", w.daily_site_compliance_summary())


def stream_device_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Per-MAC last-seen state kept current from both arrival streams."""
    root = work_dir(spark, "stream")
    raw = RawLayer(spark, f"{root}/raw")
    raw.adopt(folder, ["raw_sensor_data", "raw_device_heartbeats"])
    reading_mark = raw.mark("raw_sensor_data")
    beat_mark = raw.mark("raw_device_heartbeats")

    # The last-seen table is an append table: a seed load from what was landed before the
    # streams start, then one load per micro-batch holding only the keys it changed (named
    # by batch id, so a replayed batch adds nothing).  Readers take the latest per MAC.
    table = TableStore(spark, f"{root}/state")
    w = Warehouse(spark, folder, tables={
        "raw_sensor_data": raw.table("raw_sensor_data"),
        "raw_device_heartbeats": raw.table("raw_device_heartbeats"),
    })
    table.append("last_seen", _latest(w.stg_sensor_data, w.stg_device_heartbeats), "0-seed")

    def merge(updates: DataFrame, batch_id: int) -> None:
        table.append("last_seen", updates, f"batch-{batch_id:012d}")

    run_to_end(land_stream(raw, "raw_sensor_data", _readings_source(spark, folder), f"{root}/ckpt_r"))
    run_to_end(land_stream(raw, "raw_device_heartbeats", _beats_source(spark, folder), f"{root}/ckpt_h"))
    run_to_end(last_seen_stream(_readings_source(spark, folder), _beats_source(spark, folder),
                                reading_mark, beat_mark, merge, f"{root}/ckpt_state"))

    schema = spark.createDataFrame([], LAST_SEEN).schema
    state = table.read_appended("last_seen", schema).groupBy("device_mac_addr").agg(
        F.max("last_heartbeat_ts").alias("last_heartbeat_ts"),
        F.max("last_reading_ts").alias("last_reading_ts"),
        F.max("last_reception_ts").alias("last_reception_ts"),
    )
    now = state.agg(F.max("last_reception_ts").alias("n")).first()["n"]
    return analytics.last_seen_from_latest(state.drop("last_reception_ts"), now)


def _latest(stg_readings: DataFrame, stg_beats: DataFrame) -> DataFrame:
    none = F.lit(None).cast("timestamp_ntz")
    r = stg_readings.where(in_calendar("event_ts")).select(
        "device_mac_addr", none.alias("hb"), F.col("event_ts").alias("rd"), "reception_ts")
    h = stg_beats.where(in_calendar("event_ts")).select(
        "device_mac_addr", F.col("event_ts").alias("hb"), none.alias("rd"), "reception_ts")
    return r.unionByName(h).groupBy("device_mac_addr").agg(
        F.max("hb").alias("last_heartbeat_ts"),
        F.max("rd").alias("last_reading_ts"),
        F.max("reception_ts").alias("last_reception_ts"),
    )
