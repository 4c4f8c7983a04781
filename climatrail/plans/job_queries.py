"""Job entry points over a folder of landed tables.

Landed events are read where they lie and never copied by a load: new rows go
to a fresh warehouse folder under the shared checkpoint folder, the job runs there, and the written table (or the job's status
rows) is returned as a DataFrame.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.functions.casts import ntz_literal, to_timestamp_ntz
from climatrail.operators.ingest import extract_after, high_watermark, missing_rows
from climatrail.operators.history import change_mark
from climatrail.plans import jobs, publish
from climatrail.plans.raw_layer import RAW_TABLES, RawLayer, ingest_daily
from climatrail.plans.warehouse import Warehouse
from climatrail.session import work_dir
from climatrail.sources.schemas import CONFORMITY_RULES, MARK_COLUMNS
from climatrail.sources.tables import read_landed

SOURCE_TABLES = ("site_changes", "device_changes", "sensor_data_arrivals", "heartbeat_arrivals")


def source_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The operational change and arrival sources in ``folder``, with declared schemas."""
    return {n: read_landed(spark, folder, n) for n in SOURCE_TABLES}


def _raw(spark: SparkSession, folder: str, names=RAW_TABLES) -> RawLayer:
    raw = RawLayer(spark, work_dir(spark, "raw"))
    raw.adopt(folder, names)
    return raw


# -- ingest --------------------------------------------------------------------------
def ingest_high_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Latest arrival or change time landed in each raw table (1900-01-01 if none)."""
    parts = [
        high_watermark(read_landed(spark, folder, name), MARK_COLUMNS[name]).select(
            F.lit(name).alias("table_name"), F.lit(MARK_COLUMNS[name]).alias("mark_column"), "mark"
        )
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def ingest_incremental_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Operational readings that arrived strictly after the landed mark."""
    mark = change_mark(read_landed(spark, folder, "raw_sensor_data"), "reception_time")
    return extract_after(read_landed(spark, folder, "sensor_data_arrivals"), "reception_time", mark)


def ingest_append_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The raw readings table after appending the arrivals past its mark."""
    raw = _raw(spark, folder, ["raw_sensor_data"])
    raw.append_events("raw_sensor_data", read_landed(spark, folder, "sensor_data_arrivals"))
    return raw.table("raw_sensor_data")


def ingest_append_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """The raw heartbeats table after appending the arrivals past its mark."""
    raw = _raw(spark, folder, ["raw_device_heartbeats"])
    raw.append_events("raw_device_heartbeats", read_landed(spark, folder, "heartbeat_arrivals"))
    return raw.table("raw_device_heartbeats")


def ingest_upsert_sites(spark: SparkSession, folder: str) -> DataFrame:
    """The raw sites table after merging the site changes on site_ref."""
    raw = _raw(spark, folder, ["raw_sites"])
    raw.upsert_entities("raw_sites", read_landed(spark, folder, "site_changes"))
    return raw.table("raw_sites")


def ingest_upsert_devices(spark: SparkSession, folder: str) -> DataFrame:
    """The raw devices table after merging the device changes on the MAC address."""
    raw = _raw(spark, folder, ["raw_devices"])
    raw.upsert_entities("raw_devices", read_landed(spark, folder, "device_changes"))
    return raw.table("raw_devices")


def ingest_raw_daily(spark: SparkSession, folder: str) -> DataFrame:
    """The daily ingest: bootstrap, two appends, two upserts, rows per table."""
    return ingest_daily(_raw(spark, folder), source_tables(spark, folder))


def reconcile_landed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Source rows per arrival day that the loads left behind, because they arrived no later than the mark."""
    landed = {"sensor_data_arrivals": ingest_append_readings, "heartbeat_arrivals": ingest_append_heartbeats}
    parts = [
        missing_rows(read_landed(spark, folder, name), load(spark, folder)).select(F.lit(name).alias("source_table"), "*")
        for name, load in landed.items()
    ]
    return reduce(DataFrame.unionByName, parts)


# -- dimensions and facts ------------------------------------------------------------
def build_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """The dimension job's status rows: calendar, then site, device and rule histories."""
    dims = jobs.DimensionStore(spark, work_dir(spark, "dims"))
    return jobs.build_dimensions(Warehouse(spark, folder), dims)


def build_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The daily facts job over dimensions built by the dimension job."""
    root = work_dir(spark, "warehouse")
    w = Warehouse(spark, folder)
    dims = jobs.DimensionStore(spark, f"{root}/dims")
    jobs.build_dimensions(w, dims)
    return jobs.build_daily_facts(w, dims, jobs.FactStore(spark, f"{root}/facts"))


def daily_end_to_end_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest, then dimensions from what was landed, then facts, in that order."""
    root = work_dir(spark, "warehouse")
    raw = RawLayer(spark, f"{root}/raw")
    raw.adopt(folder)
    before = {n: raw.current_version(n) for n in ("raw_sites", "raw_devices")}
    ingest = ingest_daily(raw, source_tables(spark, folder))

    # Checks and staging see what was just landed; histories replay the changes from the state before them.
    tables = {n: raw.table(n) for n in RAW_TABLES}
    earlier = {n: raw.table_version(n, version) for n, version in before.items()}
    w = Warehouse(spark, folder, tables=tables, replay_from=earlier)
    dims = jobs.DimensionStore(spark, f"{root}/dims")
    dim_status = jobs.build_dimensions(w, dims)
    fact_status = jobs.build_daily_facts(w, dims, jobs.FactStore(spark, f"{root}/facts"))
    return reduce(
        DataFrame.unionByName,
        [
            ingest.select(F.lit("ingest").alias("job"), F.col("table_name").alias("item"),
                          F.col("rows_loaded").isNotNull().alias("ok")),
            dim_status.select(F.lit("dimensions").alias("job"), F.col("table_name").alias("item"),
                              F.col("built").alias("ok")),
            fact_status.select(F.lit("facts").alias("job"), F.col("step_name").alias("item"),
                               F.col("built").alias("ok")),
        ],
    )


def publish_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """First full build from the cleaned landing and the latest rules file, each layer's tables readable by name."""
    editions = spark.read.parquet(f"{folder}/rule_editions.parquet")
    latest = editions.agg(F.max("edition_at").alias("edition_at"))
    rules = editions.join(latest, "edition_at", "left_semi").select(*CONFORMITY_RULES.fieldNames())
    landed = {n: f"{folder}/{n.replace('raw_', 'clean_')}.parquet" for n in RAW_TABLES}
    return publish.publish_warehouse(spark, landed, rules, work_dir(spark, "published"))


def repair_facts_after_moves(spark: SparkSession, folder: str, run_at: dt.datetime = dt.datetime(2025, 3, 9, 1)) -> DataFrame:
    """The reading fact as the dimension run at ``run_at`` left it, repaired after the changes that came later."""
    known = {n: (c := read_landed(spark, folder, n)).where(to_timestamp_ntz(c["updated_at"]) <= ntz_literal(run_at))
             for n in ("site_changes", "device_changes")}
    out = jobs.FactStore(spark, work_dir(spark, "repaired"))
    jobs.build_reading_fact(Warehouse(spark, folder, tables=known), out)
    return jobs.repair_reading_fact(Warehouse(spark, folder), out)


def backfill_daily_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the reading fact day by day; equal to the full build."""
    root = work_dir(spark, "backfill")
    return jobs.backfill_daily_reading(
        Warehouse(spark, folder), jobs.FactStore(spark, f"{root}/facts"), f"{root}/stage"
    )


def incremental_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Land new readings, then recompute only the event days they touch."""
    root = work_dir(spark, "incremental")
    raw = RawLayer(spark, f"{root}/raw")
    raw.adopt(folder, ["raw_sensor_data"], by_day=True)
    w = Warehouse(spark, folder, tables={"raw_sensor_data": raw.table("raw_sensor_data")})
    out = jobs.FactStore(spark, f"{root}/facts")
    jobs.refresh_landed_readings(w, raw, out, read_landed(spark, folder, "sensor_data_arrivals"))
    return out.read("fct_daily_sensor_reading", w.fct_daily_sensor_reading())
