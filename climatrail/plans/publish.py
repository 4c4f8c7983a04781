"""The whole warehouse built from one landing and published under its layers' names.

The dimension job and the facts job run with their checks; whatever they built
is then readable as ``layer.table``: staging and the compliance summary as
views, everything else as tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climatrail.operators.compliance import CRITICAL
from climatrail.plans import jobs
from climatrail.plans.warehouse import Warehouse
from climatrail.sources.catalog import LayerCatalog
from climatrail.sources.schemas import RAW_DEVICES, RAW_SCHEMAS, RAW_SITES

RAW_TABLES = ("raw_sites", "raw_devices", "raw_sensor_data", "raw_device_heartbeats")

STAGING_VIEWS = {
    "stg_sites": """
        SELECT CAST(id AS INT) AS site_source_id, SUBSTRING(site_ref, 1, 8) AS site_ref,
               SUBSTRING(site_name, 1, 30) AS site_name, SUBSTRING(description, 1, 255) AS site_description,
               CAST(created_at AS TIMESTAMP_NTZ) AS created_ts, CAST(updated_at AS TIMESTAMP_NTZ) AS updated_ts
        FROM raw.raw_sites WHERE id IS NOT NULL AND site_ref IS NOT NULL AND created_at IS NOT NULL""",
    "stg_devices": """
        SELECT CAST(id AS INT) AS device_source_id, SUBSTRING(device_mac_addr, 1, 17) AS device_mac_addr,
               SUBSTRING(site_ref, 1, 8) AS site_ref,
               CAST(created_at AS TIMESTAMP_NTZ) AS created_ts, CAST(updated_at AS TIMESTAMP_NTZ) AS updated_ts
        FROM raw.raw_devices WHERE id IS NOT NULL AND device_mac_addr IS NOT NULL AND site_ref IS NOT NULL""",
    "stg_sensor_data": """
        SELECT CAST(`time` AS TIMESTAMP_NTZ) AS event_ts, SUBSTRING(device_mac_addr, 1, 17) AS device_mac_addr,
               CAST(temperature AS DOUBLE) AS temperature_celsius, CAST(humidity AS DOUBLE) AS humidity_percentage,
               CAST(reception_time AS TIMESTAMP_NTZ) AS reception_ts
        FROM raw.raw_sensor_data
        WHERE `time` IS NOT NULL AND device_mac_addr IS NOT NULL AND temperature IS NOT NULL AND humidity IS NOT NULL""",
    "stg_device_heartbeats": """
        SELECT CAST(`time` AS TIMESTAMP_NTZ) AS event_ts, SUBSTRING(device_mac_addr, 1, 17) AS device_mac_addr,
               CAST(rssi AS INT) AS rssi_dbm, CAST(free_heap AS INT) AS free_heap_bytes, CAST(uptime AS INT) AS uptime_secs,
               CAST(min_heap AS INT) AS min_heap_bytes, CAST(ntp_sync AS BOOLEAN) AS ntp_sync,
               CAST(reception_time AS TIMESTAMP_NTZ) AS reception_ts
        FROM raw.raw_device_heartbeats WHERE `time` IS NOT NULL AND device_mac_addr IS NOT NULL""",
    "stg_conformity_rules": """
        SELECT CAST(id AS INT) AS rule_id, site_ref, metric_type, min_allowed, max_allowed,
               criticality AS criticality_level, description, created_at AS created_ts, updated_at AS updated_ts
        FROM raw.conformity_rules""",
}

SUMMARY_VIEW = f"""
    SELECT site_sk, event_day_sk,
           CAST(CAST((200 * passed + total) DIV (2 * total) AS DECIMAL(10, 0)) / 100 AS DECIMAL(3, 2)) AS compliance_rate,
           nb_critical_violations, total AS total_metrics_evaluated
    FROM (SELECT s.site_sk, f.event_day_sk, COUNT_IF(f.is_compliant) AS passed, COUNT(*) AS total,
                 COUNT_IF(NOT f.is_compliant AND r.criticality_level = '{CRITICAL}') AS nb_critical_violations
          FROM marts.fct_daily_site_compliance f
          JOIN marts.dim_conformity_rules r ON r.rule_sk = f.rule_sk AND r.is_current
          JOIN marts.dim_sites s ON s.site_source_id = r.site_source_id AND s.is_current
          GROUP BY s.site_sk, f.event_day_sk)"""

# Layer, published name, and the job step that builds it.
DIMENSION_TABLES = [
    ("snapshots", "sites_snapshot", "snapshot_sites"), ("snapshots", "devices_snapshot", "snapshot_devices"),
    ("snapshots", "conformity_rules_snapshot", "snapshot_rules"), ("intermediate", "int_devices", "int_devices"),
    ("intermediate", "int_conformity_rules", "int_conformity_rules"), ("marts", "dim_dates", "dim_dates"),
    ("marts", "dim_sites", "dim_sites"), ("marts", "dim_devices", "dim_devices"),
    ("marts", "dim_conformity_rules", "dim_conformity_rules"),
]
FACT_TABLES = [
    ("intermediate", "int_daily_site_env"), ("marts", "fct_daily_sensor_reading"),
    ("marts", "fct_daily_sensor_health"), ("marts", "fct_daily_site_compliance"),
]
SUMMARY = ("marts", "vw_daily_site_compliance_summary", "daily_site_compliance_summary")


def publish_warehouse(spark: SparkSession, landed: dict[str, str], rules: DataFrame, root: str) -> DataFrame:
    """Build every layer under ``root`` from the landed files and publish what passed.

    ``landed`` gives the Parquet path of each raw table, ``rules`` the rows of
    the rules file.  Returns ``layer``, ``table_name``, ``is_view`` and
    ``row_count`` of each relation.  One that a failed check stopped has no row;
    if an earlier run published it, that state stays readable.  A rerun on the
    same input adds no versions and no rows.
    """
    names = LayerCatalog(spark, f"{root}/schemas")
    for table in RAW_TABLES:
        names.table("raw", table, landed[table], RAW_SCHEMAS[table])
    dims, facts = jobs.DimensionStore(spark, f"{root}/dims"), jobs.FactStore(spark, f"{root}/facts")
    dims.write("conformity_rules", rules)
    names.table("raw", "conformity_rules", dims.store.current_path("conformity_rules"), rules.schema)

    tables = {n: spark.table(f"raw.{n}") for n in (*RAW_TABLES, "conformity_rules")}
    # The landing is complete: no change waits to be merged into it.
    unchanged = {"site_changes": spark.createDataFrame([], RAW_SITES), "device_changes": spark.createDataFrame([], RAW_DEVICES)}
    w = Warehouse(spark, root, tables=tables | unchanged)
    built = {r[0] for status in (jobs.build_dimensions(w, dims), jobs.build_daily_facts(w, dims, facts))
             for r in status.collect() if r.built}

    published = []
    for view, statement in STAGING_VIEWS.items():
        if view in built:
            names.view("staging", view, statement)
            published.append(("staging", view, True))
    for layer, name, step in DIMENSION_TABLES:
        if step in built:
            names.table(layer, name, dims.store.current_path(step), dims.read(step).schema)
            published.append((layer, name, False))
    for layer, name in FACT_TABLES:
        if name in built:
            names.table(layer, name, facts.path(name), getattr(w, name)().schema, partition_by=facts.PARTITION)
            published.append((layer, name, False))
    layer, name, step = SUMMARY
    if step in built:
        names.view(layer, name, SUMMARY_VIEW)
        published.append((layer, name, True))
    return spark.createDataFrame([(*p, spark.table(f"{p[0]}.{p[1]}").count()) for p in published],
                                 "layer string, table_name string, is_view boolean, row_count bigint")
