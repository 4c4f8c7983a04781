"""Histories, dimensions and facts as stored tables, and values worked out by hand."""

import datetime as dt

import pytest
from golden import golden_tables
from pyspark.sql import functions as F

from climatrail.operators import analytics, facts
from climatrail.plans import jobs, queries
from climatrail.plans.warehouse import Warehouse


@pytest.mark.parametrize("name", [
    "snapshot_sites", "snapshot_devices", "snapshot_rules", "dim_sites", "dim_devices", "dim_conformity_rules",
    "fct_daily_sensor_reading", "fct_daily_sensor_health", "fct_daily_site_compliance"])
def test_query_returns_its_stored_table(spark, sf0001, name):
    df = getattr(queries, name)(spark, sf0001)
    files = df.inputFiles()
    assert files and all(f"/{name}/version=" in f for f in files)
    assert all("event_day_sk=" in f for f in files) == name.startswith("fct_")


def test_rules_without_a_change_time_stay_in_force(spark):
    tables = golden_tables(spark)
    rules = tables["conformity_rules"]
    tables["conformity_rules"] = rules.withColumn("updated_at", F.when(F.col("id") != 3, F.col("updated_at")))
    w = Warehouse(spark, "unused", tables=tables)
    assert w.dim_conformity_rules.where("rule_id = 3 AND is_current AND valid_from_ts IS NULL").count() == 1
    # Site 1 has readings on one day and six rules.
    assert [r.total_metrics_evaluated for r in w.daily_site_compliance_summary().collect()] == [6]


def test_later_rules_file_closes_a_version(spark, tmp_path):
    tables = golden_tables(spark)
    dims = jobs.DimensionStore(spark, str(tmp_path / "dims"))

    def stored(rules):
        w = Warehouse(spark, "unused", tables=tables | {"conformity_rules": rules})
        dims.write("snapshot_rules", dims.history("snapshot_rules", w.snapshot_rules, "rule_id").checkpoint())
        return {(r.rule_id, r.valid_from_ts, r.valid_to_ts) for r in dims.read("snapshot_rules").collect()}

    first = tables["conformity_rules"].where("id < 3").withColumn("updated_at", F.when(F.col("id") == 1, F.col("updated_at")))
    start, later = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    assert stored(first) == {(1, start, None), (2, None, None)}
    assert stored(first) == {(1, start, None), (2, None, None)}
    assert stored(first.withColumn("updated_at", F.lit(later))) == {
        (1, start, later), (1, later, None), (2, None, later), (2, later, None)}


@pytest.mark.parametrize("values,mean", [
    ([0.1, 0.2, 0.3], 0.2), ([20.0, float("inf")], float("inf")), ([1e19, 1.0], 5e18), ([1e300, -1e300, 3.0], 1.0),
    ([1e15, 1e15], 1e15), ([None, 4.0], 4.0), ([None], None)])
def test_site_means_hold_any_value(spark, values, mean):
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(3)
    assert df.agg(facts.exact_mean("v").alias("m")).first().m == mean


def test_equal_readings_are_no_anomaly(spark):
    at = dt.datetime(2025, 2, 1, 8)
    rows = [("d", "s", at, at.date(), 0.1, 50.0)] * 3
    df = spark.createDataFrame(rows, "device_sk string, site_sk string, event_ts timestamp_ntz, event_day date, "
                                     "temperature_celsius double, humidity_percentage double")
    assert {(r.anomaly_score, r.is_anomaly) for r in analytics.reading_anomaly_scores(df).collect()} == {(0.0, False)}
