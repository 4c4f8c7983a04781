"""The published warehouse: every relation by its layer's name, equal to its query, stable over reruns."""

import pytest
from golden import golden_tables

from climatrail.plans import job_queries as jq
from climatrail.plans import publish
from climatrail.plans.warehouse import Warehouse
from climatrail.sources.schemas import RAW_DEVICE_HEARTBEATS, RAW_DEVICES, RAW_SITES
from climatrail.sources.tables import read_landed


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def landing(spark, tables, folder):
    """Write made-up landed tables where a load would have left them."""
    paths = {n: f"{folder}/{n}.parquet" for n in publish.RAW_TABLES}
    for name, path in paths.items():
        tables[name].write.parquet(path)
    return paths


def test_every_relation_equals_its_query(spark, sf0001):
    rows = {(r.layer, r.table_name): (r.is_view, r.row_count) for r in jq.publish_warehouse(spark, sf0001).collect()}
    w = Warehouse(spark, sf0001, tables={
        **{n: spark.read.parquet(f"{sf0001}/{n.replace('raw', 'clean')}.parquet") for n in publish.RAW_TABLES},
        "conformity_rules": spark.table("raw.conformity_rules"),
        "site_changes": spark.createDataFrame([], RAW_SITES), "device_changes": spark.createDataFrame([], RAW_DEVICES)})
    steps = [("staging", v, v) for v in publish.STAGING_VIEWS] + publish.DIMENSION_TABLES + [
        (layer, name, name) for layer, name in publish.FACT_TABLES] + [publish.SUMMARY]
    assert set(rows) == {(layer, name) for layer, name, _ in steps} and len(rows) == 19
    for layer, name, step in steps:
        want = getattr(w, step)
        want = want() if callable(want) else want
        have = spark.table(f"{layer}.{name}")
        is_view, n = rows[layer, name]
        assert is_view == (layer == "staging" or name.startswith("vw_")) and n == want.count(), name
        assert {f.name: f.dataType for f in have.schema} == {f.name: f.dataType for f in want.schema}, name
        if "avg_" not in " ".join(want.columns):
            assert same_rows(have.select(*want.columns), want), name


def test_staging_views_equal_staging_on_dirty_rows(spark, data_dir, tmp_path):
    folder = f"{data_dir}/odd"
    names = publish.LayerCatalog(spark, str(tmp_path))
    for t in (*publish.RAW_TABLES, "conformity_rules"):
        names.table("raw", t, f"{folder}/{t}.parquet", read_landed(spark, folder, t).schema)
    for view, statement in publish.STAGING_VIEWS.items():
        names.view("staging", view, statement)
        assert same_rows(spark.table(f"staging.{view}"), getattr(Warehouse(spark, folder), view)), view


@pytest.fixture
def golden(spark):
    return golden_tables(spark)


def test_rerun_adds_nothing_and_failed_checks_stop_relations(spark, golden, tmp_path):
    root = str(tmp_path / "warehouse")
    landed = landing(spark, golden, tmp_path / "first")
    first = publish.publish_warehouse(spark, landed, golden["conformity_rules"], root)
    again = publish.publish_warehouse(spark, landed, golden["conformity_rules"], root)
    assert first.count() == 19 and same_rows(first, again)
    # A made-up heartbeat with a signal outside -120..0 stops the health fact only.
    golden["raw_device_heartbeats"] = spark.createDataFrame(
        [("2024-01-10 08:00:00", "0A:00:00:00:00:0A", "7", "1000", "60", "900", "True", "2024-01-10 08:00:01")],
        RAW_DEVICE_HEARTBEATS)
    before = spark.table("marts.fct_daily_sensor_health").count()
    after = publish.publish_warehouse(spark, landing(spark, golden, tmp_path / "second"), golden["conformity_rules"], root)
    assert {r.table_name for r in first.exceptAll(after).collect()} == {"stg_device_heartbeats", "fct_daily_sensor_health"}
    assert spark.table("marts.fct_daily_sensor_health").count() == before
