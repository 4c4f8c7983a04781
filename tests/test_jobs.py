"""Jobs and streams: backfill, incremental refresh, dimension reruns, stream restarts."""

import pyarrow.parquet as pq
import pytest

from climatrail.plans import job_queries as jq
from climatrail.plans import jobs
from climatrail.plans.raw_layer import RawLayer
from climatrail.plans.warehouse import Warehouse
from climatrail.sources.schemas import SENSOR_DATA_SOURCE
from climatrail.streaming.landing import arrivals_stream, land_stream, run_to_end


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_equals_full_build(spark, sf0001):
    full = Warehouse(spark, sf0001).fct_daily_sensor_reading()
    assert same_rows(jq.backfill_daily_facts(spark, sf0001), full)


def test_backfill_resumes_without_double_counting(spark, sf0001, tmp_path):
    w = Warehouse(spark, sf0001)
    out = jobs.FactStore(spark, str(tmp_path / "facts"))
    first = jobs.backfill_daily_reading(w, out, str(tmp_path / "stage"))
    again = jobs.backfill_daily_reading(w, out, str(tmp_path / "stage"))
    assert same_rows(first, again)
    assert same_rows(again, w.fct_daily_sensor_reading())


def test_incremental_refresh_equals_rebuild(spark, sf0001):
    refreshed = jq.incremental_fact_refresh(spark, sf0001)
    raw = RawLayer(spark, spark.sparkContext.getCheckpointDir() + "/check-incremental")
    raw.adopt(sf0001, ["raw_sensor_data"])
    from climatrail.sources.tables import read_landed

    raw.append_events("raw_sensor_data", read_landed(spark, sf0001, "sensor_data_arrivals"))
    rebuilt = Warehouse(spark, sf0001, tables={"raw_sensor_data": raw.table("raw_sensor_data")})
    assert same_rows(refreshed, rebuilt.fct_daily_sensor_reading())


def test_dimension_rerun_adds_no_versions(spark, sf0001, tmp_path):
    w = Warehouse(spark, sf0001)
    dims = jobs.DimensionStore(spark, str(tmp_path / "dims"))
    jobs.build_dimensions(w, dims)
    before = dims.read("snapshot_sites").count()
    jobs.build_dimensions(Warehouse(spark, sf0001), dims)
    assert dims.read("snapshot_sites").count() == before
    assert same_rows(dims.read("snapshot_sites"), w.snapshot_sites)


@pytest.fixture(scope="module")
def split_arrivals(sf0001, tmp_path_factory):
    """The arrivals file cut into three files, to feed a stream in pieces."""
    table = pq.read_table(f"{sf0001}/sensor_data_arrivals.parquet")
    folder = tmp_path_factory.mktemp("arrivals")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    for i in range(3):
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), folder / f"part-{i}.parquet")
    return folder


def test_second_stream_lands_its_rows(spark, tmp_path):
    # Made-up readings: two streams with checkpoints of their own, the second one started twice.
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.bootstrap()
    for i, minute in enumerate((1, 2, 2)):
        src = str(tmp_path / f"src-{minute}")
        spark.sql(f"""SELECT timestamp_ntz'2025-02-01 00:0{minute}:00' AS time, '0A:00:00:00:00:0A' AS device_mac_addr,
                      20.0D AS temperature, 50.0D AS humidity, timestamp_ntz'2025-02-01 00:0{minute}:05' AS reception_time
                      """).write.mode("ignore").parquet(src)
        stream = arrivals_stream(spark, src, SENSOR_DATA_SOURCE)
        run_to_end(land_stream(raw, "raw_sensor_data", stream, str(tmp_path / f"ckpt-{minute}")))
        assert raw.table("raw_sensor_data").count() == min(i + 1, 2)


def test_refresh_completes_a_load_whose_refresh_was_stopped(spark, sf0001, tmp_path):
    from climatrail.sources.tables import read_landed

    arrivals = read_landed(spark, sf0001, "sensor_data_arrivals")
    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.adopt(sf0001, ["raw_sensor_data"], by_day=True)
    w = Warehouse(spark, sf0001, tables={"raw_sensor_data": raw.table("raw_sensor_data")})
    out = jobs.FactStore(spark, str(tmp_path / "facts"))
    jobs.refresh_landed_readings(w, raw, out, arrivals.limit(0))
    # Landed, then stopped: the next run finds nothing new to land.
    assert raw.append_events("raw_sensor_data", arrivals)[0] > 0
    jobs.refresh_landed_readings(w, raw, out, arrivals)
    rebuilt = Warehouse(spark, sf0001, tables={"raw_sensor_data": raw.table("raw_sensor_data")}).fct_daily_sensor_reading()
    assert same_rows(out.read("fct_daily_sensor_reading", rebuilt), rebuilt)


def test_loads_write_only_new_rows(spark, sf0001, tmp_path):
    from climatrail.sources.tables import read_landed

    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.adopt(sf0001, ["raw_sensor_data"])
    landed = read_landed(spark, sf0001, "raw_sensor_data").count()
    assert raw.table("raw_sensor_data").count() == landed
    rows, load_id = raw.append_events("raw_sensor_data", read_landed(spark, sf0001, "sensor_data_arrivals"))
    written = spark.read.parquet(*map(str, (tmp_path / "raw" / "raw_sensor_data").glob("load=*"))).count()
    assert written == rows < landed and raw.loads("raw_sensor_data") == [load_id]
    assert raw.table("raw_sensor_data").count() == landed + rows


def test_rebuild_drops_days_without_rows_and_writes_few_files(spark, tmp_path):
    out = jobs.FactStore(spark, str(tmp_path / "facts"))
    days = spark.range(0, 4000, 1, 64).selectExpr("id", "date_add(date'2025-02-01', int(id % 4)) AS event_day_sk")
    out.rebuild("fact", days)
    files = list((tmp_path / "facts" / "fact").rglob("*.parquet"))
    assert len(files) <= 8
    stored = out.rebuild("fact", days.where("event_day_sk > date'2025-02-02'"))
    assert stored.count() == 2000 and stored.select("event_day_sk").distinct().count() == 2


def test_stream_restart_and_replay_equal_batch(spark, sf0001, split_arrivals, tmp_path):
    import shutil

    raw = RawLayer(spark, str(tmp_path / "raw"))
    raw.adopt(sf0001, ["raw_sensor_data"])
    src = tmp_path / "src"
    src.mkdir()
    ckpt = str(tmp_path / "ckpt")
    shutil.copy(split_arrivals / "part-0.parquet", src / "part-0.parquet")
    stream = arrivals_stream(spark, str(src), SENSOR_DATA_SOURCE, files_per_batch=1)
    run_to_end(land_stream(raw, "raw_sensor_data", stream, ckpt))
    # Restart after more files arrived; then force a replay of the last batch.
    for i in (1, 2):
        shutil.copy(split_arrivals / f"part-{i}.parquet", src / f"part-{i}.parquet")
    run_to_end(land_stream(raw, "raw_sensor_data", arrivals_stream(spark, str(src), SENSOR_DATA_SOURCE, 1), ckpt))
    commit_dir = tmp_path / "ckpt" / "commits"
    last = max(int(p.name) for p in commit_dir.iterdir() if p.name.isdigit())
    for name in (str(last), f".{last}.crc"):
        if (commit_dir / name).exists():
            (commit_dir / name).unlink()
    run_to_end(land_stream(raw, "raw_sensor_data", arrivals_stream(spark, str(src), SENSOR_DATA_SOURCE, 1), ckpt))
    assert same_rows(raw.table("raw_sensor_data"), jq.ingest_append_readings(spark, sf0001))


def test_streaming_facts_equal_batch(spark, sf0001):
    from climatrail.streaming import queries as sq

    assert same_rows(sq.stream_daily_refresh_readings(spark, sf0001), jq.incremental_fact_refresh(spark, sf0001))
    assert same_rows(sq.stream_append_heartbeats(spark, sf0001), jq.ingest_append_heartbeats(spark, sf0001))


def test_stream_last_seen_equals_batch_over_landed(spark, sf0001):
    from climatrail.operators.analytics import device_last_seen
    from climatrail.operators.staging import stg_device_heartbeats, stg_sensor_data
    from climatrail.streaming import queries as sq

    streamed = sq.stream_device_last_seen(spark, sf0001)
    readings = jq.ingest_append_readings(spark, sf0001)
    beats = jq.ingest_append_heartbeats(spark, sf0001)
    batch = device_last_seen(stg_sensor_data(readings), stg_device_heartbeats(beats))
    assert same_rows(streamed, batch)


def test_jobs_build_every_step_on_clean_tables(spark, tmp_path):
    from golden import golden_tables

    w = Warehouse(spark, "unused", tables=golden_tables(spark))
    dims = jobs.DimensionStore(spark, str(tmp_path / "dims"))
    dim_status = {r.table_name: (r.built, r.failed_checks) for r in jobs.build_dimensions(w, dims).collect()}
    assert all(v == (True, 0) for v in dim_status.values()), dim_status
    out = jobs.FactStore(spark, str(tmp_path / "facts"))
    fact_status = {r.step_name: (r.built, r.failed_checks) for r in jobs.build_daily_facts(w, dims, out).collect()}
    assert all(v == (True, 0) for v in fact_status.values()), fact_status
    assert same_rows(out.read("fct_daily_sensor_reading", w.fct_daily_sensor_reading()), w.fct_daily_sensor_reading())
    assert same_rows(out.read("fct_daily_site_compliance", w.fct_daily_site_compliance()),
                     w.fct_daily_site_compliance())
    assert same_rows(spark.table("daily_site_compliance_summary"), w.daily_site_compliance_summary())


def test_facts_job_stops_branch_after_failed_check(spark, tmp_path):
    from golden import golden_tables

    from climatrail.sources.schemas import RAW_DEVICE_HEARTBEATS

    tables = golden_tables(spark)
    # A made-up heartbeat with a signal outside -120..0 fails the staged heartbeat checks.
    tables["raw_device_heartbeats"] = spark.createDataFrame(
        [("2024-01-10 08:00:00", "0A:00:00:00:00:0A", "7", "1000", "60", "900", "True", "2024-01-10 08:00:01")],
        RAW_DEVICE_HEARTBEATS)
    w = Warehouse(spark, "unused", tables=tables)
    dims = jobs.DimensionStore(spark, str(tmp_path / "dims"))
    jobs.build_dimensions(w, dims)
    status = {r.step_name: (r.built, r.failed_checks) for r in
              jobs.build_daily_facts(w, dims, jobs.FactStore(spark, str(tmp_path / "facts"))).collect()}
    assert status["stg_device_heartbeats"] == (False, 1)
    assert status["fct_daily_sensor_health"] == (False, None)
    assert status["daily_site_compliance_summary"] == (True, 0)


def test_streaming_compliance_equals_batch_over_final_raw(spark, sf0001):
    from climatrail.streaming import queries as sq

    streamed = sq.stream_site_compliance_refresh(spark, sf0001)
    final_raw = jq.ingest_append_readings(spark, sf0001)
    batch = Warehouse(spark, sf0001, tables={"raw_sensor_data": final_raw}).daily_site_compliance_summary()
    assert same_rows(streamed, batch)


def test_streaming_health_equals_batch_over_final_raw(spark, sf0001):
    from climatrail.streaming import queries as sq

    streamed = sq.stream_daily_refresh_health(spark, sf0001)
    final_raw = jq.ingest_append_heartbeats(spark, sf0001)
    batch = Warehouse(spark, sf0001, tables={"raw_device_heartbeats": final_raw}).fct_daily_sensor_health()
    assert same_rows(streamed, batch.select(*streamed.columns))


def test_end_to_end_refresh_equals_each_job_run_alone(spark, sf0001):
    rows = {(r.job, r.item): r.ok for r in jq.daily_end_to_end_refresh(spark, sf0001).collect()}
    ingest = {("ingest", r.table_name): r.rows_loaded is not None
              for r in jq.ingest_raw_daily(spark, sf0001).collect()}
    dims = {("dimensions", r.table_name): r.built for r in jq.build_dimensions(spark, sf0001).collect()}
    assert {k: v for k, v in rows.items() if k[0] == "ingest"} == ingest
    assert {k: v for k, v in rows.items() if k[0] == "dimensions"} == dims
    facts = {k: v for k, v in rows.items() if k[0] == "facts"}
    assert len(facts) == 10 and ("facts", "check_raw_sources") in facts


def test_facts_build_without_a_finished_dimension_job(spark, tmp_path):
    from golden import golden_tables

    from climatrail.sources.schemas import RAW_DEVICES

    tables = golden_tables(spark)
    # A made-up device with dashes in its address stops the dimension job before its device dimension.
    tables["raw_devices"] = tables["raw_devices"].unionByName(spark.createDataFrame(
        [("12", "0A-00-00-00-00-0D", "SITE0001", "2024-01-01 00:00:00", "2024-01-01 00:00:00")], RAW_DEVICES))
    w = Warehouse(spark, "unused", tables=tables)
    dims = jobs.DimensionStore(spark, str(tmp_path / "dims"))
    jobs.build_dimensions(w, dims)
    assert not dims.exists("dim_devices")
    out = jobs.FactStore(spark, str(tmp_path / "facts"))
    status = {r.step_name: r.built for r in jobs.build_daily_facts(w, dims, out).collect()}
    assert status["check_raw_sources"] == status["daily_site_compliance_summary"], status
    if status["check_raw_sources"]:
        assert same_rows(out.read("fct_daily_sensor_reading", w.fct_daily_sensor_reading()), w.fct_daily_sensor_reading())


def test_facts_gate_counts_the_raw_source_failures(spark, sf0001):
    from climatrail.plans import queries as q

    failing = q.dq_raw_sources(spark, sf0001).where("not passed").count()
    status = {r.step_name: (r.built, r.failed_checks) for r in jq.build_daily_facts(spark, sf0001).collect()}
    assert status["check_raw_sources"] == (not failing, failing)
    if failing:
        assert all(v == (False, None) for k, v in status.items() if k != "check_raw_sources")
