"""Streams take all arrivals that wait for them at once, however many files they came in."""

import pytest
from golden import A, golden_tables

from climatrail.streaming import queries as sq

# Made-up arrivals of one device, a file each.
READINGS = ("timestamp_ntz'2024-01-11 08:00:00' + make_dt_interval(0, int(id)) AS time", f"'{A}' AS device_mac_addr",
            "20.0D + id AS temperature", "50.0D AS humidity",
            "timestamp_ntz'2024-01-11 12:00:00' AS reception_time")
HEARTBEATS = (*READINGS[:2], "-60 AS rssi", "1000 AS free_heap", "60 AS uptime", "900 AS min_heap", "true AS ntp_sync",
              READINGS[-1])


@pytest.mark.parametrize(("query", "rows"), [
    ("stream_site_compliance_refresh", 2),
    ("stream_daily_refresh_health", 1),
    ("stream_daily_refresh_readings", 4),
    ("stream_device_last_seen", 3),
    ("stream_append_heartbeats", 3),
])
def test_waiting_files_make_one_batch(spark, tmp_path, monkeypatch, query, rows):
    for name, df in golden_tables(spark).items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    arrivals = spark.range(0, 3, 1, 3)
    arrivals.selectExpr(*READINGS).write.parquet(f"{tmp_path}/sensor_data_arrivals.parquet")
    arrivals.selectExpr(*HEARTBEATS).write.parquet(f"{tmp_path}/heartbeat_arrivals.parquet")
    monkeypatch.setattr(sq, "work_dir", lambda spark, purpose: f"{tmp_path}/{purpose}")
    assert getattr(sq, query)(spark, str(tmp_path)).count() == rows
    checkpoints = [p for p in (tmp_path / "stream").glob("ckpt*") if p.is_dir()]
    assert checkpoints
    assert all([f.name for f in (p / "commits").glob("[0-9]*")] == ["0"] for p in checkpoints)
