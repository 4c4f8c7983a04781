"""Days without readings are normal: jobs return empty tables; one impossible reading spoils no other's score."""

import datetime as dt

from golden import golden_tables

from climatrail.operators.analytics import reading_anomaly_scores
from climatrail.plans import job_queries as jq
from climatrail.sources.schemas import HEARTBEAT_SOURCE, SENSOR_DATA_SOURCE
from climatrail.streaming import queries as sq


def test_jobs_without_readings(spark, tmp_path):
    tables = golden_tables(spark)
    tables["raw_sensor_data"] = tables["raw_sensor_data"].limit(0)
    tables["sensor_data_arrivals"] = spark.createDataFrame([], SENSOR_DATA_SOURCE)
    tables["heartbeat_arrivals"] = spark.createDataFrame([], HEARTBEAT_SOURCE)
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    assert jq.backfill_daily_facts(spark, str(tmp_path)).count() == 0
    assert sq.stream_site_compliance_refresh(spark, str(tmp_path)).count() == 0


def test_one_infinite_reading_flags_only_itself(spark):
    # Made-up readings of one hour on twenty days.
    rows = [("d", "s", dt.datetime(2025, 2, 1 + i, 8), dt.date(2025, 2, 1 + i), float("inf") if i == 3 else 20.0 + i % 2, 50.0)
            for i in range(20)]
    readings = spark.createDataFrame(rows, "device_sk string, site_sk string, event_ts timestamp_ntz, event_day date, "
                                           "temperature_celsius double, humidity_percentage double")
    flagged = reading_anomaly_scores(readings).where("is_anomaly").collect()
    assert [r.event_day.day for r in flagged] == [4]
