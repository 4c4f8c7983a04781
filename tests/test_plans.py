"""Plan shape of the fact queries: no pair explosions, no Python, pruned scans."""

import pytest

from climatrail.plans import queries as q
from climatrail.plans.warehouse import Warehouse

FACT_QUERIES = [
    "readings_at_event_time", "fct_daily_sensor_reading", "fct_daily_sensor_health",
    "daily_site_compliance_summary", "heartbeat_gaps", "device_reboots", "reading_anomaly_scores",
]
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", FACT_QUERIES)
def test_no_pairs_and_no_python(spark, sf0001, name):
    # The fact queries return stored tables, so their plans are those of the warehouse that computes them.
    made = getattr(Warehouse(spark, sf0001), name)() if name.startswith("fct_") else getattr(q, name)(spark, sf0001)
    text = plan_text(made)
    for op in FORBIDDEN:
        assert op not in text, op


def test_reading_scan_is_pruned_and_filtered(spark, sf0001):
    text = plan_text(Warehouse(spark, sf0001).fct_daily_sensor_reading())
    assert "ReadSchema: struct<time:string,device_mac_addr:string,temperature:string,humidity:string>" in text
    assert "reception_time" not in text.split("ReadSchema")[1].split("\n")[0]
    assert "IsNotNull(temperature)" in text
    assert "BroadcastHashJoin" in text


def test_fact_is_partially_aggregated(spark, sf0001):
    text = plan_text(Warehouse(spark, sf0001).fct_daily_sensor_reading())
    assert "partial_avg" in text or "partial_count" in text
