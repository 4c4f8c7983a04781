"""Approximate aggregates against exact values and their error bounds."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from climatrail.plans import queries as q
from climatrail.plans.warehouse import Warehouse


@pytest.fixture(scope="module")
def wh(spark, sf001):
    return Warehouse(spark, sf001)


def rank_ok(values, quantile, got):
    """Some 1-based rank of ``got`` in the sorted group is within 0.01 n + 1 of q n."""
    vs = sorted(values)
    n = len(vs)
    ranks = [i + 1 for i, v in enumerate(vs) if v == got]
    return any(abs(r - quantile * n) <= 0.01 * n + 1 for r in ranks)


def test_distinct_devices_within_error(spark, sf001, wh):
    est = {(r.site_source_id, r.event_day): r.approx_devices
           for r in q.approx_distinct_devices_per_site_day(spark, sf001).collect()}
    exact = {
        (r.site_source_id, r.event_day): r.n
        for r in wh.readings_with_ids().groupBy("site_source_id", "event_day")
        .agg(F.countDistinct("device_mac_addr").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= max(1, 0.05 * n)


def test_temperature_quantiles_rank_condition(spark, sf001, wh):
    groups = defaultdict(list)
    for r in wh.readings_at_event_time().where(~F.isnan("temperature_celsius")).collect():
        groups[(r.site_sk, r.event_day)].append(r.temperature_celsius)
    out = q.approx_daily_temperature_quantiles(spark, sf001).collect()
    assert {(r.site_sk, r.event_day) for r in out} == set(groups)
    for r in out:
        vals = groups[(r.site_sk, r.event_day)]
        assert r.readings == len(vals)
        for quantile, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert rank_ok(vals, quantile, got)


def test_late_arrival_quantiles_rank_condition(spark, sf001, wh):
    groups = defaultdict(list)
    for r in wh.stg_sensor_data.where("reception_ts is not null").collect():
        groups[r.event_ts.date()].append((r.reception_ts - r.event_ts).total_seconds())
    out = q.approx_late_arrival_quantiles(spark, sf001).collect()
    assert {r.event_day for r in out} == set(groups)
    for r in out:
        vals = groups[r.event_day]
        assert r.readings == len(vals)
        for quantile, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert rank_ok(vals, quantile, got)


def test_top_talkers_bounds(spark, sf001, wh):
    counts = {r.device_mac_addr: r.n for r in wh.stg_sensor_data.groupBy("device_mac_addr")
              .agg(F.count(F.lit(1)).alias("n")).collect()}
    total = sum(counts.values())
    k = 20
    out = q.approx_top_talker_devices(spark, sf001, k).collect()
    assert len(out) == min(k, len(counts))
    ck = sorted(counts.values(), reverse=True)[k - 1]
    got = {r.device_mac_addr: r.approx_readings for r in out}
    for mac, n in counts.items():
        if n >= ck + 0.002 * total:
            assert mac in got
        if n < ck - 0.002 * total:
            assert mac not in got
    for mac, est in got.items():
        assert abs(est - counts[mac]) <= 0.001 * total
