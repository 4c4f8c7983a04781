"""Golden case and edge cases of the daily facts, site environment and verdicts.

Every site, device, reading and rule here is made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from climatrail.functions.arith import round_half_up_hundredths
from climatrail.operators import compliance, facts
from climatrail.plans.warehouse import Warehouse
from golden import A, golden_tables

@pytest.fixture(scope="module")
def golden(spark):
    return Warehouse(spark, "unused", tables=golden_tables(spark))


def test_readings_split_at_move(golden):
    rows = golden.fct_daily_sensor_reading().collect()
    assert len(rows) == 3
    by = {(r.total_readings, r.min_temperature_celsius) for r in rows}
    assert by == {(2, 18.0), (2, 20.0), (1, 30.0)}


def test_site_environment(golden):
    site1 = golden.dim_sites.where("site_source_id = 1").first().site_sk
    env = golden.int_daily_site_env().where(F.col("site_sk") == site1).first()
    assert env.min_temperature_celsius_on_site == 19.0
    assert env.max_temperature_celsius_on_site == 21.5
    assert env.min_humidity_percentage_on_site == 50.0
    assert env.max_humidity_percentage_on_site == 60.0
    assert env.temperature_stability_on_site == 2.5
    assert env.total_readings_on_site == 4
    assert env.uptime_ratio_on_site == 4 / 1440
    assert env.data_validity_on_site == 0.0


def test_verdicts(golden):
    got = {r.metric_type: r.is_compliant for r in golden.fct_daily_site_compliance().collect()}
    assert got == {
        "temperature_range": True, "humidity_ceiling": True, "humidity_floor": True,
        "temperature_stability": True, "uptime_ratio": False, "data_validity": False,
    }


def test_summary_and_monthly(golden):
    s = golden.daily_site_compliance_summary().collect()
    assert len(s) == 1
    assert s[0].compliance_rate == Decimal("0.67")
    assert s[0].nb_critical_violations == 1
    assert s[0].total_metrics_evaluated == 6
    m = golden.monthly_compliance_report(2024).collect()
    assert [(r.site_name, r.avg_compliance_pct, r.total_critical_violations) for r in m] == [
        ("Main Office", Decimal("67.00"), 1)
    ]


def test_coverage_is_integer_and_uncapped(spark):
    rows = []
    for dev, n in [("d14", 14), ("d15", 15), ("d1439", 1439), ("d1440", 1440), ("d2880", 2880)]:
        rows += [(dev, "s", dt.date(2024, 1, 1), -50, None, None, None, i % 2 == 0) for i in range(n)]
    beats = spark.createDataFrame(
        rows, "device_sk string, site_sk string, event_day date, rssi_dbm int, free_heap_bytes int, "
              "min_heap_bytes int, uptime_secs int, ntp_sync boolean")
    got = {r.device_sk: r.heartbeat_coverage_percentage for r in facts.daily_sensor_health(beats).collect()}
    assert got == {"d14": 0, "d15": 1, "d1439": 99, "d1440": 100, "d2880": 200}


def _device_day(spark, rows):
    return spark.createDataFrame(
        rows, "device_sk string, site_sk string, event_day_sk date, min_temperature_celsius double, "
              "max_temperature_celsius double, min_humidity_percentage double, "
              "max_humidity_percentage double, total_readings bigint")


def test_uptime_and_validity_edges(spark):
    d = dt.date(2024, 1, 1)
    rows = [
        ("a", "half", d, 20.0, 21.0, 40.0, 50.0, 720), ("b", "half", d, 20.0, 21.0, 40.0, 50.0, 720),
        ("a", "full", d, 20.0, 21.0, 40.0, 50.0, 1440), ("b", "full", d, 20.0, 21.0, 40.0, 50.0, 1440),
        ("a", "n49", d, 20.0, 21.0, 40.0, 50.0, 49), ("a", "n50", d, 20.0, 21.0, 40.0, 50.0, 50),
        ("a", "t5", d, 5.0, 21.0, 40.0, 50.0, 60), ("a", "h10", d, 20.0, 21.0, 10.0, 50.0, 60),
    ]
    env = {r.site_sk: r for r in facts.daily_site_env(_device_day(spark, rows)).collect()}
    assert env["half"].uptime_ratio_on_site == 1.0
    assert env["full"].uptime_ratio_on_site == 1.0
    assert env["n49"].data_validity_on_site == 0.0
    assert env["n50"].data_validity_on_site == 1.0
    assert env["t5"].data_validity_on_site == 0.0
    assert env["h10"].data_validity_on_site == 0.0


def test_nan_makes_max_and_average_nan(spark):
    rows = [("a", "s", dt.date(2024, 1, 1), 20.0, 40.0), ("a", "s", dt.date(2024, 1, 1), float("nan"), 41.0)]
    r = spark.createDataFrame(
        rows, "device_sk string, site_sk string, event_day date, temperature_celsius double, "
              "humidity_percentage double")
    out = facts.daily_sensor_reading(r).first()
    assert out.min_temperature_celsius == 20.0
    assert out.max_temperature_celsius != out.max_temperature_celsius
    assert out.avg_temperature_celsius != out.avg_temperature_celsius


def test_verdict_nulls_and_unknown_types(spark):
    env = spark.createDataFrame(
        [(10.0, 20.0, 40.0, 50.0, 2.0, 0.5, 1.0)],
        "min_temperature_celsius_on_site double, max_temperature_celsius_on_site double, "
        "min_humidity_percentage_on_site double, max_humidity_percentage_on_site double, "
        "temperature_stability_on_site double, uptime_ratio_on_site double, data_validity_on_site double")
    cases = [
        ("temperature_range", None, 30, False),       # a NULL needed bound fails
        ("temperature_range", 10, 20, True),          # bounds are inclusive
        ("humidity_floor", 40, None, True),
        ("Humidity_Floor", 40, None, None),           # case counts: unknown type
        ("temperature-range", 0, 100, None),
        ("uptime_ratio", 0.5, None, True),
        ("data_validity", 1, None, True),
    ]
    for metric, lo, hi, want in cases:
        got = env.select(
            compliance.verdict(F.lit(metric), F.lit(lo).cast("decimal(18,6)"), F.lit(hi).cast("decimal(18,6)"))
            .alias("v")).first().v
        assert got is want, (metric, lo, hi, got)


def test_rate_rounding_half_up(spark):
    df = spark.createDataFrame([(1, 8), (23, 40), (2, 3), (0, 5), (5, 5), (1, 6)], "p long, n long")
    got = [r.h for r in df.select(round_half_up_hundredths(F.col("p"), F.col("n")).alias("h")).collect()]
    assert got == [13, 58, 67, 0, 100, 17]


def test_unknown_metric_lowers_rate_without_violation(spark):
    detail = spark.createDataFrame(
        [("s", dt.date(2024, 1, 1), True, "LOW"), ("s", dt.date(2024, 1, 1), None, "HIGH"),
         ("s", dt.date(2024, 1, 1), False, "high")],
        "site_sk string, event_day_sk date, is_compliant boolean, criticality_level string")
    r = compliance.daily_summary(detail).first()
    assert r.compliance_rate == Decimal("0.33")
    assert r.nb_critical_violations == 0
    assert r.total_metrics_evaluated == 3


def test_outage_days_on_made_up_span(spark):
    from climatrail.operators.analytics import site_outage_days

    tables = golden_tables(spark)
    extra = spark.createDataFrame(
        [("2024-01-12 08:00:00", A, "19", "45", "2024-01-12 08:00:05")], tables["raw_sensor_data"].schema)
    tables["raw_sensor_data"] = tables["raw_sensor_data"].unionByName(extra)
    w = Warehouse(spark, "unused", tables=tables)
    got = {(r.site_source_id, r.event_day): r.devices_placed
           for r in site_outage_days(w.readings_with_ids(), w.dim_devices).collect()}
    # Site 1 keeps device A (B left on the 10th); site 2 has B from noon on the 10th.
    assert got == {(1, dt.date(2024, 1, 11)): 1, (2, dt.date(2024, 1, 11)): 1, (2, dt.date(2024, 1, 12)): 1}


def test_site_environment_does_not_depend_on_partitioning(spark, sf001):
    fct = Warehouse(spark, sf001).fct_daily_sensor_reading().checkpoint()

    def env(n):
        rows = facts.daily_site_env(fct.repartition(n)).collect()
        return {(r.site_sk, r.event_day_sk): tuple("NaN" if v != v else v for v in r[2:]) for r in rows}

    first = env(3)
    assert all(env(n) == first for n in (5, 11))
