"""Rules files loaded one after another, and verdicts by the rules of their day.  All rows are made up."""

import datetime as dt
from decimal import Decimal

from climatrail.operators.compliance import history_compliance
from climatrail.plans.jobs import DimensionStore
from climatrail.plans.rule_files import load_rule_files
from climatrail.plans.warehouse import Warehouse
from climatrail.sources.schemas import RAW_SITES

HEADER = "id,site_ref,metric_type,min_allowed,max_allowed,criticality,description,created_at,updated_at\n"


def rule(i, metric, lo, hi, text, updated, site="SITE0001"):
    return f"{i},{site},{metric},{lo},{hi},HIGH,{text},2025-01-01 00:00:00,{updated} 00:00:00\n"


def test_rules_files_in_order(spark, tmp_path):
    files = [
        rule(1, "temperature_range", 10, 20, '"warm, ""dry""\nand still"', "2025-01-01")
        + rule(2, "humidity_floor", 30, "", "floor", "2025-01-01") + rule(3, "humidity_floor", 30, "", "no such site", "2025-01-01", "NOWHERE1"),
        # One misspelt metric refuses the whole file.
        rule(1, "temperature_range", 0, 50, "wide", "2025-02-01") + rule(4, "Humidity_floor", 30, "", "misspelt", "2025-02-01"),
        # Rule 1 changes, rule 2 is gone from the file, rule 5 is new.
        rule(1, "temperature_range", 12, 18, "narrow", "2025-03-01") + rule(5, "humidity_ceiling", "", 60, "ceiling", "2025-03-01"),
        # The bounds changed but the change time did not.
        rule(1, "temperature_range", 13, 18, "forgotten", "2025-03-01"),
    ]
    paths = []
    for k, text in enumerate(files):
        paths.append(str(tmp_path / f"{k}.csv"))
        (tmp_path / f"{k}.csv").write_text(HEADER + text)
    site = ("7", "SITE0001", "Hall", None, "2025-01-01 00:00:00", "2025-01-01 00:00:00")
    w = Warehouse(spark, "", tables={"raw_sites": spark.createDataFrame([site], RAW_SITES),
                                     "site_changes": spark.createDataFrame([], RAW_SITES)})
    dims = DimensionStore(spark, str(tmp_path / "dims"))
    day = lambda month: dt.datetime(2025, month, 1)
    expected = [
        (1, 7, Decimal(10), 'warm, "dry"\nand still', day(1), day(3), False),
        (1, 7, Decimal(12), "narrow", day(3), None, True),
        (2, 7, Decimal(30), "floor", day(1), None, True),
        (5, 7, None, "ceiling", day(3), None, True),
    ]
    columns = ["rule_id", "site_source_id", "min_allowed", "description", "valid_from_ts", "valid_to_ts", "is_current"]
    for given in (paths, paths, paths[1:2]):
        found = load_rule_files(w, dims, given).select(columns).orderBy("rule_id", "valid_from_ts")
        assert [tuple(r) for r in found.collect()] == expected


def test_verdicts_by_the_rules_of_the_day(spark):
    env = spark.createDataFrame(
        [("s", dt.date(2025, 1, d), 15.0, 25.0) for d in (1, 2, 3)] + [("old", dt.date(2025, 1, 3), 15.0, 25.0)],
        "site_sk string, event_day_sk date, min_temperature_celsius_on_site double, max_temperature_celsius_on_site double",
    ).selectExpr("*", *[f"CAST(0 AS double) AS {c}" for c in (
        "min_humidity_percentage_on_site", "max_humidity_percentage_on_site", "temperature_stability_on_site",
        "uptime_ratio_on_site", "data_validity_on_site")])
    sites = spark.createDataFrame([("s", 7, True), ("old", 7, False)], "site_sk string, site_source_id int, is_current boolean")
    # In force from the second day on; tightened during the second day, which counts from the third.
    first, change = dt.datetime(2025, 1, 2), dt.datetime(2025, 1, 2, 9)
    rules = spark.createDataFrame(
        [("a", 1, 7, "temperature_range", Decimal(10), Decimal(30), "LOW", first, change, False),
         ("b", 1, 7, "temperature_range", Decimal(10), Decimal(20), "LOW", change, None, True)],
        "rule_sk string, rule_id int, site_source_id int, metric_type string, min_allowed decimal(18,6), max_allowed decimal(18,6), "
        "criticality_level string, valid_from_ts timestamp_ntz, valid_to_ts timestamp_ntz, is_current boolean")
    found = history_compliance(env, sites, rules).select("rule_sk", "event_day_sk", "is_compliant", "is_compliant_now")
    assert sorted(map(tuple, found.collect())) == [
        ("a", dt.date(2025, 1, 2), True, False), ("b", dt.date(2025, 1, 3), False, False)]
