"""Results do not depend on the session time zone: every timestamp is zoneless."""

import pytest

from climatrail.plans import queries as q

NAMES = ["snapshot_devices", "daily_site_compliance_summary", "heartbeat_gaps", "late_arrival_report",
         "device_last_seen", "weekly_snapshot_devices"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_time_zone(spark, sf0001, name):
    base = sorted(map(tuple, getattr(q, name)(spark, sf0001).collect()), key=str)
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, getattr(q, name)(spark, sf0001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == other
