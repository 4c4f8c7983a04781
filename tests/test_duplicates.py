"""Copies of landed readings are counted in parts whose number follows the table's size."""

from climatrail.operators import analytics


def test_duplicates_are_counted_in_bounded_parts(spark, monkeypatch):
    # Made-up readings: 2000 different ones, one of them landed three times and one without values twice.
    monkeypatch.setattr(analytics, "DUPLICATE_ROWS_PER_TASK", 100, raising=False)
    ids = spark.range(2000).select("id").union(spark.sql("SELECT explode(array(7L, 7L, NULL, NULL))"))
    rows = ids.selectExpr("string(id) AS time", "'0A:00:00:00:00:0A' AS device_mac_addr", "string(id) AS temperature",
                          "'50' AS humidity", "'2025-02-01 00:00:00' AS reception_time")
    found = analytics.duplicate_readings(rows)
    assert {(r.time, r.copies) for r in found.collect()} == {("7", 3), (None, 2)}
    assert found.rdd.getNumPartitions() >= 20
