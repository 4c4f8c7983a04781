"""Capture histories of pages made up for the test."""

from climatrail.llm.warc import archive_captures


def test_captures_of_one_url_are_ordered_by_their_times(spark):
    url = "http://example.org/a"
    pages = spark.createDataFrame([
        (1, url, "new", "2024-03-31T01:30:00.5Z"), (2, url, "old", "2019-05-01T00:00:00Z"),
        (3, url, "new", "2024-03-31T01:30:00Z"), (4, url, "other", None),
    ], "page_id long, url string, html string, seen string").selectExpr("page_id", "url", "html", "CAST(seen AS timestamp) AS seen")
    found = [(r.page_id, r.captured_at, r.refers_to) for r in archive_captures(pages, captured_at="seen").collect()]
    assert found == [(2, "2019-05-01T00:00:00.000000Z", None), (3, "2024-03-31T01:30:00.000000Z", None),
                     (1, "2024-03-31T01:30:00.500000Z", 3), (4, "2025-01-01T00:00:00.000000Z", None)]
