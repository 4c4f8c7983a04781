"""Readers for landed tables and operational sources, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climatrail.sources.schemas import ALL_SCHEMAS, CONFORMITY_RULES


def read_landed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Columns are matched by name; a column missing from the files reads as
    NULL rather than shifting the others.
    """
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_rules_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load a threshold-rules CSV with its nine declared types.

    FAILFAST makes a malformed value an error instead of a NULL.  Quoted text
    may hold commas, quotes and line breaks.
    """
    return (
        spark.read.schema(CONFORMITY_RULES)
        .option("header", True)
        .option("mode", "FAILFAST")
        .option("escape", '"')
        .option("multiLine", True)
        .option("timestampNTZFormat", "yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]")
        .csv(path)
    )


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read every column of an operational table over JDBC.

    With a numeric ``partition_column`` the scan is split into
    ``num_partitions`` parallel range queries; filters applied afterwards
    (such as the arrival mark) are pushed into the remote query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    reader = reader.option("preferTimestampNTZ", "true")
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
