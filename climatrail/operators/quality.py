"""Declared data-quality checks, evaluated as aggregates.

A check reports its number of failures; zero means it passed.  Row-level
checks of one table (not NULL, range, MAC format) are evaluated together in
a single aggregate pass; uniqueness and accepted values each need one
grouped aggregate of their column(s).  The result is one row per check:
``table_name, column_name, check_name, failures, passed``.

Failure counts follow the usual conventions: NULL passes every check
except ``not_null``; ``unique`` counts distinct non-NULL values occurring
more than once; ``accepted_values`` counts distinct non-NULL values
outside the list; ``range`` counts non-NULL rows outside inclusive bounds
(NaN is outside); ``mac_format`` counts rows whose non-NULL value is not a
well-formed MAC address; ``unique_combination`` counts repeated
combinations.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatrail.functions.mac import is_mac_violation

RESULT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    column: str
    kind: str                       # not_null | unique | accepted_values | range | mac_format | unique_combination
    values: tuple = ()              # accepted values
    lo: float | None = None         # inclusive range bounds (either optional)
    hi: float | None = None
    columns: tuple[str, ...] = field(default=())   # for unique_combination


def not_null(c: str) -> Check:
    return Check(c, "not_null")


def unique(c: str) -> Check:
    return Check(c, "unique")


def accepted_values(c: str, values: Iterable) -> Check:
    return Check(c, "accepted_values", values=tuple(values))


def accepted_range(c: str, lo: float | None = None, hi: float | None = None) -> Check:
    return Check(c, "range", lo=lo, hi=hi)


def mac_format(c: str) -> Check:
    return Check(c, "mac_format")


def unique_combination(*cols: str) -> Check:
    return Check(",".join(cols), "unique_combination", columns=tuple(cols))


def _row_violation(check: Check) -> Column:
    c = F.col(check.column)
    if check.kind == "not_null":
        return c.isNull()
    if check.kind == "mac_format":
        return is_mac_violation(c)
    if check.kind == "range":
        inside = F.lit(True)
        if check.lo is not None:
            inside = inside & (c >= F.lit(check.lo))
        if check.hi is not None:
            inside = inside & (c <= F.lit(check.hi))
        return c.isNotNull() & ~inside
    raise ValueError(check.kind)


ROW_LEVEL = {"not_null", "mac_format", "range"}


def violations(df: DataFrame, check: Check) -> DataFrame:
    """The offending rows (row-level checks) or offending values with counts."""
    if check.kind in ROW_LEVEL:
        return df.where(_row_violation(check))
    if check.kind == "unique":
        return (
            df.where(F.col(check.column).isNotNull())
            .groupBy(check.column).count().where("count > 1")
        )
    if check.kind == "accepted_values":
        c = F.col(check.column)
        return df.where(c.isNotNull() & ~c.isin(list(check.values))).groupBy(check.column).count()
    if check.kind == "unique_combination":
        return df.groupBy(*check.columns).count().where("count > 1")
    raise ValueError(check.kind)


def run_checks(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Evaluate ``checks`` on ``df``; one result row per check, in declaration order."""
    spark = df.sparkSession
    parts: list[DataFrame] = []
    row_checks = [(i, c) for i, c in enumerate(checks) if c.kind in ROW_LEVEL]
    if row_checks:
        agg = df.agg(
            *[F.count_if(_row_violation(c)).alias(f"_c{i}") for i, c in row_checks]
        )
        stacked = agg.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(i).alias("_ord"),
                            F.lit(c.column).alias("column_name"),
                            F.lit(c.kind).alias("check_name"),
                            F.col(f"_c{i}").cast("long").alias("failures"),
                        )
                        for i, c in row_checks
                    ]
                )
            ).alias("r")
        ).select("r.*")
        parts.append(stacked)
    for i, c in enumerate(checks):
        if c.kind in ROW_LEVEL:
            continue
        n = violations(df, c).agg(F.count(F.lit(1)).cast("long").alias("failures"))
        parts.append(
            n.select(
                F.lit(i).alias("_ord"), F.lit(c.column).alias("column_name"),
                F.lit(c.kind).alias("check_name"), "failures",
            )
        )
    if not parts:
        return spark.createDataFrame([], RESULT_SCHEMA)
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        F.lit(table_name).alias("table_name"), "column_name", "check_name", "failures",
        (F.col("failures") == 0).alias("passed"), "_ord",
    ).orderBy("_ord").drop("_ord")


def run_suite(tables: dict[str, DataFrame], suite: dict[str, Sequence[Check]]) -> DataFrame:
    """Run the checks of several tables; one result row per check."""
    parts = [run_checks(tables[name], name, checks) for name, checks in suite.items()]
    return reduce(DataFrame.unionByName, parts)


class CheckFailed(RuntimeError):
    """Raised by :func:`gate` when a table fails any of its checks."""


def failed_count(results: DataFrame) -> int:
    return int(results.agg(F.count_if(~F.col("passed")).alias("n")).first()["n"])


def gate(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """Run the checks and raise :class:`CheckFailed` if any fails; returns the results."""
    results = run_checks(df, table_name, checks)
    if failed_count(results):
        raise CheckFailed(table_name)
    return results
