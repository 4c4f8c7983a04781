"""Exact integer arithmetic on columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def int_div(a: Column, b: Column) -> Column:
    """``a div b`` for non-negative integers, exact (no float rounding)."""
    a = a.cast("long")
    b = b.cast("long")
    return ((a - a % b) / b).cast("long")


def round_half_up_hundredths(num: Column, den: Column) -> Column:
    """``round(num / den, 2) * 100`` half away from zero, for num, den >= 0."""
    return int_div(F.lit(200) * num + den, F.lit(2) * den)
