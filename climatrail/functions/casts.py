"""Typing of landed text.

Every cast is ANSI: text that does not parse raises instead of turning into
NULL, so a bad value stops the load rather than silently vanishing.
Timestamps are zoneless (``timestamp_ntz``); a 'T' separator and a fraction
are accepted and a trailing UTC offset is ignored rather than applied.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_timestamp_ntz(c: Column | str) -> Column:
    return col_of(c).cast("timestamp_ntz")


def to_int(c: Column | str) -> Column:
    return col_of(c).cast("int")


def to_double(c: Column | str) -> Column:
    # 'NaN' (any case) becomes NaN; other non-numeric text raises.
    return col_of(c).cast("double")


def to_boolean(c: Column | str) -> Column:
    # 'True' / 'False' in any case.
    return col_of(c).cast("boolean")


def to_decimal(c: Column | str, precision: int = 18, scale: int = 6) -> Column:
    return col_of(c).cast(f"decimal({precision},{scale})")


def cut(c: Column | str, n: int) -> Column:
    """Keep the first ``n`` characters, as a ``varchar(n)`` column would."""
    return F.substring(col_of(c), 1, n)


def event_day(c: Column | str) -> Column:
    """Calendar day of a zoneless timestamp."""
    return F.to_date(col_of(c))


def ntz_literal(value) -> Column:
    """A zoneless timestamp literal that no session time zone can shift."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
