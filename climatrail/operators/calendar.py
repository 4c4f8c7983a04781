"""The calendar dimension: one row per day.

Weeks start on Sunday and ``day_of_week`` counts Sunday as 1; month and day
names are written in full; ``date_sk`` is the integer YYYYMMDD.  The
calendar has a fixed size (22,280 days from 1990 to 2050), so joining it is
always a broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climatrail.operators.temporal import CALENDAR_END, CALENDAR_START


def dim_dates(
    spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END
) -> DataFrame:
    days = spark.range(1).select(
        F.explode(
            F.sequence(F.lit(start.isoformat()).cast("date"), F.lit(end.isoformat()).cast("date"))
        ).alias("date_day")
    )
    d = F.col("date_day")
    week_start = F.date_sub(d, F.dayofweek(d) - 1)
    return days.select(
        d,
        (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).alias("date_sk"),
        d.cast("timestamp_ntz").alias("date_ts"),
        F.year(d).alias("year_number"),
        F.month(d).alias("month_number"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofweek(d).alias("day_of_week"),
        week_start.alias("week_start_date"),
        F.date_add(week_start, 6).alias("week_end_date"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
    )


def week_start(c) -> F.Column:
    """Sunday on or before the date."""
    return F.date_sub(c, F.dayofweek(c) - 1)
