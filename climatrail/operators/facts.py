"""Daily roll-ups: per device version, site version and day, then per site-day.

Each fact is one grouped aggregate.  Spark aggregates partially before the
shuffle, so a device that sends a large share of all events still costs
one partial row per task and day, not a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.functions.arith import int_div

# One reading or heartbeat a minute is a full day.
EXPECTED_PER_DAY = 1440
# Thresholds of the site-day validity flag.
MIN_VALID_TEMPERATURE = 5
MIN_VALID_HUMIDITY = 10
MIN_VALID_READINGS = 50

GRAIN = ["device_sk", "site_sk", "event_day_sk"]


def daily_sensor_reading(readings: DataFrame) -> DataFrame:
    """Average, minimum and maximum temperature and humidity, and a count.

    Input: readings attached to versions (device_sk, site_sk, event_day,
    temperature_celsius, humidity_percentage).  NaN is larger than every
    number, so it makes the maximum and the average NaN.
    """
    return readings.groupBy(
        "device_sk", "site_sk", F.col("event_day").alias("event_day_sk")
    ).agg(
        F.avg("temperature_celsius").alias("avg_temperature_celsius"),
        F.min("temperature_celsius").alias("min_temperature_celsius"),
        F.max("temperature_celsius").alias("max_temperature_celsius"),
        F.avg("humidity_percentage").alias("avg_humidity_percentage"),
        F.min("humidity_percentage").alias("min_humidity_percentage"),
        F.max("humidity_percentage").alias("max_humidity_percentage"),
        F.count(F.lit(1)).alias("total_readings"),
    )


def daily_sensor_health(beats: DataFrame, expected_per_day: int = EXPECTED_PER_DAY) -> DataFrame:
    """Signal, memory, uptime, clock sync and coverage per device version and day.

    NULL measures are skipped.  Coverage is ``count * 100 div expected`` in
    integers and is not capped, so 2,880 heartbeats give 200.
    """
    measures = ["rssi_dbm", "free_heap_bytes", "min_heap_bytes", "uptime_secs"]
    aggs = []
    for m in measures:
        aggs += [
            F.avg(m).alias(f"avg_{m}"),
            F.min(m).alias(f"min_{m}"),
            F.max(m).alias(f"max_{m}"),
        ]
    total = F.count(F.lit(1))
    aggs += [
        F.count_if(F.coalesce(F.col("ntp_sync"), F.lit(False))).alias("ntp_sync_count"),
        total.alias("total_heartbeats"),
        int_div(total * 100, F.lit(expected_per_day)).alias("heartbeat_coverage_percentage"),
    ]
    return beats.groupBy(
        "device_sk", "site_sk", F.col("event_day").alias("event_day_sk")
    ).agg(*aggs)


# Decimal places kept when averaging: more than any landed value carries.
MEAN_SCALE = 20
# Larger values are not averaged as decimals.
DECIMAL_BELOW = 1e12


def exact_mean(column: str) -> F.Column:
    """Mean of a double column that does not depend on summation order.

    Double sums change in their last bits with the order partial sums
    arrive in, and rule verdicts compare these means with thresholds
    exactly, so a verdict could flip between runs.  Values are summed as
    decimals (each double as its shortest decimal text, i.e. the landed
    value) and the exact mean is rounded once to a double.  Where values are too
    large for that, infinite or NaN, those are summed as doubles in ascending
    order.  NULLs are skipped.
    """
    x = F.col(column)
    fits = F.abs(x) < DECIMAL_BELOW
    exact = F.when(fits, x.cast(f"decimal(38,{MEAN_SCALE})"))
    others = F.aggregate(F.array_sort(F.collect_list(F.when(~fits, x))), F.lit(0.0), lambda total, v: total + v)
    rest = F.coalesce(F.sum(exact).cast("double"), F.lit(0.0))
    return F.when(F.count_if(~fits) > 0, (others + rest) / F.count(x)).otherwise(F.avg(exact).cast("double"))


def daily_site_env(
    daily_reading: DataFrame,
    *,
    expected_per_day: int = EXPECTED_PER_DAY,
    min_temperature: float = MIN_VALID_TEMPERATURE,
    min_humidity: float = MIN_VALID_HUMIDITY,
    min_readings: int = MIN_VALID_READINGS,
) -> DataFrame:
    """Environment per site version and day from the device-day facts.

    Extremes are unweighted means over device rows, computed exactly
    (:func:`exact_mean`) so verdicts on them are the same in every run;
    uptime counts readings against one a minute, capped at 1, ignoring how
    many devices sent them.
    """
    g = daily_reading.groupBy("site_sk", "event_day_sk").agg(
        exact_mean("min_temperature_celsius").alias("t_lo"),
        exact_mean("max_temperature_celsius").alias("t_hi"),
        exact_mean("min_humidity_percentage").alias("h_lo"),
        exact_mean("max_humidity_percentage").alias("h_hi"),
        F.sum("total_readings").alias("n"),
    )
    n = F.col("n")
    valid = (
        (F.col("t_lo") > F.lit(min_temperature))
        & (F.col("h_lo") > F.lit(min_humidity))
        & (n >= F.lit(min_readings))
    )
    return g.select(
        "site_sk",
        "event_day_sk",
        F.col("t_lo").alias("min_temperature_celsius_on_site"),
        F.col("t_hi").alias("max_temperature_celsius_on_site"),
        (F.col("t_hi") - F.col("t_lo")).alias("temperature_range_on_site"),
        F.col("h_lo").alias("min_humidity_percentage_on_site"),
        F.col("h_hi").alias("max_humidity_percentage_on_site"),
        (F.col("h_hi") - F.col("h_lo")).alias("humidity_range_on_site"),
        F.abs(F.col("t_hi") - F.col("t_lo")).alias("temperature_stability_on_site"),
        F.when(n >= F.lit(expected_per_day), F.lit(1.0))
        .otherwise(n / F.lit(float(expected_per_day)))
        .alias("uptime_ratio_on_site"),
        F.when(F.coalesce(valid, F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0)).alias(
            "data_validity_on_site"
        ),
        n.cast("long").alias("total_readings_on_site"),
    )
