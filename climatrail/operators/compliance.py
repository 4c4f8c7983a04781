"""Threshold rules: verdicts per rule and site-day, daily scores, reports.

Verdicts use the current version of each site and of each rule: earlier
site versions' days are left out, and today's thresholds apply to every
past day.  Bounds are inclusive and compared unrounded; a NULL measure or
a NULL needed bound fails; NaN exceeds every bound; an unknown metric type
gives a NULL verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from climatrail.functions.arith import round_half_up_hundredths
from climatrail.operators.temporal import bounded_broadcast

# Metric types and what each compares.
KNOWN_METRICS = (
    "temperature_range",
    "humidity_floor",
    "humidity_ceiling",
    "temperature_stability",
    "uptime_ratio",
    "data_validity",
)
NEEDS_MIN = ("temperature_range", "humidity_floor", "uptime_ratio", "data_validity")
NEEDS_MAX = ("temperature_range", "humidity_ceiling", "temperature_stability")
CRITICALITY_LEVELS = ("LOW", "MEDIUM", "HIGH")
CRITICAL = "HIGH"

ENV_MEASURES = [
    "min_temperature_celsius_on_site",
    "max_temperature_celsius_on_site",
    "temperature_range_on_site",
    "min_humidity_percentage_on_site",
    "max_humidity_percentage_on_site",
    "humidity_range_on_site",
    "uptime_ratio_on_site",
    "data_validity_on_site",
    "total_readings_on_site",
]

COMPLIANCE_COLUMNS = ["rule_sk", "event_day_sk", "metric_type", *ENV_MEASURES, "is_compliant"]


def _passes(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def verdict(metric: Column, lo: Column, hi: Column) -> Column:
    """The rule's verdict on one site-day; NULL for an unknown metric type."""
    t_lo = F.col("min_temperature_celsius_on_site")
    t_hi = F.col("max_temperature_celsius_on_site")
    h_lo = F.col("min_humidity_percentage_on_site")
    h_hi = F.col("max_humidity_percentage_on_site")
    lo_d = lo.cast("double")
    hi_d = hi.cast("double")
    return (
        F.when(metric == "temperature_range", _passes((t_lo >= lo_d) & (t_hi <= hi_d)))
        .when(metric == "humidity_floor", _passes(h_lo >= lo_d))
        .when(metric == "humidity_ceiling", _passes(h_hi <= hi_d))
        .when(metric == "temperature_stability", _passes(F.col("temperature_stability_on_site") <= hi_d))
        .when(metric == "uptime_ratio", _passes(F.col("uptime_ratio_on_site") >= lo_d))
        .when(metric == "data_validity", _passes(F.col("data_validity_on_site") >= lo_d))
    )


def compliance_detail(env: DataFrame, dim_sites: DataFrame, dim_rules: DataFrame) -> DataFrame:
    """Every current rule of a site on every day of the site's current version.

    Wider than the published compliance fact: it also carries the site and
    rule attributes (site_sk, site_source_id, rule_id, criticality_level,
    thresholds) that the summary and the violation log need, so they do not
    join back to the dimensions.
    """
    sites = dim_sites.where("is_current").select("site_sk", "site_source_id")
    rules = dim_rules.where("is_current").select(
        "rule_sk", "rule_id", "site_source_id", "metric_type", "min_allowed", "max_allowed",
        "criticality_level",
    )
    # Current dimension rows are broadcast when their count is under the bound.
    site_days = env.join(bounded_broadcast(sites), "site_sk", "inner")
    scored = site_days.join(bounded_broadcast(rules), "site_source_id", "inner")
    return scored.withColumn(
        "is_compliant", verdict(F.col("metric_type"), F.col("min_allowed"), F.col("max_allowed"))
    )


def history_compliance(env: DataFrame, dim_sites: DataFrame, dim_rules: DataFrame) -> DataFrame:
    """Every site-day scored by the rule versions in force when the day began.

    ``is_compliant_now`` is what the rule's current version says about the
    same measures, so the two differ where a changed rule changed the verdict.
    A change during a day counts from the next day.
    """
    sites = dim_sites.where("is_current").select("site_sk", "site_source_id")
    now = dim_rules.where("is_current").select(
        "rule_id", F.struct("metric_type", "min_allowed", "max_allowed").alias("now")
    )
    rules = dim_rules.join(now, "rule_id", "inner")
    day_start = F.col("event_day_sk").cast("timestamp_ntz")
    in_force = (F.col("valid_from_ts") <= day_start) & (
        F.col("valid_to_ts").isNull() | (F.col("valid_to_ts") > day_start)
    )
    site_days = env.join(bounded_broadcast(sites), "site_sk", "inner")
    return site_days.join(bounded_broadcast(rules), "site_source_id", "inner").where(in_force).select(
        "rule_sk", "event_day_sk", "rule_id", "site_source_id", "metric_type", "criticality_level",
        "min_allowed", "max_allowed",
        verdict(F.col("metric_type"), F.col("min_allowed"), F.col("max_allowed")).alias("is_compliant"),
        verdict(F.col("now.metric_type"), F.col("now.min_allowed"), F.col("now.max_allowed")).alias("is_compliant_now"),
    )


def site_compliance_fact(detail: DataFrame) -> DataFrame:
    return detail.select(*COMPLIANCE_COLUMNS)


def daily_summary(detail: DataFrame) -> DataFrame:
    """Share of rules passed, failed critical rules and rules evaluated per site-day.

    The rate is rounded half away from zero to 2 decimals on exact values
    (1 of 8 gives 0.13); a NULL verdict counts as not passed and is no
    critical violation.
    """
    g = detail.groupBy("site_sk", "event_day_sk").agg(
        F.count_if(F.coalesce(F.col("is_compliant"), F.lit(False))).alias("passed"),
        F.count_if(
            (F.col("is_compliant") == F.lit(False)) & (F.col("criticality_level") == F.lit(CRITICAL))
        ).alias("nb_critical_violations"),
        F.count(F.lit(1)).alias("total_metrics_evaluated"),
    )
    rate_h = round_half_up_hundredths(F.col("passed"), F.col("total_metrics_evaluated"))
    return g.select(
        "site_sk",
        "event_day_sk",
        (rate_h.cast("decimal(10,0)") / F.lit(100)).cast("decimal(3,2)").alias("compliance_rate"),
        F.col("nb_critical_violations").cast("long"),
        F.col("total_metrics_evaluated").cast("long"),
    )


def summary_from_fact(fact: DataFrame, dim_rules: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """The daily summary from a stored compliance fact.

    The fact carries no site, so criticality and the site version are
    recovered through the current rule and the current site.
    """
    rules = dim_rules.where("is_current").select("rule_sk", "site_source_id", "criticality_level")
    sites = dim_sites.where("is_current").select("site_sk", "site_source_id")
    detail = fact.join(bounded_broadcast(rules), "rule_sk", "inner").join(
        bounded_broadcast(sites), "site_source_id", "inner"
    )
    return daily_summary(detail)


def monthly_report(summary: DataFrame, dim_sites: DataFrame, dim_dates: DataFrame, year: int) -> DataFrame:
    """Mean daily compliance percentage and critical violations per site name and month.

    The mean of the rounded daily rates times 100 is rounded half away from
    zero to 2 decimals in exact integer arithmetic.  Ordered by year, month
    and site name (NULL last).
    """
    sites = dim_sites.where("is_current").select("site_sk", "site_name")
    dates = dim_dates.select(
        F.col("date_day").alias("event_day_sk"), "year_number", "month_number", "month_name"
    ).where(F.col("year_number") == F.lit(year))
    rows = (
        summary.join(bounded_broadcast(sites), "site_sk", "inner")
        # The calendar has a fixed size (one row a day over 61 years).
        .join(F.broadcast(dates), "event_day_sk", "inner")
        .withColumn("_h", (F.col("compliance_rate") * 100).cast("long"))
    )
    g = rows.groupBy("site_name", "year_number", "month_number", "month_name").agg(
        F.sum("_h").alias("_sum_h"),
        F.count(F.lit(1)).alias("_days"),
        F.sum("nb_critical_violations").cast("long").alias("total_critical_violations"),
    )
    pct_h = round_half_up_hundredths(F.col("_sum_h"), F.col("_days"))
    return g.select(
        "site_name",
        F.col("year_number").cast("int"),
        F.col("month_number").cast("int"),
        "month_name",
        (pct_h.cast("decimal(12,0)") / F.lit(100)).cast("decimal(7,2)").alias("avg_compliance_pct"),
        "total_critical_violations",
    ).orderBy("year_number", "month_number", F.col("site_name").asc_nulls_last())


def violation_log(detail: DataFrame) -> DataFrame:
    """Failed verdicts with site, rule, criticality and thresholds."""
    return detail.where(F.col("is_compliant") == F.lit(False)).select(
        "site_sk",
        F.col("site_source_id").cast("int"),
        "event_day_sk",
        "rule_sk",
        F.col("rule_id").cast("int"),
        "metric_type",
        "criticality_level",
        "min_allowed",
        "max_allowed",
    )
