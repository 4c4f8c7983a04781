"""Point-in-time (as-of) joins of events to dimension versions.

An event matches a version when the keys are equal and
``valid_from_ts <= ts < valid_to_ts`` (a NULL end is open).  Readings need
both the device version and, through it, the site version valid at event
time.  Instead of joining the large event table twice, the two histories
are first intersected into *segments*: per device version and site version
of its site, the interval where both hold.  Then each event is joined once,
on its MAC, to the segment containing its time.  The result is identical
to the two chained joins, with one pass over the events.

The segment table grows with the dimensions, not with the events.  It is
broadcast only when its row count is under a bound; above it the join is
a shuffle on the MAC, where adaptive execution splits the partitions of hot
devices (a gateway can carry a large share of all events).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from climatrail.functions.casts import ntz_literal

# Broadcast a dimension-side table only below this many rows (~100 bytes each).
BROADCAST_MAX_ROWS = 2_000_000

# The calendar spans these days inclusive; events outside never reach the facts.
CALENDAR_START = dt.date(1990, 1, 1)
CALENDAR_END = dt.date(2050, 12, 31)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    Callers pass small, materialized dimension tables, so the count is
    cheap; above the bound the join falls back to a shuffle.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def in_calendar(ts_col: str) -> F.Column:
    """True when the event's date lies in the calendar (a 1970 clock does not)."""
    start = dt.datetime.combine(CALENDAR_START, dt.time())
    end = dt.datetime.combine(CALENDAR_END + dt.timedelta(days=1), dt.time())
    return (F.col(ts_col) >= ntz_literal(start)) & (F.col(ts_col) < ntz_literal(end))


def version_segments(dim_devices: DataFrame, dim_sites: DataFrame) -> DataFrame:
    """Intervals where a device version and a version of its site both hold.

    Columns: device_sk, site_sk, device_source_id, site_source_id,
    device_mac_addr, seg_from, seg_to (NULL = open).
    """
    d = dim_devices.select(
        "device_sk", "device_source_id", "device_mac_addr", "site_source_id",
        F.col("valid_from_ts").alias("d_from"), F.col("valid_to_ts").alias("d_to"),
    )
    s = dim_sites.select(
        "site_sk", F.col("site_source_id").alias("s_site"),
        F.col("valid_from_ts").alias("s_from"), F.col("valid_to_ts").alias("s_to"),
    )
    overlap = (
        (d.site_source_id == s.s_site)
        & (F.col("d_to").isNull() | (F.col("s_from") < F.col("d_to")))
        & (F.col("s_to").isNull() | (F.col("d_from") < F.col("s_to")))
    )
    return d.join(s, overlap, "inner").select(
        "device_sk", "site_sk", "device_source_id", "site_source_id", "device_mac_addr",
        F.greatest("d_from", "s_from").alias("seg_from"),
        # least() skips NULLs: the segment ends at the earlier non-NULL end.
        F.least("d_to", "s_to").alias("seg_to"),
    )


def attach_versions(
    events: DataFrame,
    segments: DataFrame,
    *,
    mac_col: str = "device_mac_addr",
    ts_col: str = "event_ts",
    segment_cols: tuple[str, ...] = ("device_sk", "site_sk"),
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Inner as-of join of events to segments; unmatched events are dropped.

    Keeps all event columns and adds ``segment_cols``.  MACs compare
    exactly (case-sensitive).  Segments are first clipped to the calendar,
    so events dated outside it (a clock never set) match nothing; the
    event side then needs no extra filter and parses its time once.
    """
    start = dt.datetime.combine(CALENDAR_START, dt.time())
    end = dt.datetime.combine(CALENDAR_END + dt.timedelta(days=1), dt.time())
    seg = (
        segments.select(
            F.col("device_mac_addr").alias("_seg_mac"),
            F.greatest(F.col("seg_from"), ntz_literal(start)).alias("seg_from"),
            # least() skips NULLs: an open segment ends with the calendar.
            F.least(F.col("seg_to"), ntz_literal(end)).alias("seg_to"),
            *segment_cols,
        )
        .where(F.col("seg_from") < F.col("seg_to"))
    )
    seg = bounded_broadcast(seg, max_broadcast_rows)
    cond = (
        (events[mac_col] == seg["_seg_mac"])
        & (seg["seg_from"] <= events[ts_col])
        & (events[ts_col] < seg["seg_to"])
    )
    return events.join(seg, cond, "inner").drop("_seg_mac", "seg_from", "seg_to")


def changed_intervals(before: DataFrame, after: DataFrame) -> DataFrame:
    """Periods in which events of a device attach to other versions than before.

    ``before`` and ``after`` are two states of :func:`version_segments`.  A pair
    of versions holds in one interval at most, so the difference lies between
    the two starts and between the two ends; a pair that only one state knows
    differs throughout.  Returns device_mac_addr, changed_from and changed_to (NULL = open).
    """
    key = ["device_mac_addr", "device_sk", "site_sk"]
    far = ntz_literal(dt.datetime(9999, 12, 31))

    def state(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct("seg_from", F.coalesce("seg_to", far).alias("seg_to")).alias(name))

    both = state(before, "a").join(state(after, "b"), key, "full_outer")
    a, b = F.col("a"), F.col("b")
    between = [F.struct(F.least(a[c], b[c]).alias("changed_from"), F.greatest(a[c], b[c]).alias("changed_to"))
               for c in ("seg_from", "seg_to")]
    only = F.coalesce("a", "b")
    alone = F.array(F.struct(only["seg_from"].alias("changed_from"), only["seg_to"].alias("changed_to")))
    return (
        both.select("device_mac_addr", F.explode(F.when(a.isNull() | b.isNull(), alone).otherwise(F.array(*between))).alias("p"))
        .select("device_mac_addr", "p.*")
        .where("changed_from < changed_to")
        .withColumn("changed_to", F.when(F.col("changed_to") < far, F.col("changed_to")))
    )
