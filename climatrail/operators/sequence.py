"""Consecutive events per entity without one task per entity.

Gaps between heartbeats and uptime drops need each event's predecessor in
its device's time order.  A window partitioned by device alone would put
all events of a hot gateway (a large share of the table) in one task.  Both
helpers here cut the time axis into buckets, so that a group holds what one
device sends in one bucket; where a device sends very much, shorter buckets
keep its groups small:

* :func:`consecutive_pairs` pairs rows inside a (device, bucket) window.  The
  first and last row of each bucket, and only these, then go to a window over
  the device, which pairs a bucket's first row with the last row of the
  device's previous non-empty bucket.  Both steps read the same shuffle of the
  events; nothing is joined back to them.
* :func:`bucket_edges` needs times alone: the first and last of every
  occupied bucket, a partially aggregated group-by.  A window over a
  device's buckets is bounded by span / bucket length, whatever the
  number of events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climatrail.functions.casts import ntz_literal

_EPOCH = dt.datetime(1970, 1, 1)

# Devices report about once a minute: in an hour, few rows are the first or last of their bucket,
# and the rows of a hot device still spread over 24 groups a day.
PAIR_BUCKET_SECONDS = 3600.0


def bucket_of(ts: Column, seconds: float) -> Column:
    """Index of the ``seconds``-long bucket holding a zoneless timestamp."""
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(_EPOCH), ts)
    return F.floor(micros / F.lit(float(seconds) * 1_000_000)).cast("long")


def bucket_edges(df: DataFrame, *, key: str, ts: str, seconds: float) -> DataFrame:
    """Per key and occupied bucket: its earliest and latest ``ts``, and the previous bucket's latest.

    Columns: key, ``_bucket``, ``first_ts``, ``last_ts``, ``prev_last_ts``
    (NULL for a key's first bucket).
    """
    edges = df.groupBy(key, bucket_of(F.col(ts), seconds).alias("_bucket")).agg(
        F.min(ts).alias("first_ts"), F.max(ts).alias("last_ts")
    )
    w = Window.partitionBy(key).orderBy("_bucket")
    return edges.withColumn("prev_last_ts", F.lag("last_ts").over(w))


def consecutive_pairs(
    df: DataFrame,
    *,
    key: str,
    order: Sequence[str],
    values: Sequence[str],
    bucket_seconds: float = PAIR_BUCKET_SECONDS,
) -> DataFrame:
    """Every row that has a predecessor in its key's ``order``, with ``prev_<v>`` columns.

    Equivalent to ``lag(v)`` over ``partitionBy(key).orderBy(order)``,
    keeping rows whose lag exists.  ``order[0]`` must be the timestamp.
    Output columns: key, the ``order`` and ``values`` columns, and
    ``prev_<v>`` for each of ``values``.  The length of the buckets changes
    the cost, never the pairs.
    """
    cols = list(dict.fromkeys([*order, *values]))
    w = Window.partitionBy(key, "_bucket").orderBy(*order)
    rows = df.select(key, *cols, bucket_of(F.col(order[0]), bucket_seconds).alias("_bucket")).select(
        key, *cols, *[F.lag(v).over(w).alias(f"prev_{v}") for v in values],
        F.row_number().over(w).alias("_pos"), F.lead(F.lit(True)).over(w).isNull().alias("_last"),
    )
    inside = rows.where(F.col("_pos") > 1).drop("_pos", "_last")

    # Rows that agree in ``order`` lie in one bucket, where ``_pos`` tells the first from the last.
    w_k = Window.partitionBy(key).orderBy(*order, "_pos")
    across = (
        rows.where((F.col("_pos") == 1) | F.col("_last"))
        .select(key, *cols, "_pos", *[F.lag(v).over(w_k).alias(f"prev_{v}") for v in values],
                F.row_number().over(w_k).alias("_edge"))
        .where((F.col("_pos") == 1) & (F.col("_edge") > 1)).drop("_pos", "_edge")
    )
    return inside.unionByName(across)
