"""Type-2 histories (slowly changing dimensions) as set operations.

A history keeps one row per version of an entity, valid on
``[valid_from_ts, valid_to_ts)``; a NULL end means current.  The snapshot
step that builds it, keyed on an entity key and its change time
``updated_ts``, is:

* a new key opens a version with ``valid_from_ts = updated_ts``;
* a later ``updated_ts`` than the open version's start closes it at that
  time and opens a new version, even if no attribute changed;
* an equal or earlier ``updated_ts`` does nothing, even if attributes
  changed;
* a key missing from the source keeps its open version.

Entity tables change by upserts applied one at a time in change-time
order.  Rather than looping over change rows on the driver, the whole
sequence is replayed at once:

1. :func:`replay_upserts` turns the landed table and its change rows into
   *state events*: each row of the table at each moment it changed.
2. A snapshot step that sees a series of states opens a version exactly at
   the states whose ``updated_ts`` exceeds every earlier one of that key,
   so :func:`versions_from_states` is one window over the events, keyed by
   entity.

Only the single mark value reaches the driver; every step is a join,
window or aggregate partitioned by entity key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from climatrail.functions.casts import ntz_literal, to_timestamp_ntz
from climatrail.functions.keys import version_key
from climatrail.operators.temporal import bounded_broadcast

ORDER_TS = "_state_ts"      # change time of the event; NULL for the landed state
ORDER_TB = "_state_tb"      # deterministic tie-break between equal change times (text)
ROW_ID = "_row_id"          # identity of a table row across its states
MARK_FLOOR = dt.datetime(1900, 1, 1)


def tie_break_key(cols: Sequence[str]) -> Column:
    """Text that orders two change rows with the same change time.

    The row's text columns joined by U+0001 (NULL as ''): deterministic and
    simple enough for any SQL engine to reproduce.
    """
    return F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def change_mark(df: DataFrame, column: str) -> dt.datetime:
    """Latest value of a text time column, compared as timestamps.

    NULLs are skipped; an empty table or an all-NULL column gives
    1900-01-01 00:00:00.  Only this scalar is returned to the driver.
    """
    row = df.agg(F.max(to_timestamp_ntz(column)).alias("m")).first()
    return row["m"] if row is not None and row["m"] is not None else MARK_FLOOR


def replay_upserts(
    base: DataFrame,
    changes: DataFrame,
    *,
    match_col: str,
    update_cols: Sequence[str],
    mark_col: str = "updated_at",
    mark: dt.datetime | None = None,
) -> DataFrame:
    """State events of ``base`` under the upserts in ``changes``.

    Change rows later than the table's mark are applied in ``mark_col``
    order.  A change whose ``match_col`` text equals a row's sets that row's
    ``update_cols`` (NULL included); other columns stay.  An unmatched
    change is inserted whole, and later changes of the same value update
    the inserted row.  A NULL match value never matches.

    Returns every column of ``base`` plus ``_state_ts`` (NULL for the landed
    state), ``_state_tb`` and ``_row_id``.
    """
    cols = base.columns
    fixed = [c for c in cols if c not in update_cols]
    if mark is None:
        mark = change_mark(base, mark_col)
    taken = changes.select(*cols).where(to_timestamp_ntz(mark_col) > ntz_literal(mark))
    taken = taken.withColumn(ORDER_TS, to_timestamp_ntz(mark_col)).withColumn(
        ORDER_TB, tie_break_key(cols)
    )

    landed = base.select(*cols).withColumn(ORDER_TS, F.lit(None).cast("timestamp_ntz")).withColumn(
        ORDER_TB, tie_break_key(cols)
    )

    keyed = taken.where(F.col(match_col).isNotNull())
    # Change rows are few next to the table: join them by broadcast when their count allows,
    # so the landed table is never shuffled, and test presence only for changed keys.
    changed_keys = bounded_broadcast(keyed.select(match_col).distinct())
    landed_keys = base.select(match_col).join(changed_keys, match_col, "inner").distinct()

    # Changes of values already in the table update every row carrying that value.
    upd = bounded_broadcast(keyed.select(
        match_col, *[F.col(c).alias(f"_new_{c}") for c in update_cols], ORDER_TS, ORDER_TB
    ))
    on_landed = base.select(*cols).join(upd, match_col, "inner").select(
        *[F.col(f"_new_{c}").alias(c) if c in update_cols else F.col(c) for c in cols],
        ORDER_TS,
        ORDER_TB,
    )

    # Values new to the table: the first change inserts the row, later ones update it.
    fresh = keyed.join(landed_keys, match_col, "left_anti")
    w_first = Window.partitionBy(match_col).orderBy(ORDER_TS, ORDER_TB)
    inserted = fresh.select(
        *[
            F.col(c) if c in update_cols or c == match_col else F.first(c).over(w_first).alias(c)
            for c in cols
        ],
        ORDER_TS,
        ORDER_TB,
    )

    unkeyed = taken.where(F.col(match_col).isNull())

    events = landed.unionByName(on_landed).unionByName(inserted).unionByName(unkeyed)
    # States at the same change time are ordered by their own text.
    events = events.withColumn(ORDER_TB, tie_break_key(cols))
    # The columns an upsert never changes identify a row across its states (exactly, no hash).
    return events.withColumn(ROW_ID, F.struct(*[F.col(c) for c in fixed]))


def versions_from_states(
    states: DataFrame,
    *,
    key: str,
    ts: str = "updated_ts",
    order: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Versions that a snapshot step run on each state in ``order`` opens.

    ``states`` holds the staged rows visible at each state, one row per
    entity per state in which it changed.  A state opens a version when its
    ``ts`` is later than every earlier state's of the same key; the version
    closes where the next one opens.  Adds ``valid_from_ts`` and
    ``valid_to_ts``; keeps the other columns of the opening state.  The
    default order is change time (landed state first), then ``ts``, then
    the state's text, so rows of one key in one state are ordered too.
    """
    if order is None:
        order = (ORDER_TS, ts, ORDER_TB)
    order_cols = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    w = Window.partitionBy(key).orderBy(*order_cols)
    prior = F.max(ts).over(w.rowsBetween(Window.unboundedPreceding, -1))
    opened = (
        states.where(F.col(ts).isNotNull())
        .withColumn("_prior_ts", prior)
        .where(F.col("_prior_ts").isNull() | (F.col(ts) > F.col("_prior_ts")))
    )
    w_next = Window.partitionBy(key).orderBy(ts)
    return (
        opened.withColumn("valid_from_ts", F.col(ts))
        .withColumn("valid_to_ts", F.lead(ts).over(w_next))
        .drop("_prior_ts")
    )


def weekly_run_index(
    ts: Column, first_run: dt.datetime, runs: int, period_days: int = 7
) -> Column:
    """Index of the first scheduled run at or after ``ts`` (NULL: before the first).

    Runs happen every ``period_days`` from ``first_run``; an event after the
    last run gets NULL index ``runs`` or more and is not seen by any run.
    A NULL ``ts`` (the landed state) belongs to the first run.
    """
    micros = F.timestamp_diff("MICROSECOND", ntz_literal(first_run), ts)
    period = period_days * 86_400_000_000
    idx = F.when(micros <= 0, F.lit(0)).otherwise(F.ceil(micros / F.lit(period)).cast("int"))
    return F.when(ts.isNull(), F.lit(0)).otherwise(idx)


def states_at_runs(
    events: DataFrame, *, first_run: dt.datetime, runs: int, period_days: int = 7
) -> DataFrame:
    """Row states as a schedule of snapshot runs sees them.

    Each event is assigned to the first run at or after its change time;
    per row and run only the latest event survives, and events after the
    last run are dropped.  Adds ``_run`` (0-based run index).
    """
    with_run = events.withColumn(
        "_run", weekly_run_index(F.col(ORDER_TS), first_run, runs, period_days)
    ).where(F.col("_run") < runs)
    w = Window.partitionBy(ROW_ID, "_run").orderBy(
        F.col(ORDER_TS).desc_nulls_last(), F.col(ORDER_TB).desc()
    )
    return with_run.withColumn("_rk", F.row_number().over(w)).where("_rk = 1").drop("_rk")


def extend_history(history: DataFrame, candidates: DataFrame, *, key: str) -> DataFrame:
    """Append candidate versions later than a key's latest stored version.

    The open version of a key is closed where the first appended version
    opens; stored versions never change otherwise, so rerunning with the
    same candidates adds nothing.  A version without a start is a key's earliest.
    """
    latest = history.groupBy(key).agg(F.max("valid_from_ts").alias("_latest")).withColumn("_known", F.lit(True))
    fresh = (
        candidates.join(latest, key, "left")
        .where(F.col("_known").isNull() | (F.col("valid_from_ts") > F.col("_latest"))
               | (F.col("_latest").isNull() & F.col("valid_from_ts").isNotNull()))
        .drop("_latest", "_known")
        .select(*history.columns)
    )
    both = history.unionByName(fresh)
    w = Window.partitionBy(key).orderBy("valid_from_ts")
    return both.withColumn("valid_to_ts", F.lead("valid_from_ts").over(w))


def with_version_key(versions: DataFrame, *, key: str, sk_name: str, ts: str = "updated_ts") -> DataFrame:
    return versions.withColumn(sk_name, version_key(F.col(key), F.col(ts)))


def as_dimension(history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Project a history to a dimension: given columns, validity and ``is_current``."""
    return history.select(
        *columns,
        "valid_from_ts",
        "valid_to_ts",
        F.col("valid_to_ts").isNull().alias("is_current"),
    )
