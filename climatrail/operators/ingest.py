"""Incremental loads into the all-text landing layer.

* Event tables (readings, heartbeats) are **append-only**: the next load
  takes source rows whose arrival time is strictly later than the latest
  one already landed (the *mark*), turns every value into text and appends
  them as one atomic load.  The mark is read from the target itself, so a
  rerun after a stop resumes exactly where the last committed load ended.
* Entity tables (sites, devices) take change rows later than their latest
  change time and **upsert** them on a business key, as if applied one at a
  time in change-time order, but computed as one set operation: the last
  change of each key supplies the updatable columns, and a key new to the
  table is inserted from its first change.

Values are landed as text that casts back to the source value: timestamps
as ``YYYY-MM-DD HH:MM:SS[.ffffff]``, numbers in decimal (NaN as ``NaN``),
booleans as ``True``/``False``.  NULL stays NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climatrail.functions.casts import ntz_literal, to_timestamp_ntz
from climatrail.operators.history import MARK_FLOOR, change_mark, tie_break_key
from climatrail.operators.temporal import bounded_broadcast

__all__ = ["MARK_FLOOR", "change_mark", "high_watermark", "extract_after", "as_text", "upsert"]


def high_watermark(df: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame with the table's mark (1900-01-01 when empty)."""
    return df.agg(
        F.coalesce(F.max(to_timestamp_ntz(column)), ntz_literal(MARK_FLOOR)).alias("mark")
    )


def extract_after(source: DataFrame, column: str, mark: dt.datetime) -> DataFrame:
    """Source rows whose ``column`` is strictly later than ``mark`` (NULL never is).

    The comparison is on a literal, so it is pushed into the source scan
    (Parquet statistics, or the remote query for JDBC).
    """
    c = F.col(column)
    if not isinstance(source.schema[column].dataType, T.TimestampNTZType):
        c = to_timestamp_ntz(c)
    return source.where(c > ntz_literal(mark))


def _text(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("True")).when(~c, F.lit("False"))
    if isinstance(dtype, T.StringType):
        return c
    return c.cast("string")


def as_text(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every column as text, matched by name; NULL stays NULL."""
    names = list(columns) if columns is not None else df.columns
    return df.select(*[_text(F.col(n), df.schema[n].dataType).alias(n) for n in names])


def upsert(
    target: DataFrame,
    changes: DataFrame,
    *,
    key: str,
    update_cols: Sequence[str],
    mark_col: str = "updated_at",
) -> tuple[DataFrame, DataFrame]:
    """The table after applying the change rows later than its mark.

    Returns ``(new_state, taken)`` where ``taken`` is the change rows the
    load took.  Rows of ``target`` whose ``key`` text equals a change's get
    the updatable columns of the key's last change (a NULL included); other
    columns and untouched rows stay as they were, repeats included.  A key
    new to the table is inserted from its first change, updated by its
    last.  A NULL key never matches and each such change is inserted.
    Changes of one key with the same time are ordered by their text
    (:func:`~climatrail.operators.history.tie_break_key`).
    """
    cols = target.columns
    mark = change_mark(target, mark_col)
    taken = extract_after(changes.select(*cols), mark_col, mark)
    order = F.struct(to_timestamp_ntz(mark_col).alias("t"), tie_break_key(cols).alias("h"))

    keyed = taken.where(F.col(key).isNotNull())
    per_key = keyed.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in update_cols]), order).alias("_last"),
        F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_first"),
    )
    # Per-key summaries are as large as the number of changed keys, far below the table:
    # broadcast when their count allows, and test presence only for changed keys.
    last = bounded_broadcast(per_key.select(key, "_last"))
    landed_keys = (
        target.select(key).join(last.select(key), key, "inner").distinct().withColumn("_hit", F.lit(True))
    )

    updated = target.join(last, key, "left").select(
        *[
            F.when(F.col("_last").isNotNull(), F.col(f"_last.{c}")).otherwise(F.col(c)).alias(c)
            if c in update_cols
            else F.col(c)
            for c in cols
        ]
    )
    fresh = per_key.join(landed_keys, key, "left").where(F.col("_hit").isNull()).select(
        *[F.col(f"_last.{c}").alias(c) if c in update_cols else F.col(f"_first.{c}").alias(c) for c in cols]
    )
    unkeyed = taken.where(F.col(key).isNull())
    return updated.unionByName(fresh).unionByName(unkeyed), taken


def missing_rows(source: DataFrame, landed: DataFrame, arrival: str = "reception_time") -> DataFrame:
    """Per arrival day, the rows of a typed source and how many of them the landed text lacks.

    Rows are compared as the source's types, NULL and NaN equal to themselves;
    a row that the source repeats must have landed as often.  Equal rows arrived
    at the same time, so landed rows older than the whole source are not compared.
    """
    typed = landed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in source.schema])
    oldest = source.agg(F.min(arrival).alias("t")).first()["t"]
    if oldest is not None:
        typed = typed.where(F.col(arrival).isNull() | (F.col(arrival) >= ntz_literal(oldest)))
    both = source.withColumn("_from_source", F.lit(True)).unionByName(typed.withColumn("_from_source", F.lit(False)))
    rows = both.groupBy(*source.columns).agg(
        F.count_if("_from_source").alias("_s"), F.count_if(~F.col("_from_source")).alias("_l")
    )
    return rows.where("_s > 0").groupBy(F.to_date(arrival).alias("arrival_day")).agg(
        F.sum("_s").alias("source_rows"), F.sum(F.greatest(F.col("_s") - F.col("_l"), F.lit(0))).alias("missing_rows")
    )
