"""Structured Streaming forms of the incremental loads and day refreshes.

Arrivals are read as a file stream and processed with ``foreachBatch``:

* Each micro-batch keeps the rows that arrived after the stream's start
  mark, lands them as text as one atomic load named after the stream and the batch id, so
  a batch replayed after a restart finds its load already there and adds
  nothing.  The start mark is the target's mark when the stream first
  started; it is kept next to the checkpoint, so a restart does not move it.
* A refreshing stream then recomputes the event days the batch touched
  from every landed row of those days and replaces those day partitions.
  There is no watermark and no lateness cut-off: a reading days late still
  corrects its day, and holding no aggregate state makes replays harmless.

The last-seen stream keeps real keyed state: per MAC the latest reading
and heartbeat times, in Spark's checkpointed state store.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from climatrail.functions.casts import cut
from climatrail.operators.ingest import as_text, extract_after
from climatrail.operators.staging import MAC_LEN
from climatrail.operators.temporal import in_calendar
from climatrail.plans.raw_layer import RawLayer
from climatrail.sources.schemas import MARK_COLUMNS, RAW_SCHEMAS
from climatrail.sources.store import TableStore

BatchHook = Callable[[str, int], None]


def arrivals_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """A stream over the Parquet files of an operational source.

    ``path`` is a folder of files or a single file; a single file is read
    through a glob that matches only it, since a file stream's base path
    must otherwise be a folder.
    """
    if path.endswith(".parquet") and not any(ch in path for ch in "*?["):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def start_mark(spark: SparkSession, checkpoint: str, current: Callable[[], dt.datetime]) -> dt.datetime:
    """The mark the stream started after, fixed at its first start (``current()`` then)."""
    store = TableStore(spark, checkpoint)
    path = f"{checkpoint.rstrip('/')}_start_mark"
    if store.path_exists(path):
        return dt.datetime.fromisoformat(store.read_text(path))
    return dt.datetime.fromisoformat(store.write_text_once(path, current().isoformat(sep=" ")))


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """A name of its own for the stream of each checkpoint: batch ids restart at 0 with a new one."""
    return TableStore(spark, checkpoint).write_text_once(f"{checkpoint.rstrip('/')}_stream_id", uuid.uuid4().hex[:12])


def land_stream(
    raw: RawLayer,
    name: str,
    source: DataFrame,
    checkpoint: str,
    *,
    after_batch: BatchHook | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Land a stream of arrivals into raw table ``name``; see the module doc.

    ``after_batch(load_id, batch_id)`` runs after each batch's load is in
    place (also when a replayed batch finds it already there).
    """
    spark = raw.spark
    mark_col = MARK_COLUMNS[name]
    mark = start_mark(spark, checkpoint, lambda: raw.mark(name))
    stream = stream_id(spark, checkpoint)
    columns = RAW_SCHEMAS[name].fieldNames()

    def process(batch: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{stream}-{batch_id:012d}"
        landed = as_text(extract_after(batch, mark_col, mark), columns)
        raw.append_text(name, landed, load_id)
        if after_batch is not None and raw.store.has_load(name, load_id):
            after_batch(load_id, batch_id)

    writer = source.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- keyed last-seen state ------------------------------------------------------
LAST_SEEN = "device_mac_addr string, last_heartbeat_ts timestamp_ntz, last_reading_ts timestamp_ntz, last_reception_ts timestamp_ntz"


def _staged_times(batch: DataFrame, *, heartbeat: bool, mark: dt.datetime) -> DataFrame:
    required = ["time", "device_mac_addr"] + ([] if heartbeat else ["temperature", "humidity"])
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    rows = extract_after(batch, "reception_time", mark).where(cond).select(
        cut("device_mac_addr", MAC_LEN).alias("device_mac_addr"),
        F.col("time").alias("event_ts"),
        F.col("reception_time").alias("reception_ts"),
    ).where(in_calendar("event_ts"))
    none = F.lit(None).cast("timestamp_ntz")
    return rows.select(
        "device_mac_addr",
        (F.col("event_ts") if heartbeat else none).alias("hb"),
        (none if heartbeat else F.col("event_ts")).alias("rd"),
        "reception_ts",
    )


def last_seen_stream(
    readings: DataFrame,
    beats: DataFrame,
    reading_mark: dt.datetime,
    beat_mark: dt.datetime,
    merge: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> StreamingQuery:
    """Per-MAC latest reading and heartbeat times over both arrival streams.

    A streaming aggregation keyed by MAC (state kept in the checkpoint);
    each batch emits only the keys it changed (update mode), which
    ``merge`` folds into the last-seen table.  An older event never moves
    a key's state back.
    """
    both = _staged_times(readings, heartbeat=False, mark=reading_mark).unionByName(
        _staged_times(beats, heartbeat=True, mark=beat_mark)
    )
    state = both.groupBy("device_mac_addr").agg(
        F.max("hb").alias("last_heartbeat_ts"),
        F.max("rd").alias("last_reading_ts"),
        F.max("reception_ts").alias("last_reception_ts"),
    )
    return (
        state.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
