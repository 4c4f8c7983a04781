"""The landing layer as stored tables: bootstrap, incremental appends and upserts.

Event tables are append tables whose loads are partitioned by event day
(derived with ``try_cast`` so text that will not parse still lands, under
a NULL day), which lets day refreshes read only the days they touch.
Entity tables are replace tables.  Every write is atomic (see
:mod:`climatrail.sources.store`), and every load reads its mark from the
target, so a stopped run is completed by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from climatrail.functions.casts import to_timestamp_ntz
from climatrail.operators.history import MARK_FLOOR, change_mark
from climatrail.operators.ingest import as_text, extract_after, upsert
from climatrail.plans.warehouse import DEVICE_UPDATABLE, SITE_UPDATABLE
from climatrail.sources.schemas import MARK_COLUMNS, RAW_SCHEMAS
from climatrail.sources.store import BOOTSTRAP_LOAD, TableStore
from climatrail.sources.tables import read_landed

EVENT_TABLES = ("raw_sensor_data", "raw_device_heartbeats")
ENTITY_TABLES = {
    "raw_sites": ("site_ref", SITE_UPDATABLE),
    "raw_devices": ("device_mac_addr", DEVICE_UPDATABLE),
}
RAW_TABLES = ("raw_sites", "raw_devices", "raw_sensor_data", "raw_device_heartbeats")
EVENT_DAY = T.StructField("event_day", T.DateType(), True)


def with_event_day(df: DataFrame) -> DataFrame:
    """Add the event day derived from the time text (NULL when it does not parse)."""
    return df.withColumn("event_day", F.to_date(F.col("time").try_cast("timestamp_ntz")))


def load_id_for(mark: dt.datetime) -> str:
    """Loads are named by the mark they start after, so a rerun of the same load collides."""
    return "after-" + mark.strftime("%Y%m%dT%H%M%S%f")


class RawLayer:
    """The four raw tables kept in a :class:`TableStore` under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = TableStore(spark, root)

    # -- tables ------------------------------------------------------------
    def bootstrap(self) -> list[str]:
        """Create missing raw tables empty; existing tables are never replaced."""
        made = []
        for name in RAW_TABLES:
            if self.exists(name):
                continue
            empty = self.spark.createDataFrame([], self._schema(name))
            if name in EVENT_TABLES:
                # Same layout as every later load: partitioned by event day inside the load.
                self.store.append(name, with_event_day(empty), BOOTSTRAP_LOAD, partition_by="event_day",
                                  summary=self._mark_of(name))
            else:
                self.store.replace(name, empty)
            made.append(name)
        return made

    def exists(self, name: str) -> bool:
        return self.store.exists(name) or self.store.path_exists(self._landed_note(name))

    def _landed_note(self, name: str) -> str:
        return f"{self.store.path(name)}/_landed"

    def _landed(self, name: str) -> tuple[dt.datetime, str] | None:
        """Mark and folder of events that were landed before and are read in place."""
        note = self._landed_note(name)
        if not self.store.path_exists(note):
            return None
        mark, folder = self.store.read_text(note).split("\n", 1)
        return dt.datetime.fromisoformat(mark), folder

    def adopt(self, folder: str, names: Iterable[str] = RAW_TABLES, *, by_day: bool = False) -> None:
        """Take landed files as the initial state of tables that do not exist yet.

        Landed events are not copied: the table notes their folder and reads
        them there, and later loads add only their own rows.  With ``by_day``
        they are rewritten once by event day, which pays where single days
        are refreshed again and again.
        """
        for name in names:
            if self.exists(name):
                continue
            df = read_landed(self.spark, folder, name)
            if name in EVENT_TABLES and not by_day:
                mark = change_mark(df, MARK_COLUMNS[name])
                self.store.write_text_once(self._landed_note(name), f"{mark.isoformat(sep=' ')}\n{folder}")
            elif name in EVENT_TABLES:
                self.store.append(name, with_event_day(df), "0-landed", partition_by="event_day",
                                  summary=self._mark_of(name))
            else:
                self.store.replace(name, df)

    @staticmethod
    def _mark_of(name: str) -> F.Column:
        """Summary of a load: its latest arrival time (recorded as text, '' when none)."""
        return F.max(to_timestamp_ntz(MARK_COLUMNS[name]))

    def mark(self, name: str) -> dt.datetime:
        """The table's mark: latest arrival time landed (1900-01-01 if none).

        For append tables it is the latest of the per-load marks recorded at
        commit, so no load scans the table; loads without a recorded mark
        are scanned.
        """
        if name not in EVENT_TABLES:
            return change_mark(self.table(name), MARK_COLUMNS[name])
        landed = self._landed(name)
        marks, unknown = [] if landed is None else [landed[0]], []
        for load_id, text in self.store.load_summaries(name).items():
            if text is None:
                unknown.append(load_id)
            elif text:
                marks.append(dt.datetime.fromisoformat(text))
        for load_id in unknown:
            marks.append(change_mark(self.load(name, load_id), MARK_COLUMNS[name]))
        return max(marks, default=MARK_FLOOR)

    def _schema(self, name: str) -> T.StructType:
        return RAW_SCHEMAS[name]

    def table(self, name: str) -> DataFrame:
        if name in EVENT_TABLES:
            loads, landed = self.store.read_appended(name, self._schema(name)), self._landed(name)
            return loads if landed is None else read_landed(self.spark, landed[1], name).unionByName(loads)
        return self.store.read_current(name, self._schema(name))

    def table_version(self, name: str, version: int) -> DataFrame:
        """An earlier state of an entity table (kept until cleaned up)."""
        return self.spark.read.schema(self._schema(name)).parquet(
            f"{self.store.path(name)}/version={version:010d}"
        )

    def current_version(self, name: str) -> int | None:
        versions = self.store.versions(name)
        return versions[-1] if versions else None

    def events_on_days(self, name: str, days: list[dt.date]) -> DataFrame:
        """Landed events of the given event days only (partition pruning)."""
        df, landed = self.store.read_appended(name, self._schema(name), (EVENT_DAY,)), self._landed(name)
        if landed is not None:
            df = with_event_day(read_landed(self.spark, landed[1], name)).unionByName(df)
        return df.where(F.col("event_day").isin(days)).drop("event_day")

    def loads(self, name: str) -> list[str]:
        """Ids of the loads committed to an event table."""
        return self.store.loads(name)

    def load(self, name: str, load_id: str) -> DataFrame:
        return self.spark.read.schema(self._schema(name)).parquet(
            f"{self.store.path(name)}/load={load_id}"
        )

    # -- loads ---------------------------------------------------------------
    def append_events(self, name: str, source: DataFrame, load_id: str | None = None) -> tuple[int, str | None]:
        """Append source rows that arrived after the table's mark; returns (rows, load id).

        An empty extract writes nothing.  ``load_id`` defaults to one derived
        from the mark, so rerunning a load that already committed is a no-op.
        """
        mark_col = MARK_COLUMNS[name]
        mark = self.mark(name)
        landed = as_text(extract_after(source, mark_col, mark), self._schema(name).fieldNames())
        return self.append_text(name, landed, load_id or load_id_for(mark))

    def append_text(self, name: str, landed: DataFrame, load_id: str) -> tuple[int, str | None]:
        """Commit ``landed`` as one load; (0, None) if it exists already or is empty."""
        rows = self.store.append(name, with_event_day(landed), load_id, partition_by="event_day",
                                 summary=self._mark_of(name))
        return (0, None) if rows is None else (rows, load_id)

    def upsert_entities(self, name: str, changes: DataFrame) -> int:
        """Upsert change rows later than the table's mark; returns rows taken."""
        key, update_cols = ENTITY_TABLES[name]
        new_state, taken = upsert(self.table(name), changes, key=key, update_cols=update_cols)
        n = taken.count()
        if n:
            self.store.replace(name, new_state)
        return n


INGEST_REPORT = "table_name string, rows_loaded bigint, rows_after bigint"
LOAD_SOURCES = {
    "raw_sensor_data": "sensor_data_arrivals",
    "raw_device_heartbeats": "heartbeat_arrivals",
    "raw_sites": "site_changes",
    "raw_devices": "device_changes",
}


def ingest_daily(raw: RawLayer, sources: dict[str, DataFrame], only: Iterable[str] | None = None) -> DataFrame:
    """Bootstrap, run the four independent loads, and report rows loaded and after.

    ``only`` restricts the run to some raw tables (the others load 0 rows).
    """
    raw.bootstrap()
    selected = set(RAW_TABLES if only is None else only)
    loaded = {}
    for name in RAW_TABLES:
        if name not in selected:
            loaded[name] = 0
        elif name in EVENT_TABLES:
            loaded[name] = raw.append_events(name, sources[LOAD_SOURCES[name]])[0]
        else:
            loaded[name] = raw.upsert_entities(name, sources[LOAD_SOURCES[name]])
    rows = [(n, int(loaded[n]), int(raw.table(n).count())) for n in RAW_TABLES]
    return raw.spark.createDataFrame(rows, INGEST_REPORT)
