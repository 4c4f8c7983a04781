"""Parquet tables with atomic appends and replaces on a shared filesystem.

Plain Parquet cannot be updated in place, and a reader must never see half
of a write.  Two layouts give that with nothing but Spark writes and
directory renames:

* **Append tables** (landed readings and heartbeats) hold one directory per
  load, ``load=<id>``.  A load is written to a hidden staging directory
  (Spark's file listing skips names starting with ``_``) and renamed into
  place in one step.  A load id that is already present is not written
  again, so a replayed micro-batch or a rerun after a stop adds nothing.
* **Replace tables** (sites, devices, histories) hold one directory per
  state, ``version=<n>``; readers take the highest committed version.  The
  next state is computed as a DataFrame, written to staging, and renamed to
  the next version, so readers switch from the old state to the new one at
  once.

Day-partitioned facts use Spark's dynamic partition overwrite instead
(:func:`overwrite_partitions`).
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LOAD = "load"
_VERSION = "version"
_SUMMARY = "_summary"
BOOTSTRAP_LOAD = "0-bootstrap"


class TableStore:
    """Tables kept under one root folder, e.g. ``<warehouse>/raw``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- paths ---------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def path_exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def _children(self, path: str, prefix: str) -> list[str]:
        if not self.path_exists(path):
            return []
        out = []
        for st in self._fs.listStatus(self._Path(path)):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith(prefix):
                out.append(name)
        return sorted(out)

    def _staging(self, name: str) -> str:
        return f"{self.path(name)}/_staging-{uuid.uuid4().hex}"

    def _commit(self, staging: str, final: str) -> bool:
        """Rename ``staging`` to ``final``; False if ``final`` already exists."""
        if self.path_exists(final):
            self._fs.delete(self._Path(staging), True)
            return False
        ok = bool(self._fs.rename(self._Path(staging), self._Path(final)))
        if not ok:
            self._fs.delete(self._Path(staging), True)
        return ok

    # -- append tables ------------------------------------------------
    def exists(self, name: str) -> bool:
        return bool(self._children(self.path(name), f"{_LOAD}=")) or bool(
            self._children(self.path(name), f"{_VERSION}=")
        )

    def has_load(self, name: str, load_id: str) -> bool:
        return self.path_exists(f"{self.path(name)}/{_LOAD}={load_id}")

    def append(
        self,
        name: str,
        df: DataFrame,
        load_id: str,
        partition_by: str | None = None,
        summary: Column | None = None,
    ) -> int | None:
        """Atomically add ``df`` as load ``load_id``; returns its row count.

        Returns None when the load already exists or has no rows (an empty
        load is discarded, not committed).  Within the load, rows may be
        partitioned by a column of ``df`` (such as the event day) so readers
        can prune by it.  ``summary`` is an aggregate expression (such as the
        latest arrival time) whose value is kept as text in the load's hidden
        ``_summary`` file, committed with it.  Row count and summary are
        observed while writing, so the load is never read back.
        """
        final = f"{self.path(name)}/{_LOAD}={load_id}"
        if self.path_exists(final):
            return None
        staging = self._staging(name)
        obs = Observation(f"load-{uuid.uuid4().hex}")
        metrics = [F.count(F.lit(1)).alias("rows")]
        if summary is not None:
            metrics.append(summary.alias("summary"))
        if partition_by:
            df = by_partition(df, partition_by)
        writer = df.observe(obs, *metrics).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(staging)
        observed = obs.get
        rows = int(observed["rows"])
        if rows == 0 and load_id != BOOTSTRAP_LOAD:
            self._fs.delete(self._Path(staging), True)
            return None
        if summary is not None:
            value = observed.get("summary")
            text = "" if value is None else (
                value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
            )
            self.write_text(f"{staging}/{_SUMMARY}", text)
        return rows if self._commit(staging, final) else None

    def loads(self, name: str) -> list[str]:
        """Ids of an append table's committed loads."""
        return [d.split("=", 1)[1] for d in self._children(self.path(name), f"{_LOAD}=")]

    def load_summaries(self, name: str) -> dict[str, str | None]:
        """Each committed load's summary text (None where a load has none)."""
        out = {}
        for load_id in self.loads(name):
            f = f"{self.path(name)}/{_LOAD}={load_id}/{_SUMMARY}"
            out[load_id] = self.read_text(f) if self.path_exists(f) else None
        return out

    def write_text(self, path: str, text: str) -> None:
        out = self._fs.create(self._Path(path), True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return str(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read_appended(
        self, name: str, schema: T.StructType, partition_fields: tuple[T.StructField, ...] = ()
    ) -> DataFrame:
        """All committed loads of an append table, with the declared columns.

        ``partition_fields`` are kept after the declared columns so callers
        can filter on them (partition pruning).
        """
        full = T.StructType(
            list(schema.fields) + [T.StructField(_LOAD, T.StringType(), True), *partition_fields]
        )
        df = self.spark.read.schema(full).option("basePath", self.path(name)).parquet(
            self.path(name)
        )
        return df.select(*schema.fieldNames(), *[f.name for f in partition_fields])

    # -- replace tables ------------------------------------------------
    def versions(self, name: str) -> list[int]:
        """Committed version numbers of a replace table, ascending."""
        return sorted(int(d.split("=", 1)[1]) for d in self._children(self.path(name), f"{_VERSION}="))

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None) -> int:
        """Write ``df`` as the next state of ``name``; returns its version number."""
        versions = self.versions(name)
        nxt = (versions[-1] + 1) if versions else 0
        staging = self._staging(name)
        writer = (by_partition(df, partition_by) if partition_by else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(staging)
        final = f"{self.path(name)}/{_VERSION}={nxt:010d}"
        if not self._commit(staging, final):
            raise RuntimeError(f"concurrent replace of table {name}")
        return nxt

    def current_path(self, name: str) -> str | None:
        versions = self.versions(name)
        return f"{self.path(name)}/{_VERSION}={versions[-1]:010d}" if versions else None

    def make_marker(self, path: str) -> None:
        """Create an empty marker folder (for example a finished-step flag)."""
        self._fs.mkdirs(self._Path(path))

    def write_text_once(self, path: str, text: str) -> str:
        """Write a small text file unless it exists; returns the file's text either way.

        The text goes to a hidden file first and is renamed into place, so a
        stop never leaves a partial file behind.
        """
        if not self.path_exists(path):
            tmp = f"{path}._tmp-{uuid.uuid4().hex}"
            self.write_text(tmp, text)
            if not self._fs.rename(self._Path(tmp), self._Path(path)):
                self._fs.delete(self._Path(tmp), False)
        return self.read_text(path)

    def read_current(self, name: str, schema: T.StructType) -> DataFrame:
        versions = self.versions(name)
        if not versions:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            f"{self.path(name)}/{_VERSION}={versions[-1]:010d}"
        )


def by_partition(df: DataFrame, column: str) -> DataFrame:
    """Rows of one partition folder together, so each gets few files; large ones are split among tasks."""
    return df.hint("rebalance", F.col(column))


def overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace exactly the ``partition_col`` partitions present in ``df``."""
    (
        by_partition(df, partition_col).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(path)
    )
