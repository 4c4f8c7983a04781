"""Warehouse relations that analysts read by name, one schema for each layer.

Tables stay where the jobs wrote them; the catalog only points there, so
publishing copies nothing.  A reader of ``marts.dim_sites`` sees the state that
was published last.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


class LayerCatalog:
    """Schemas, tables and views in the session's catalog; ``root`` holds the schemas' own (empty) folders."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _name(self, layer: str, name: str) -> str:
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{layer}` LOCATION '{self.root}/{layer}'")
        return f"`{layer}`.`{name}`"

    def table(self, layer: str, name: str, path: str, schema: T.StructType, partition_by: str | None = None) -> None:
        """Point ``layer.name`` at the Parquet files under ``path``; files it pointed at before stay."""
        full = self._name(layer, name)
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.sql(f"CREATE TABLE {full} ({columns}) USING parquet "
                       + (f"PARTITIONED BY (`{partition_by}`) " if partition_by else "") + f"LOCATION '{path}'")
        if partition_by:
            self.spark.catalog.recoverPartitions(full)

    def view(self, layer: str, name: str, statement: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._name(layer, name)} AS {statement}")
