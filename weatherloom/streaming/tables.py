"""A Parquet table that a streaming query upserts into, one version per micro-batch.

Without a transactional table format, an upsert cannot rewrite files in place safely.  Each
micro-batch therefore writes a complete new version under ``<path>/v=<batch id>`` and then appends
its id to a manifest (``<path>/_versions``).  Readers take the highest listed version.

Exactly once: ``foreachBatch`` re-runs a batch with the same id and the same rows after a
failure.  The new version is always built from the latest version *before* that id and written
with overwrite, so a re-run replaces a half-written version and produces the same content.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class VersionedTable:
    """A table made of per-batch versions; see the module docstring."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _manifest(self) -> str:
        return f"{self.path}/_versions"

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v={version:020d}"

    def latest_version(self, before: int | None = None) -> int | None:
        try:
            versions = self.spark.read.schema("version bigint").parquet(self._manifest())
        except AnalysisException:
            return None
        if before is not None:
            versions = versions.where(F.col("version") < before)
        return versions.agg(F.max("version")).first()[0]

    def read(self, before: int | None = None) -> DataFrame:
        """The latest version (optionally the latest before a batch id); empty when none."""
        version = self.latest_version(before)
        if version is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(version))

    def write(self, df: DataFrame, version: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(version))
        marker = self.spark.createDataFrame([(version,)], "version bigint")
        marker.coalesce(1).write.mode("append").parquet(self._manifest())


def replace_keys(table: VersionedTable, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: rows of the batch replace the table's rows with their keys.

    Meant for update-mode aggregations, whose batches carry the complete new value of every key
    that changed.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        previous = table.read(before=batch_id)
        kept = previous.join(batch.select(*keys).distinct(), keys, "left_anti")
        table.write(kept.unionByName(batch.select(*previous.columns)), batch_id)
    return apply


def fold_batches(table: VersionedTable,
                 combine: Callable[[DataFrame, DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function: the new version is ``combine(previous, batch)``."""
    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        table.write(combine(table.read(before=batch_id), batch), batch_id)
    return apply
