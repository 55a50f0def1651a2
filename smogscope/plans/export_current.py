"""The current-record table of the monitoring exports, maintained by upserts.

The table is a :class:`~smogscope.sources.versioned.VersionedTable`: an
upsert reads the latest version, merges the batch into it by ``oid`` and
writes the next version.  Because the merge is idempotent and order-free,
re-running an upsert over batches already applied leaves the rows unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogscope.operators.merge import CURRENT_SCHEMA, current_view, export_records, merge_latest
from smogscope.sources.versioned import VersionedTable


def current_table(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, CURRENT_SCHEMA)


def upsert_export(spark: SparkSession, path: str, batch: DataFrame) -> int:
    """Merge one batch of raw export rows into the table at ``path``; returns the new version."""
    table = current_table(spark, path)
    version = table.latest_version() or 0
    merged = merge_latest(table.read_version(version), export_records(batch))
    table.write_version(merged, version + 1)
    return version + 1


def read_current(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """Version ``version`` (by default the latest) of the table at ``path``, in its published columns."""
    table = current_table(spark, path)
    return current_view(table.read_version(version) if version else table.read())
