"""Keyed "latest version wins" merges of export records.

A current-record table holds one row per ``oid`` plus ``seen``, the set of
export times already applied for that record.  Merging a batch unions it
with the table, shuffles once by ``oid`` and keeps, per record, the row with
the greatest ``exported_at`` and the union of the ``seen`` sets.  Both are
idempotent and order-free, so applying batches in any order, or applying one
twice, gives the same table; a record that arrives after a newer version of
itself changes nothing.  Per record the work is bounded by its number of
versions, so no group can grow with the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogscope.functions.parsing import parse_long

RECORD_COLUMNS = [
    "oid", "county", "aqi", "epoch_ms", "defining_parameter", "site_code", "state", "exported_at",
]

# The stored current-record table: the record columns plus the applied export times.
CURRENT_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("county", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("epoch_ms", T.LongType()),
    T.StructField("defining_parameter", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("seen", T.ArrayType(T.TimestampType())),
])


def export_records(raw: DataFrame) -> DataFrame:
    """Export rows in the current-record shape: county = gisjoin, epoch_ms parsed or NULL."""
    return raw.select(
        "oid",
        F.col("gisjoin").alias("county"),
        "aqi",
        parse_long(F.col("epoch_time").getField("$numberLong")).alias("epoch_ms"),
        "defining_parameter", "site_code", "state", "exported_at",
        F.array("exported_at").alias("seen"),
    )


def merge_latest(*frames: DataFrame) -> DataFrame:
    """Merge current-record frames (CURRENT_SCHEMA) into one row per oid.

    The newest row is the greatest (exported_at, other columns) struct, so
    even two different rows with one export time would resolve the same way
    on every run.  Both aggregates combine map-side into buffers bounded by
    a record's distinct versions (``collect_set`` drops copies as it goes),
    so a record loaded many times over costs one partial row per task.
    """
    rows = reduce(DataFrame.unionByName, frames)
    newest_first = ["exported_at"] + [c for c in RECORD_COLUMNS[1:] if c != "exported_at"]
    merged = rows.groupBy("oid").agg(
        F.max(F.struct(*newest_first)).alias("r"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen")))).alias("seen"),
    )
    return merged.select("oid", *[F.col(f"r.{c}").alias(c) for c in RECORD_COLUMNS[1:]], "seen")


def current_view(current: DataFrame) -> DataFrame:
    """The published columns: the record plus ``versions``, its number of distinct export times."""
    return current.select(*RECORD_COLUMNS, F.size("seen").cast("bigint").alias("versions"))


def latest_records(raw: DataFrame) -> DataFrame:
    """One current row per oid of a whole export table (the latest export wins)."""
    return current_view(merge_latest(export_records(raw)))
