"""Raw monitoring export files: one JSON array of records per file (one file per state).

The files name the county ``GISJOIN``.  They come in two layouts:

* any JSON array: Spark cannot split such a file, so one task reads it whole;
* one record per line (``[`` and ``]`` may stand beside the first and last record or on lines of
  their own): large files are split like text.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogscope.sources.tables import EXPORT_SCHEMA

COUNTY_FIELD = "GISJOIN"
FILE_SCHEMA = T.StructType([
    T.StructField(COUNTY_FIELD if f.name == "gisjoin" else f.name, f.dataType) for f in EXPORT_SCHEMA])


def read_export_json(spark: SparkSession, paths: str | Sequence[str], record_per_line: bool = False) -> DataFrame:
    """Every record of the given export files or folders, duplicates kept (UNION ALL).

    Malformed JSON fails the read instead of yielding half-empty rows.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    if record_per_line:
        record = F.regexp_replace(F.trim("value"), r"^\[\s*|^,\s*|\s*,$|\s*\]$", "")
        record = F.regexp_replace(record, r",$", "")
        raw = (
            spark.read.text(paths).select(record.alias("record")).where("record not in ('', '[', ']')")
            .select(F.from_json("record", FILE_SCHEMA, {"mode": "FAILFAST"}).alias("r")).select("r.*")
        )
    else:
        raw = spark.read.schema(FILE_SCHEMA).option("multiLine", "true").option("mode", "FAILFAST").json(paths)
    return raw.withColumnRenamed(COUNTY_FIELD, "gisjoin")


def union_all(*frames: DataFrame) -> DataFrame:
    """Concatenate frames with the same columns by name, keeping repeated rows."""
    return reduce(DataFrame.unionByName, frames)
