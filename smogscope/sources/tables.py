"""Declared schemas of the input tables and readers for a folder of them.

A data folder holds one Parquet table per name (``<dir>/<name>.parquet``).
Every reader passes an explicit schema, so nothing is inferred and a table
whose columns drift fails loudly instead of changing the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One AQI reading: county id, index value, epoch milliseconds (UTC).
READINGS_SCHEMA = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("epoch_ms", T.LongType()),
])

# One record of a monitoring export, as the nested export files hold it.
EXPORT_SCHEMA = T.StructType([
    T.StructField("oid", T.StringType()),
    T.StructField("gisjoin", T.StringType()),
    T.StructField("aqi", T.IntegerType()),
    T.StructField("epoch_time", T.StructType([T.StructField("$numberLong", T.StringType())])),
    T.StructField("defining_parameter", T.StringType()),
    T.StructField("site_code", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
])

# One line of a headerless readings CSV file.
READING_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# One line of a free-text station log file.
NOTE_LINES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    "readings": READINGS_SCHEMA,
    "aqi_export": EXPORT_SCHEMA,
    "reading_lines": READING_LINES_SCHEMA,
    "note_lines": NOTE_LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "readings")


def read_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aqi_export")


def read_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "reading_lines")


def read_note_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "note_lines")
