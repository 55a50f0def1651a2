"""Readings as headerless, unquoted CSV text: ``county,aqi,epoch_ms`` per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.sources.tables import READINGS_SCHEMA


def write_readings_csv(readings: DataFrame, path: str) -> None:
    """Write one ``county,aqi,epoch_ms`` line per row, replacing earlier output at ``path``.

    The lines are written with the text writer: the CSV writer would trim
    spaces and quote some values, while these lines keep every county id as
    it is.  The output is a folder of part files.
    """
    line = F.concat_ws(",", F.col("county"), F.col("aqi").cast("string"), F.col("epoch_ms").cast("string"))
    readings.select(line.alias("value")).write.mode("overwrite").text(path)


def read_readings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headerless readings CSV with the declared schema (quotes are ordinary characters)."""
    return (
        spark.read.schema(READINGS_SCHEMA)
        .option("header", "false")
        .option("quote", "")
        .option("escape", "")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "FAILFAST")
        .csv(path)
        .withColumn("county", F.coalesce("county", F.lit("")))  # the reader takes an empty field for NULL
    )
