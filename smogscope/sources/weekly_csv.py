"""Weekly means as headerless comma-separated text: ``county,week,year,mean``.

The week is written with two digits and the mean with Spark's string cast,
whose text always reads back to the same double, so a write followed by a
read loses nothing.  Used to hand weekly means between jobs as plain files
and to cut a long lineage at a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smogscope.functions.formatting import two_digit

# Column order of the files.
WEEKLY_CSV_SCHEMA = T.StructType([
    T.StructField("county", T.StringType()),
    T.StructField("week", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("mean_aqi", T.DoubleType()),
])


def write_weekly_csv(weekly: DataFrame, path: str) -> None:
    """Write county, year, week, mean_aqi rows as ``county,WW,year,mean`` lines, replacing earlier output."""
    line = F.concat_ws(",", "county", two_digit("week"), F.col("year").cast("string"),
                       F.col("mean_aqi").cast("string"))
    weekly.select(line.alias("value")).write.mode("overwrite").text(path)


def read_weekly_csv(spark: SparkSession, path: str) -> DataFrame:
    """county, year, week, mean_aqi read back with the declared schema."""
    return (
        spark.read.schema(WEEKLY_CSV_SCHEMA)
        .option("header", "false").option("quote", "").option("escape", "")
        .option("mode", "FAILFAST")
        .csv(path)
        .select(F.coalesce("county", F.lit("")).alias("county"), "year", "week", "mean_aqi")
    )
