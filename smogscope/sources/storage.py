"""Stored intermediate results, and small questions to the storage that holds the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from smogscope.session import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to a new folder under the shared checkpoint folder and read back.

    Use it for a result that is expensive and read more than once: every
    executor can read the files again after another one was lost, and no
    task repeats the work that made them.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """The paths that match a glob pattern, hidden files included; none if the folder is missing."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(sc._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]
