"""Line-numbered text files and single-file text reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """``value``: one row per line of the given text files or folders.

    Only LF ends a line, so a carriage return stays part of its line's text.
    """
    return spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n")


def write_text_files(lines: DataFrame, path: str, file_col: str = "path", order_col: str = "line_no",
                     text_col: str = "value") -> None:
    """Write ``text_col`` as text, one folder per ``file_col`` value, lines in ``order_col`` order.

    Rows are range-partitioned on (file, line), so a very large file is
    split over several tasks: its folder then holds several part files
    whose names follow the line order.  Earlier output at ``path`` is
    replaced.
    """
    (lines.repartitionByRange(file_col, order_col).sortWithinPartitions(file_col, order_col)
     .select(file_col, text_col).write.mode("overwrite").partitionBy(file_col).text(path))


def read_lines(spark: SparkSession, paths: str | Sequence[str], text_col: str = "line") -> DataFrame:
    """path, line_no (from 1), <text_col>: every line of the given text files.

    Files are split into blocks like any other text input, so a large file
    is read by many tasks.  A line's number is the number of lines in the
    earlier blocks of its file (a running sum over per-block counts, ordered
    by the block's byte offset) plus its index within its block.  Only LF
    ends a line: a final newline does not make an extra empty line, and
    carriage returns are kept (the parsers decide what a trailing CR means).
    """
    raw = spark.read.text(paths if isinstance(paths, str) else list(paths), lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias(text_col),
    )
    blocks = raw.groupBy("path", "block").agg(F.count(F.lit(1)).alias("n"), F.min("_id").alias("first_id"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    line_no = F.col("before") + F.col("_id") - F.col("first_id") + 1
    return raw.join(blocks, ["path", "block"]).select("path", line_no.cast("bigint").alias("line_no"), text_col)


def write_lines(lines: DataFrame, path: str, order_col: str = "line_no", text_col: str = "line") -> None:
    """Write ``text_col`` in ``order_col`` order to one text file, replacing earlier output.

    Meant for reports, which are small: the rows are sorted and written by a
    single task.
    """
    (lines.select(order_col, text_col).repartition(1).sortWithinPartitions(order_col)
     .select(text_col).write.mode("overwrite").text(path))


def write_sorted_lines(lines: DataFrame, path: str, order_col: str, text_col: str = "line") -> None:
    """Write ``text_col`` sorted by ``order_col`` as ordered part files, replacing earlier output.

    The sort is range-partitioned, so part-00000 holds the first lines,
    part-00001 the next, and so on; large outputs stay parallel.
    """
    lines.orderBy(order_col).select(text_col).write.mode("overwrite").text(path)
