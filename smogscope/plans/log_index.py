"""A search index of the station logs: the files and lines that hold a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.functions.text import token_array
from smogscope.plans.words import TOKENIZE_SQL

INDEX_SCHEMA = "word string, path string, n bigint, line_nos array<bigint>"

#: Text for one task: its words take about 30 times as many bytes while they are gathered.
TASK_CHARS = 4 << 20


def log_index(lines: DataFrame, tasks: int | None = None) -> DataFrame:
    """word, path, n, line_nos: how often each file holds a word, and the lines that do, ascending and each once.

    The words of a file are gathered by ``tasks`` tasks, by default one for every ``TASK_CHARS`` characters of text.
    """
    found = lines.select(F.explode(token_array("value")).alias("word"), "path", "line_no")
    by_line = found.repartition(tasks or count_tasks(lines), "word", "path").groupBy("word", "path", "line_no").agg(F.count("*").alias("n"))
    return by_line.groupBy("word", "path").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))


def count_tasks(lines: DataFrame) -> int:
    """How many tasks should share the work, so that each needs the same memory however much text there is."""
    return 1 + (lines.agg(F.sum(F.length("value"))).first()[0] or 0) // TASK_CHARS


def write_index(lines: DataFrame, path: str) -> DataFrame:
    """Write the index to the new folder ``path``, in the order of its words, and return it as written."""
    tasks = count_tasks(lines)
    log_index(lines, tasks).repartitionByRange(tasks, "word", "path").sortWithinPartitions("word", "path").write.parquet(path)
    return read_index(lines.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path)


def find_word(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The files and lines that hold ``word``.  The index is sorted, so Parquet skips the row groups without it."""
    return read_index(spark, path).where(F.col("word") == F.lit(word))


# --- the same result in SQL (DuckDB) -------------------------------------------------

LOG_INDEX_SQL = f"SELECT word, path, count(*) AS n, list_sort(list(DISTINCT line_no)) AS line_nos FROM ({TOKENIZE_SQL}) GROUP BY word, path"
