"""Exact deduplication by radix partitioning, most significant bytes first.

Texts are split into groups by their first bytes, each group by the bytes that follow, and so on.
A group is settled when it holds a single text, or when its texts have ended: then they are
equal, byte by byte, without any digest.  Each round takes more bytes than the one before, so long
copies need few rounds, and only texts that still share a group are carried into the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.sources.storage import saved


def normalised(text: Column) -> Column:
    """``text`` with one space for each run of ASCII white space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """``rows`` with the next ``width`` bytes of ``rest`` moved to ``head``."""
    rest = F.col("rest")
    return rows.withColumns({"head": F.substring(rest, 1, width), "rest": F.substring(rest, width + 1, 2**31 - 1)})


def equal_texts(docs: DataFrame, text: Column, width: int = 64, growth: int = 8) -> DataFrame:
    """The groups of equal ``text`` among the rows of ``docs`` (``doc_id``).

    Returns, for every row, ``doc_id``, ``text_sha256`` (lowercase hex, for reference only), ``group_size``,
    ``keep_id`` (the smallest id of the group) and ``kept``, true for one row of each group: that
    with the smallest id, or one of them if rows repeat an id.  Null ids come last; a null text equals an empty one.

    The first round splits by ``width`` bytes, every further one by ``growth`` times as many as before.  Groups are counted
    with partial sums in each task.  A group of many copies is joined with one row by sorting, so adaptive execution can divide it.
    """
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.lit(0).cast("long").alias("group"), text.alias("text"))
    rows = rows.select("doc_id", "row", "group", F.sha2("text", 256).alias("text_sha256"), F.col("text").cast("binary").alias("rest"))
    rows, settled = saved(_split(rows, width), "first-bytes"), []
    own = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")
    while True:
        shared = saved(
            rows.groupBy("group", "head").agg(F.count("*").alias("size"), F.min(own).alias("first")).where("size > 1")
            .withColumn("next", F.monotonically_increasing_id()), "shared-bytes")
        done = F.col("size").isNull() | (F.octet_length("head") < width)
        width *= growth
        joined = rows.hint("merge").join(shared, ["group", "head"], "left").select(
            "doc_id", "row", "text_sha256", done.alias("done"), F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
            F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
            (F.col("size").isNull() | (F.col("first.row") == F.col("row"))).alias("kept"),
            F.col("next").alias("group"), F.when(~done, F.col("rest")).alias("rest"))
        joined = saved(_split(joined, width), "split-texts")
        settled.append(joined.where("done").select("doc_id", "text_sha256", "group_size", "keep_id", "kept"))
        rows = joined.where("not done").select("doc_id", "row", "group", "text_sha256", "head", "rest")
        if rows.isEmpty():
            break
    found = settled[0]
    for more in settled[1:]:
        found = found.union(more)
    return found
