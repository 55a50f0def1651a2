"""Top-k selection and ordinal ranks.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task
keeps its own k best rows and only those reach the final merge, so a top-k
never sorts or moves the whole input.  Ranks are numbered after the limit,
over at most k rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.session import checkpoint_root


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (fewer if there are fewer rows)."""
    return df.orderBy(*order).limit(k)


def with_rank(top: DataFrame, order: Sequence[Column], start: int = 1, name: str = "rank") -> DataFrame:
    """Number the rows of a small, already limited frame in ``order`` from ``start``.

    Ties get different numbers, following ``order``.
    """
    w = Window.orderBy(*order)
    return top.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def ranked_top_k(df: DataFrame, order: Sequence[Column], k: int, start: int = 1,
                 name: str = "rank") -> DataFrame:
    """:func:`top_k` followed by :func:`with_rank`."""
    return with_rank(top_k(df, order, k), order, start=start, name=name)


def number_rows(df: DataFrame, order: Sequence[Column], name: str = "line_no", start: int = 1) -> DataFrame:
    """Number all rows in ``order`` from ``start`` without moving them into one partition.

    The rows are range-partitioned and sorted (``orderBy``); a small job then
    counts the rows of each sorted partition, and a row's number is the
    count of rows in earlier partitions plus its index in its own partition
    (the low 33 bits of ``monotonically_increasing_id``).  Only one count per
    partition reaches the driver.  The sorted frame is checkpointed so that
    the counts and the numbering see the same partitions.  ``order`` must be
    a total order for the numbers to be repeatable.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, running = [], start
    for part, count in counts:
        offsets += [F.lit(part), F.lit(running)]
        running += count
    offset = F.element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(start)
    number = offset + F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))
    return tagged.withColumn(name, number.cast("int")).drop("_part", "_id")
