"""An index that joins intervals of days with daily facts without comparing all pairs.

Facts are added up for blocks of 1, 8, 64, ... days.  An interval is cut into the largest blocks
that fit into it, so even one of many years meets few rows of each series, and every day in it
is counted exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FAN = 8
LEVELS = 5  # the largest blocks have 4,096 days


def day_blocks(daily: DataFrame, keys: Sequence[str], day: str, aggregates: Sequence[Column]) -> DataFrame:
    """``daily`` added up for blocks of days: ``keys``, ``level``, ``block`` and the ``aggregates``.

    ``day`` is a day number.  The aggregates must not depend on how the days are divided (sums, greatest values).
    """
    sizes = F.array(*[F.lit(FAN ** level) for level in range(LEVELS)])
    return (
        daily.select("*", F.posexplode(sizes).alias("level", "_size"))
        .groupBy(*keys, "level", F.floor(F.col(day) / F.col("_size")).alias("block")).agg(*aggregates)
    )


def covering_blocks(first: Column, last: Column) -> Column:
    """The blocks that make up the days from ``first`` to ``last``: an array of structs ``level``, ``block``."""
    inside = lambda level: (F.ceil(first / F.lit(FAN ** level)), F.floor((last + 1) / F.lit(FAN ** level)))
    run = lambda begin, end: F.when(begin < end, F.sequence(begin, end - 1)).otherwise(F.array().cast("array<bigint>"))
    found = []
    for level in range(LEVELS):
        begin, end = inside(level)
        blocks = run(begin, end)
        if level + 1 < LEVELS:
            upper, after = (bound * F.lit(FAN) for bound in inside(level + 1))
            blocks = F.when(upper < after, F.concat(run(begin, upper), run(after, end))).otherwise(blocks)
        found.append(F.arrays_zip(F.array_repeat(F.lit(level), F.size(blocks)).alias("level"), blocks.alias("block")))
    return F.concat(*found)
