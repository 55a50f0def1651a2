"""Grouped means and arg-min / arg-max extremes.

Means are ``avg`` over integer AQI values: Spark sums them in double
precision, which is exact for integers, so a mean does not depend on how the
rows are partitioned.  All aggregates here are algebraic, so Spark combines
them map-side before the shuffle; a hot key costs one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.functions.calendar import us_week, utc_date


def mean_by(df: DataFrame, keys: Sequence[str | Column], value: str = "aqi") -> DataFrame:
    """Per key: ``n`` (number of values) and ``mean_aqi`` (their mean)."""
    return df.groupBy(*keys).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean_aqi")
    )


def with_day(readings: DataFrame) -> DataFrame:
    """Add the UTC date ``d`` of each reading."""
    return readings.withColumn("d", utc_date("epoch_ms"))


def weekly_means(readings: DataFrame) -> DataFrame:
    """Mean AQI per (county, calendar year, US week): county, year, week, n, mean_aqi.

    Expects readings that all carry an AQI value.
    """
    day = with_day(readings)
    return mean_by(
        day.select("county", "aqi", F.year("d").alias("year"), us_week("d").alias("week")),
        ["county", "year", "week"],
    )


def extremes(means: DataFrame, name: str, value: str = "mean_aqi",
             by: Sequence[str] = ()) -> DataFrame:
    """The groups with the least and the greatest ``value``, as two labelled rows.

    Output: ``*by, extreme, <name>, <value>`` with ``extreme`` 'lowest' then
    'highest'.  Equal values resolve by name: the lowest row takes the first
    name alphabetically, the highest row the last.  With no input rows there
    is no output row.
    """
    low = F.min(F.struct(F.col(value).alias("v"), F.col(name).alias("k")))
    high = F.max(F.struct(F.col(value).alias("v"), F.col(name).alias("k")))
    pairs = means.groupBy(*by).agg(low.alias("lo"), high.alias("hi")).where(F.col("lo").isNotNull())
    rows = F.array(
        F.struct(F.lit("lowest").alias("extreme"), F.col("lo.k").alias(name), F.col("lo.v").alias(value)),
        F.struct(F.lit("highest").alias("extreme"), F.col("hi.k").alias(name), F.col("hi.v").alias(value)),
    )
    return pairs.select(*by, F.inline(rows))


def extremes_wide(means: DataFrame, name: str, by: Sequence[str], value: str = "mean_aqi") -> DataFrame:
    """Per ``by`` group: lowest, lowest_mean, highest, highest_mean (one row each).

    Ties resolve as in :func:`extremes`.
    """
    low = F.min(F.struct(F.col(value).alias("v"), F.col(name).alias("k")))
    high = F.max(F.struct(F.col(value).alias("v"), F.col(name).alias("k")))
    return means.groupBy(*by).agg(low.alias("lo"), high.alias("hi")).select(
        *by,
        F.col("lo.k").alias("lowest"), F.col("lo.v").alias("lowest_mean"),
        F.col("hi.k").alias("highest"), F.col("hi.v").alias("highest_mean"),
    )
