"""Joins and windows along time, within a key such as a county.

A key can hold a large share of all rows, so no operator here sorts a key's whole history in one task.
The time line is cut into periods that many tasks handle side by side, and what crosses
a border is carried over as a few summary rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _period(time: str, length_ms: int) -> Column:
    return F.floor(F.col(time) / F.lit(length_ms))


def latest_before(events: DataFrame, facts: DataFrame, by: str, time: str, value: str, period_ms: int = 90 * DAY_MS) -> DataFrame:
    """``events`` with ``latest``: the time and value of the key's latest fact at or before each event.

    ``latest`` is a struct of ``time`` and ``value``, null where the key has no fact that early.  Of
    facts at the same time the greatest value counts.  Events need a key and a time; their order and number are kept.

    Facts and events are sorted together within periods.  For each period, one more row carries the
    last fact of all earlier ones, so a gap of any length is bridged.
    """
    fact = F.struct(F.col(time).alias("time"), F.col(value).alias("value"))
    own = F.struct("*")
    kind = events.select(own.alias("event")).schema["event"].dataType
    series = events.select(F.col(by).alias("by"), F.col(time).alias("time"), F.lit(None).cast(
        f"struct<time: bigint, value: {facts.schema[value].dataType.simpleString()}>").alias("fact"), own.alias("event")).union(
        facts.select(by, time, fact, F.lit(None).cast(kind))).withColumn("period", _period("time", period_ms))
    earlier = Window.partitionBy("by").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        series.groupBy("by", "period").agg(F.max("fact").alias("last"))
        .select("by", "period", F.max("last").over(earlier).alias("fact")).where("fact is not null")
    )
    upto = Window.partitionBy("by", "period").orderBy("time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        series.unionByName(carried.withColumns({"time": F.col("fact.time"), "event": F.lit(None).cast(kind)}))
        .withColumn("latest", F.max("fact").over(upto)).where("event is not null").select("event.*", "latest")
    )


def trailing(points: DataFrame, by: str, time: str, span_ms: int, aggregates: dict[str, Column], period_ms: int | None = None) -> DataFrame:
    """``points`` with ``aggregates`` over the rows of the same key that are less than ``span_ms`` older, and no newer.

    Rows at the same time see each other.  Each period also gets the rows of the last ``span_ms`` before it.
    """
    length = period_ms or 4 * span_ms
    if length < span_ms:
        raise ValueError("a period must be at least as long as the span")
    next_begin = (_period(time, length) + 1) * F.lit(length)
    later = F.when(F.col(time) > next_begin - F.lit(span_ms), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    window = Window.partitionBy(by, "_period").orderBy(time).rangeBetween(-(span_ms - 1), 0)
    rows = points.withColumn("_later", F.explode(later)).withColumn("_period", _period(time, length) + F.col("_later"))
    found = rows.select(*points.columns, "_later", *[a.over(window).alias(name) for name, a in aggregates.items()])
    return found.where("_later = 0").drop("_later")


def merge_episodes(parts: DataFrame, by: str, gap_ms: int) -> DataFrame:
    """Join parts of episodes that are at most ``gap_ms`` apart: ``by``, ``start_ms``, ``end_ms``, ``n``, ``peak_aqi``.

    Takes and returns these columns.  A part may be a single reading or an episode merged before, so results can
    be merged again with later parts, in any order.  Parts that begin in the same stretch of ``gap_ms`` belong
    together and are added up first, so a window sees at most one row for each stretch, however many readings there are.
    """
    totals = [F.min("start_ms").alias("start_ms"), F.max("end_ms").alias("end_ms"), F.sum("n").alias("n"), F.max("peak_aqi").alias("peak_aqi")]
    near = parts.groupBy(by, _period("start_ms", gap_ms).alias("stretch")).agg(*totals)
    ordered = Window.partitionBy(by).orderBy("stretch")
    reached = F.max("end_ms").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    begins = near.withColumn("begins", F.when(F.col("start_ms") <= reached + F.lit(gap_ms), 0).otherwise(1))
    return begins.withColumn("episode", F.sum("begins").over(ordered)).groupBy(by, "episode").agg(*totals).drop("episode")
