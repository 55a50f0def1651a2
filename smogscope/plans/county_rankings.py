"""The cleanest and worst counties of a period by mean AQI.

The period filter compares ``epoch_ms`` directly, so it is pushed into the
Parquet scan.  The grouped means are combined map-side and the top-k is a
``TakeOrderedAndProject``: only k rows per task reach the final merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.operators.aggregates import mean_by
from smogscope.operators.filters import RANKING_END_MS, RANKING_START_MS, epoch_between, with_aqi
from smogscope.operators.ranking import top_k


def _period_means(readings: DataFrame, start_ms: int, end_ms: int) -> DataFrame:
    kept = epoch_between(with_aqi(readings), start_ms, end_ms)
    return mean_by(kept, ["county"]).select("county", "mean_aqi")


def cleanest_counties(readings: DataFrame, start_ms: int = RANKING_START_MS,
                      end_ms: int = RANKING_END_MS, k: int = 10) -> DataFrame:
    """county, mean_aqi: the k counties of least mean AQI in [start_ms, end_ms).

    Ordered by mean ascending, then county ascending (byte order); one reading
    is enough for a county to rank.  The default period is 2020 without its
    last second.
    """
    means = _period_means(readings, start_ms, end_ms)
    return top_k(means, [F.col("mean_aqi").asc(), F.col("county").asc()], k)


def worst_counties(readings: DataFrame, start_ms: int = RANKING_START_MS,
                   end_ms: int = RANKING_END_MS, k: int = 10) -> DataFrame:
    """county, mean_aqi: the k counties of greatest mean AQI, mean and county descending."""
    means = _period_means(readings, start_ms, end_ms)
    return top_k(means, [F.col("mean_aqi").desc(), F.col("county").desc()], k)


def _ranking_sql(direction: str) -> str:
    return f"""
SELECT county, avg(aqi) AS mean_aqi FROM readings
WHERE aqi IS NOT NULL AND epoch_ms >= {RANKING_START_MS} AND epoch_ms < {RANKING_END_MS}
GROUP BY county ORDER BY mean_aqi {direction}, county {direction} LIMIT 10
"""


CLEANEST_COUNTIES_SQL = _ranking_sql("ASC")
WORST_COUNTIES_SQL = _ranking_sql("DESC")
