"""Row-level selections of the readings table: time range, county list, exact de-duplication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from smogscope.operators.filters import (
    RANKING_END_MS, RANKING_START_MS, REPORT_COUNTIES, epoch_between, only_counties,
)


def filter_time_range(readings: DataFrame, start_ms: int = RANKING_START_MS,
                      end_ms: int = RANKING_END_MS) -> DataFrame:
    """Every reading with start_ms <= epoch_ms < end_ms, unchanged (repeats and NULL AQI kept)."""
    return epoch_between(readings, start_ms, end_ms).select("county", "aqi", "epoch_ms")


def filter_counties(readings: DataFrame, counties: Iterable[str] = REPORT_COUNTIES) -> DataFrame:
    """Every reading of a listed county, unchanged; ids compare exactly."""
    return only_counties(readings, counties).select("county", "aqi", "epoch_ms")


def readings_dedup(readings: DataFrame) -> DataFrame:
    """Each distinct (county, aqi, epoch_ms) once; a NULL AQI equals another NULL AQI.

    Grouping on the whole row spreads a hot county over its many distinct
    times, and copies are dropped map-side before the shuffle.
    """
    return readings.select("county", "aqi", "epoch_ms").distinct()


FILTER_TIME_RANGE_SQL = f"""
SELECT county, aqi, epoch_ms FROM readings WHERE epoch_ms >= {RANKING_START_MS} AND epoch_ms < {RANKING_END_MS}
"""

FILTER_COUNTIES_SQL = (
    "SELECT county, aqi, epoch_ms FROM readings WHERE county IN ("
    + ", ".join(f"'{c}'" for c in REPORT_COUNTIES) + ")"
)

READINGS_DEDUP_SQL = "SELECT DISTINCT county, aqi, epoch_ms FROM readings"
