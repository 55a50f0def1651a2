"""Row filters on readings.

Filters compare the stored columns directly (``epoch_ms``, ``county``), so
Catalyst pushes them into the Parquet scan and row groups outside the range
are skipped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2020-01-01T00:00:00Z and 2020-12-31T23:59:59Z in epoch milliseconds.  The
# yearly county rankings have always used this half-open range, which leaves
# out the last second of 2020.
RANKING_START_MS = 1_577_836_800_000
RANKING_END_MS = 1_609_459_199_000

# The ten counties of the yearly-change report.
REPORT_COUNTIES = [
    "G0600570", "G0600610", "G0600170", "G0601150", "G0600070",
    "G0600910", "G0601010", "G0800690", "G0801230", "G0800130",
]


def with_aqi(readings: DataFrame) -> DataFrame:
    """Readings that carry an AQI value; repeated rows are kept."""
    return readings.where(F.col("aqi").isNotNull())


def epoch_between(readings: DataFrame, start_ms: int = RANKING_START_MS,
                  end_ms: int = RANKING_END_MS, col: str = "epoch_ms") -> DataFrame:
    """Rows with ``start_ms <= epoch_ms < end_ms`` (the end is excluded)."""
    return readings.where((F.col(col) >= F.lit(start_ms)) & (F.col(col) < F.lit(end_ms)))


def only_counties(readings: DataFrame, counties: Iterable[str] = REPORT_COUNTIES,
                  col: str = "county") -> DataFrame:
    """Rows whose county equals one of ``counties`` exactly (case and spaces matter)."""
    return readings.where(F.col(col).isin(list(counties)))
