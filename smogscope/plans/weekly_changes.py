"""Weekly means and their changes from week to week and from year to year.

Readings are first reduced to weekly means per (county, calendar year, US
week); that aggregation is combined map-side, so a county holding a third
of all readings still sends one partial row per week and task.  The change
windows then run over weekly rows, partitioned by county (week-over-week) or
by (county, week) (year-over-year), and the per-group extremes reuse that
partitioning without another shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.operators import changes as ch
from smogscope.operators.aggregates import weekly_means as _weekly_means
from smogscope.operators.filters import REPORT_COUNTIES, only_counties, with_aqi
from smogscope.operators.ranking import ranked_top_k
from smogscope.plans.oracle_sql import READINGS_CALENDAR, WEEKLY


def weekly_means(readings: DataFrame) -> DataFrame:
    """county, year, week, n, mean_aqi (weeks 1-53; a week spanning New Year is split)."""
    return _weekly_means(with_aqi(readings))


def week_over_week(readings: DataFrame) -> DataFrame:
    """county, year, week, mean_aqi, change from the county's previous observed week."""
    return ch.week_over_week(weekly_means(readings)).select("county", "year", "week", "mean_aqi", "change")


def year_over_year(readings: DataFrame) -> DataFrame:
    """county, year, week, mean_aqi, prev_year, change from the same week of the previous observed year."""
    return ch.year_over_year(weekly_means(readings)).select(
        "county", "year", "week", "mean_aqi", "prev_year", "change")


def largest_weekly_change(readings: DataFrame) -> DataFrame:
    """county, change: each county's week-to-week change of greatest magnitude, sign kept.

    Weeks are compared in (year, week) order across gaps and year ends; the
    earliest change wins an exact tie of magnitudes; a county with one week
    or only zero changes gets 0.0.  Nothing is rounded.
    """
    return largest_change_of_weekly(weekly_means(readings))


def largest_change_of_weekly(weekly: DataFrame) -> DataFrame:
    """:func:`largest_weekly_change` from weekly means already computed (county, year, week, mean_aqi)."""
    changes = ch.week_over_week(weekly)
    return ch.largest_change(changes, ["county"], ["year", "week"])


def largest_weekly_change_by_year(readings: DataFrame) -> DataFrame:
    """county, year, change: as :func:`largest_weekly_change` per calendar year.

    A change belongs to the year of its later week, so the change across New
    Year counts in the new year.
    """
    changes = ch.week_over_week(weekly_means(readings))
    return ch.largest_change(changes, ["county", "year"], ["week"])


def top_weekly_changes(readings: DataFrame, k: int = 25) -> DataFrame:
    """rank, county, year, week, prev_year, prev_week, change: the k largest |change| week to week.

    Exact ties of magnitude are broken by county, year and week ascending;
    ranks run from 1.
    """
    changes = ch.week_over_week(weekly_means(readings)).where(F.col("change").isNotNull())
    order = [F.abs("change").desc(), F.col("county").asc(), F.col("year").asc(), F.col("week").asc()]
    return ranked_top_k(changes, order, k).select(
        "rank", "county", "year", "week", "prev_year", "prev_week", "change")


def largest_yearly_change(readings: DataFrame) -> DataFrame:
    """county, week, magnitude, year_pair for every observed (county, week).

    Weekly means are rounded to 6 decimals before the year-to-year changes are
    taken; the greatest |change| wins, the earlier pair on an exact tie.
    """
    return ch.largest_yearly_change(weekly_means(readings))


def top_yearly_changes(readings: DataFrame, counties: Iterable[str] | None = REPORT_COUNTIES,
                       k: int = 25) -> DataFrame:
    """rank, magnitude, county, week, year_pair: the k largest year-to-year changes.

    Each observed (county, week) gives one candidate, its largest change; the
    magnitude is rounded to 8 decimals and candidates sort by magnitude,
    county and week, all descending, ranked from 0.  ``counties`` limits the
    candidates to a list (the ten report counties by default; None for all).
    """
    kept = with_aqi(readings) if counties is None else only_counties(with_aqi(readings), counties)
    candidates = ch.largest_yearly_change(_weekly_means(kept)).withColumn(
        "magnitude", F.round("magnitude", 8))
    order = [F.col("magnitude").desc(), F.col("county").desc(), F.col("week").desc()]
    return ranked_top_k(candidates, order, k, start=0).select(
        "rank", "magnitude", "county", "week", "year_pair")


def top_yearly_changes_all_counties(readings: DataFrame, k: int = 25) -> DataFrame:
    """:func:`top_yearly_changes` over every county."""
    return top_yearly_changes(readings, counties=None, k=k)


# --- oracle statements (DuckDB) ------------------------------------------------

WEEKLY_MEANS_SQL = WEEKLY

_WOW = f"""
  SELECT county, year, week, mean_aqi,
         lag(year) OVER w AS prev_year, lag(week) OVER w AS prev_week,
         mean_aqi - lag(mean_aqi) OVER w AS change
  FROM ({WEEKLY}) WINDOW w AS (PARTITION BY county ORDER BY year, week)
"""

WEEK_OVER_WEEK_SQL = f"SELECT county, year, week, mean_aqi, change FROM ({_WOW})"

YEAR_OVER_YEAR_SQL = f"""
SELECT county, year, week, mean_aqi, lag(year) OVER w AS prev_year, mean_aqi - lag(mean_aqi) OVER w AS change
FROM ({WEEKLY}) WINDOW w AS (PARTITION BY county, week ORDER BY year)
"""

LARGEST_WEEKLY_CHANGE_SQL = f"""
SELECT county, coalesce(change, 0.0) AS change FROM ({_WOW})
QUALIFY row_number() OVER (PARTITION BY county ORDER BY abs(coalesce(change, 0.0)) DESC, year, week) = 1
"""

LARGEST_WEEKLY_CHANGE_BY_YEAR_SQL = f"""
SELECT county, year, coalesce(change, 0.0) AS change FROM ({_WOW})
QUALIFY row_number() OVER (PARTITION BY county, year ORDER BY abs(coalesce(change, 0.0)) DESC, week) = 1
"""

TOP_WEEKLY_CHANGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, county, year, week) AS INTEGER) AS rank,
       county, year, week, prev_year, prev_week, change
FROM ({_WOW}) WHERE change IS NOT NULL
ORDER BY abs(change) DESC, county, year, week LIMIT 25
"""


def _yearly_candidates_sql(where: str) -> str:
    return f"""
  WITH w AS (SELECT county, year, week, round(avg(aqi), 6) AS r
             FROM ({READINGS_CALENDAR}) WHERE {where} GROUP BY county, year, week),
  c AS (SELECT county, week, year, lag(year) OVER p AS prev_year, r - lag(r) OVER p AS change
        FROM w WINDOW p AS (PARTITION BY county, week ORDER BY year)),
  b AS (SELECT * FROM c
        QUALIFY row_number() OVER (PARTITION BY county, week
                                   ORDER BY coalesce(abs(change), -1) DESC, year) = 1)
  SELECT county, week,
         CASE WHEN abs(change) > 0 THEN abs(change) ELSE 0.0 END AS magnitude,
         CASE WHEN abs(change) > 0 THEN CAST(year AS VARCHAR) || '-' || CAST(prev_year AS VARCHAR) ELSE '' END AS year_pair
  FROM b
"""


LARGEST_YEARLY_CHANGE_SQL = _yearly_candidates_sql("TRUE")


def _top_yearly_sql(where: str) -> str:
    return f"""
WITH t AS (SELECT county, week, round(magnitude, 8) AS magnitude, year_pair FROM ({_yearly_candidates_sql(where)}))
SELECT CAST(row_number() OVER (ORDER BY magnitude DESC, county DESC, week DESC) - 1 AS INTEGER) AS rank,
       magnitude, county, week, year_pair
FROM t ORDER BY magnitude DESC, county DESC, week DESC LIMIT 25
"""


TOP_YEARLY_CHANGES_SQL = _top_yearly_sql(
    "county IN (" + ", ".join(f"'{c}'" for c in REPORT_COUNTIES) + ")")
TOP_YEARLY_CHANGES_ALL_COUNTIES_SQL = _top_yearly_sql("TRUE")


def county_weekly_anomalies(readings: DataFrame, min_years: int = 3) -> DataFrame:
    """county, year, week, mean_aqi, norm_mean, norm_sd, z for every observed week.

    The norm of a (county, week number) is the mean and sample standard
    deviation of its weekly means over all observed years; z is the week's
    distance from the norm in standard deviations, NULL when the week number
    has fewer than ``min_years`` years or no spread.  The window holds one row
    per year of a (county, week), so it stays small for any county.
    """
    weekly = weekly_means(readings)
    w = Window.partitionBy("county", "week")
    stats = weekly.select(
        "county", "year", "week", "mean_aqi",
        F.avg("mean_aqi").over(w).alias("norm_mean"),
        F.stddev_samp("mean_aqi").over(w).alias("norm_sd"),
        F.count(F.lit(1)).over(w).alias("years"),
    )
    z = F.when((F.col("years") >= min_years) & (F.col("norm_sd") > 0),
               (F.col("mean_aqi") - F.col("norm_mean")) / F.col("norm_sd"))
    return stats.select("county", "year", "week", "mean_aqi", "norm_mean", "norm_sd", z.alias("z"))


COUNTY_WEEKLY_ANOMALIES_SQL = f"""
SELECT county, year, week, mean_aqi, avg(mean_aqi) OVER w AS norm_mean, stddev_samp(mean_aqi) OVER w AS norm_sd,
       CASE WHEN count(*) OVER w >= 3 AND stddev_samp(mean_aqi) OVER w > 0
            THEN (mean_aqi - avg(mean_aqi) OVER w) / stddev_samp(mean_aqi) OVER w END AS z
FROM ({WEEKLY}) WINDOW w AS (PARTITION BY county, week)
"""
