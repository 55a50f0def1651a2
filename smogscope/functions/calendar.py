"""UTC calendar fields computed from epoch milliseconds.

All fields are derived arithmetically from the epoch value, so they never
depend on the session time zone: a reading at 2020-01-01T00:00Z falls on
2020-01-01 whatever ``spark.sql.session.timeZone`` says.

Week numbers follow the US rule: weeks start on Sunday and week 1 is the
week that contains 1 January.  A date's week is paired with its *calendar*
year, not the week-based year, so 27-31 December 2020 belong to
(2020, week 1) together with 1-4 January 2020.  This pairing is deliberate:
it is how the weekly analyses have always grouped readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# Upper-case English weekday names, indexed by Spark's dayofweek() (1 = Sunday).
WEEKDAY_NAMES = ["SUNDAY", "MONDAY", "TUESDAY", "WEDNESDAY", "THURSDAY", "FRIDAY", "SATURDAY"]

# Upper-case English month names, indexed by month() (1 = January).
MONTH_NAMES = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(epoch_ms: str | Column = "epoch_ms") -> Column:
    """UTC calendar date of an epoch-millisecond value (floor division by a day)."""
    days = F.floor(_col(epoch_ms) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_timestamp(epoch_ms: str | Column = "epoch_ms") -> Column:
    """UTC wall-clock time of an epoch-millisecond value, as ``timestamp_ntz``."""
    return F.timestamp_add(
        "MILLISECOND", _col(epoch_ms), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    )


def event_time(epoch_ms: str | Column = "epoch_ms") -> Column:
    """The reading time as a zoned ``timestamp`` instant, for event-time windows."""
    return F.timestamp_millis(_col(epoch_ms))


def us_week(d: str | Column = "d") -> Column:
    """US week of the year (1-53): ceil(day-of-year of the Saturday ending the week / 7)."""
    d = _col(d)
    saturday = F.date_add(d, F.lit(7) - F.dayofweek(d))
    return ((F.dayofyear(saturday) + F.lit(6)) / F.lit(7)).cast("int")


def _name(names: list[str], number: Column) -> Column:
    # element_at with a NULL index would return the last element, so NULL stays NULL explicitly.
    return F.when(number.isNotNull(), F.element_at(F.array(*[F.lit(n) for n in names]), number))


def weekday_name(dow: str | Column) -> Column:
    """Upper-case weekday name for a dayofweek() number (1 = SUNDAY); NULL for NULL."""
    return _name(WEEKDAY_NAMES, _col(dow))


def month_name(month: str | Column) -> Column:
    """Upper-case month name for a month number (1 = JANUARY); NULL for NULL."""
    return _name(MONTH_NAMES, _col(month))


def with_calendar(readings: DataFrame, epoch_col: str = "epoch_ms") -> DataFrame:
    """Add ts, d, weekday, month, year and week to every row, keeping all rows."""
    d = utc_date(epoch_col)
    return (
        readings.withColumn("ts", utc_timestamp(epoch_col))
        .withColumn("d", d)
        .withColumn("weekday", weekday_name(F.dayofweek("d")))
        .withColumn("month", month_name(F.month("d")))
        .withColumn("year", F.year("d"))
        .withColumn("week", us_week("d"))
    )
