"""Calendar statistics of AQI readings: means by weekday, month, day and year,
their extremes, and per-county summaries.

Every function takes the raw readings table (county, aqi, epoch_ms).  Rows
with a NULL AQI are ignored unless stated, and repeated rows count each time.
Weekday and month names are attached after the aggregation, so the hot path
groups by small integers and only a handful of rows are renamed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.functions.calendar import month_name, us_week, utc_date, weekday_name, with_calendar
from smogscope.operators.aggregates import extremes, extremes_wide, mean_by, with_day
from smogscope.operators.filters import with_aqi
from smogscope.plans.oracle_sql import READINGS_CALENDAR


def calendar_fields(readings: DataFrame) -> DataFrame:
    """Every reading (repeats and NULL AQI kept) with ts, d, weekday, month, year and week."""
    return with_calendar(readings)


def mean_by_weekday(readings: DataFrame) -> DataFrame:
    """weekday, n, mean_aqi: one row per weekday that occurs (at most 7)."""
    day = with_aqi(readings).select("aqi", F.dayofweek(utc_date("epoch_ms")).alias("dow"))
    return mean_by(day, ["dow"]).select(weekday_name("dow").alias("weekday"), "n", "mean_aqi")


def mean_by_month(readings: DataFrame) -> DataFrame:
    """month, n, mean_aqi: one row per month of the year that occurs, years pooled."""
    day = with_aqi(readings).select("aqi", F.month(utc_date("epoch_ms")).alias("m"))
    return mean_by(day, ["m"]).select(month_name("m").alias("month"), "n", "mean_aqi")


def mean_by_county(readings: DataFrame) -> DataFrame:
    """county, n, mean_aqi over all readings of each county."""
    return mean_by(with_aqi(readings), ["county"])


def weekday_extremes(readings: DataFrame) -> DataFrame:
    """extreme, weekday, mean_aqi: the weekdays of lowest and highest mean AQI.

    The mean is over readings, not over county means.  On equal means the
    lowest row takes the first name alphabetically and the highest the last.
    """
    return extremes(mean_by_weekday(readings).drop("n"), "weekday")


def month_extremes(readings: DataFrame) -> DataFrame:
    """extreme, month, mean_aqi: the months of lowest and highest mean AQI, years pooled."""
    return extremes(mean_by_month(readings).drop("n"), "month")


def calendar_extremes(readings: DataFrame) -> DataFrame:
    """kind, extreme, name, mean_aqi: weekday and month extremes from one scan of the readings.

    One aggregation over the grouping sets (weekday) and (month) computes all
    19 means, and a second one keyed by the set picks each set's lowest and
    highest, with the tie rules of :func:`extremes`.  ``kind`` is 'weekday'
    or 'month'; four rows in all (none without readings).
    """
    day = with_aqi(readings).select(
        "aqi", F.dayofweek(utc_date("epoch_ms")).alias("dow"), F.month(utc_date("epoch_ms")).alias("m"))
    means = day.groupingSets([["dow"], ["m"]], "dow", "m").agg(F.avg("aqi").alias("mean_aqi"))
    named = means.select(
        F.when(F.col("dow").isNotNull(), F.lit("weekday")).otherwise(F.lit("month")).alias("kind"),
        F.coalesce(weekday_name("dow"), month_name("m")).alias("name"),
        "mean_aqi",
    )
    return extremes(named, "name", by=["kind"]).select("kind", "extreme", "name", "mean_aqi")


def weekday_extremes_by_year(readings: DataFrame) -> DataFrame:
    """year, extreme, weekday, mean_aqi: two rows per calendar year."""
    day = with_day(with_aqi(readings)).select(
        "aqi", F.year("d").alias("year"), F.dayofweek("d").alias("dow"))
    means = mean_by(day, ["year", "dow"]).select("year", weekday_name("dow").alias("weekday"), "mean_aqi")
    return extremes(means, "weekday", by=["year"]).select("year", "extreme", "weekday", "mean_aqi")


def county_weekday_extremes(readings: DataFrame) -> DataFrame:
    """county, lowest, lowest_mean, highest, highest_mean over the county's weekday means."""
    day = with_aqi(readings).select("county", "aqi", F.dayofweek(utc_date("epoch_ms")).alias("dow"))
    means = mean_by(day, ["county", "dow"]).select("county", weekday_name("dow").alias("weekday"), "mean_aqi")
    return extremes_wide(means, "weekday", by=["county"])


def county_month_extremes(readings: DataFrame) -> DataFrame:
    """county, lowest, lowest_mean, highest, highest_mean over the county's month means."""
    day = with_aqi(readings).select("county", "aqi", F.month(utc_date("epoch_ms")).alias("m"))
    means = mean_by(day, ["county", "m"]).select("county", month_name("m").alias("month"), "mean_aqi")
    return extremes_wide(means, "month", by=["county"])


def daily_county_means(readings: DataFrame) -> DataFrame:
    """county, d, n, mean_aqi, min_aqi, max_aqi per county and UTC date."""
    day = with_day(with_aqi(readings))
    return day.groupBy("county", "d").agg(
        F.count("aqi").alias("n"), F.avg("aqi").alias("mean_aqi"),
        F.min("aqi").alias("min_aqi"), F.max("aqi").alias("max_aqi"),
    )


def daily_series_filled(readings: DataFrame) -> DataFrame:
    """county, d, observed, mean_aqi, gap_days: every date from a county's first to its last.

    Dates without a reading lie on the straight line between the observed dates around them, and
    ``gap_days`` is the length of their gap (0 on observed dates).
    """
    daily = with_day(with_aqi(readings)).groupBy("county", "d").agg(F.avg("aqi").alias("mean_aqi"))
    following = Window.partitionBy("county").orderBy("d")
    spans = daily.select(
        "county", "d", "mean_aqi", F.lead("mean_aqi").over(following).alias("next_mean"),
        F.coalesce(F.date_diff(F.lead("d").over(following), "d"), F.lit(1)).alias("days"))
    step = F.col("step")
    return spans.withColumn("step", F.explode(F.sequence(F.lit(0), F.col("days") - 1))).select(
        "county", F.date_add("d", step).alias("d"), (step == 0).alias("observed"),
        F.when(step == 0, F.col("mean_aqi")).otherwise(
            F.col("mean_aqi") + (F.col("next_mean") - F.col("mean_aqi")) * step / F.col("days")).alias("mean_aqi"),
        F.when(step == 0, 0).otherwise(F.col("days") - 1).alias("gap_days"))


def annual_county_means(readings: DataFrame) -> DataFrame:
    """county, year, n, days (distinct dates), mean_aqi per county and calendar year.

    Counted in two steps, per day and then per year, so the distinct-day count
    needs no separate distinct aggregation.
    """
    day = with_day(with_aqi(readings))
    per_day = day.groupBy("county", F.year("d").alias("year"), "d").agg(
        F.count("aqi").alias("n"), F.sum("aqi").alias("total"))
    return per_day.groupBy("county", "year").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("days"),
        (F.sum("total") / F.sum("n")).alias("mean_aqi"),
    )


def monthly_county_means(readings: DataFrame) -> DataFrame:
    """county, year, month (1-12), n, mean_aqi."""
    day = with_day(with_aqi(readings)).select(
        "county", "aqi", F.year("d").alias("year"), F.month("d").alias("month"))
    return mean_by(day, ["county", "year", "month"])


def county_rank_by_year(readings: DataFrame) -> DataFrame:
    """county, year, n, mean_aqi, rank_low, rank_high.

    Within a year, rank_low orders counties by mean ascending then county
    ascending (1 is the cleanest) and rank_high by mean descending then county
    descending (1 is the worst).  A year's window holds one row per county.
    """
    day = with_day(with_aqi(readings)).select("county", "aqi", F.year("d").alias("year"))
    means = mean_by(day, ["county", "year"])
    low = Window.partitionBy("year").orderBy(F.col("mean_aqi").asc(), F.col("county").asc())
    high = Window.partitionBy("year").orderBy(F.col("mean_aqi").desc(), F.col("county").desc())
    return means.select(
        "county", "year", "n", "mean_aqi",
        F.row_number().over(low).alias("rank_low"),
        F.row_number().over(high).alias("rank_high"),
    )


def county_coverage(readings: DataFrame) -> DataFrame:
    """How complete and clean each county's readings are, per calendar year.

    Over every row (NULL AQI included): rows, null_aqi, repeats (rows minus
    distinct rows, NULL equal to NULL), days, weeks, first_d and last_d.
    Distinct rows are found by grouping on the full row first: copies
    collapse map-side, so even one reading repeated a million times costs
    one partial row per task, and a hot county spreads over its many
    distinct times.  The later steps work on day-level rows.
    """
    day = with_day(readings)
    distinct_rows = day.groupBy("county", "d", "aqi", "epoch_ms").agg(
        F.count(F.lit(1)).alias("copies"))
    per_day = distinct_rows.groupBy("county", "d").agg(
        F.sum("copies").alias("rows"),
        F.sum(F.when(F.col("aqi").isNull(), F.col("copies")).otherwise(0)).alias("null_aqi"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    per_day = per_day.withColumn("year", F.year("d")).withColumn("week", us_week("d"))
    return per_day.groupBy("county", "year").agg(
        F.sum("rows").alias("rows"),
        F.sum("null_aqi").alias("null_aqi"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeats"),
        F.count(F.lit(1)).alias("days"),
        F.bit_count(F.bit_or(F.expr("shiftleft(1L, week)"))).cast("bigint").alias("weeks"),
        F.min("d").alias("first_d"),
        F.max("d").alias("last_d"),
    )


def approx_county_percentiles(readings: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """county, n, p50, p90: approximate AQI quantiles per county.

    ``percentile_approx`` keeps a mergeable quantile summary per county and
    task, so the shuffle carries summaries, not readings.  The rank error is
    at most n / accuracy: the default (0.1 % of n) is ten times inside a 1 %
    tolerance while keeping each summary to a few thousand entries.
    """
    return with_aqi(readings).groupBy("county").agg(
        F.count("aqi").alias("n"),
        F.percentile_approx("aqi", [0.5, 0.9], accuracy).alias("q"),
    ).select("county", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


# --- oracle statements (DuckDB) ------------------------------------------------

MEAN_BY_WEEKDAY_SQL = f"""
SELECT weekday, count(*) AS n, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY weekday
"""

MEAN_BY_MONTH_SQL = f"""
SELECT month, count(*) AS n, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY month
"""

MEAN_BY_COUNTY_SQL = """
SELECT county, count(*) AS n, avg(aqi) AS mean_aqi FROM readings WHERE aqi IS NOT NULL GROUP BY county
"""


def _extremes_sql(name: str) -> str:
    return f"""
WITH m AS (SELECT {name}, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY {name})
SELECT * FROM (SELECT 'lowest' AS extreme, {name}, mean_aqi FROM m ORDER BY mean_aqi, {name} LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'highest' AS extreme, {name}, mean_aqi FROM m ORDER BY mean_aqi DESC, {name} DESC LIMIT 1)
"""


WEEKDAY_EXTREMES_SQL = _extremes_sql("weekday")
MONTH_EXTREMES_SQL = _extremes_sql("month")

WEEKDAY_EXTREMES_BY_YEAR_SQL = f"""
WITH m AS (SELECT year, weekday, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY year, weekday),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY mean_aqi, weekday) AS lo,
             row_number() OVER (PARTITION BY year ORDER BY mean_aqi DESC, weekday DESC) AS hi FROM m)
SELECT year, 'lowest' AS extreme, weekday, mean_aqi FROM r WHERE lo = 1
UNION ALL SELECT year, 'highest', weekday, mean_aqi FROM r WHERE hi = 1
"""


def _county_extremes_sql(name: str) -> str:
    return f"""
WITH m AS (SELECT county, {name}, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY county, {name}),
r AS (SELECT *, row_number() OVER (PARTITION BY county ORDER BY mean_aqi, {name}) AS lo,
             row_number() OVER (PARTITION BY county ORDER BY mean_aqi DESC, {name} DESC) AS hi FROM m)
SELECT l.county, l.{name} AS lowest, l.mean_aqi AS lowest_mean, h.{name} AS highest, h.mean_aqi AS highest_mean
FROM r l JOIN r h ON l.county = h.county AND l.lo = 1 AND h.hi = 1
"""


COUNTY_WEEKDAY_EXTREMES_SQL = _county_extremes_sql("weekday")
COUNTY_MONTH_EXTREMES_SQL = _county_extremes_sql("month")

DAILY_COUNTY_MEANS_SQL = f"""
SELECT county, d, count(*) AS n, avg(aqi) AS mean_aqi, min(aqi) AS min_aqi, max(aqi) AS max_aqi
FROM ({READINGS_CALENDAR}) GROUP BY county, d
"""

DAILY_SERIES_FILLED_SQL = f"""
WITH o AS (SELECT county, d, avg(aqi) AS m FROM ({READINGS_CALENDAR}) GROUP BY county, d),
days AS (SELECT county, CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM o GROUP BY county),
n AS (SELECT days.county, days.d, b.d AS d0, b.m AS m0, a.d AS d1, a.m AS m1
      FROM days ASOF JOIN o b ON days.county = b.county AND days.d >= b.d ASOF JOIN o a ON days.county = a.county AND days.d <= a.d)
SELECT county, d, d = d0 AS observed, CASE WHEN d = d0 THEN m0 ELSE m0 + (m1 - m0) * (d - d0) / (d1 - d0) END AS mean_aqi,
       CAST(CASE WHEN d = d0 THEN 0 ELSE d1 - d0 - 1 END AS INTEGER) AS gap_days
FROM n
"""

ANNUAL_COUNTY_MEANS_SQL = f"""
SELECT county, year, count(*) AS n, count(DISTINCT d) AS days, avg(aqi) AS mean_aqi
FROM ({READINGS_CALENDAR}) GROUP BY county, year
"""

MONTHLY_COUNTY_MEANS_SQL = f"""
SELECT county, year, month_no AS month, count(*) AS n, avg(aqi) AS mean_aqi
FROM ({READINGS_CALENDAR}) GROUP BY county, year, month_no
"""

COUNTY_RANK_BY_YEAR_SQL = f"""
WITH m AS (SELECT county, year, count(*) AS n, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY county, year)
SELECT county, year, n, mean_aqi,
       CAST(row_number() OVER (PARTITION BY year ORDER BY mean_aqi, county) AS INTEGER) AS rank_low,
       CAST(row_number() OVER (PARTITION BY year ORDER BY mean_aqi DESC, county DESC) AS INTEGER) AS rank_high
FROM m
"""

COUNTY_COVERAGE_SQL = """
WITH r AS (SELECT county, aqi, epoch_ms,
                  CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE) AS d
           FROM readings),
c AS (SELECT *, CAST(year(d) AS INTEGER) AS year,
             CAST((dayofyear(d + CAST(6 - dayofweek(d) AS INTEGER)) + 6) // 7 AS INTEGER) AS week FROM r),
dr AS (SELECT county, year, count(*) AS n FROM (SELECT DISTINCT county, year, aqi, epoch_ms FROM c) GROUP BY county, year)
SELECT c.county, c.year, count(*) AS rows, count(*) FILTER (WHERE aqi IS NULL) AS null_aqi,
       count(*) - any_value(dr.n) AS repeats, count(DISTINCT d) AS days, count(DISTINCT week) AS weeks,
       min(d) AS first_d, max(d) AS last_d
FROM c JOIN dr ON c.county = dr.county AND c.year = dr.year
GROUP BY c.county, c.year
"""

CALENDAR_FIELDS_SQL = """
WITH r AS (SELECT county, aqi, epoch_ms, make_timestamp(epoch_ms * 1000) AS ts FROM readings)
SELECT county, aqi, epoch_ms, ts, CAST(ts AS DATE) AS d,
       upper(dayname(CAST(ts AS DATE))) AS weekday, upper(monthname(CAST(ts AS DATE))) AS month,
       CAST(year(CAST(ts AS DATE)) AS INTEGER) AS year,
       CAST((dayofyear(CAST(ts AS DATE) + CAST(6 - dayofweek(CAST(ts AS DATE)) AS INTEGER)) + 6) // 7 AS INTEGER) AS week
FROM r
"""


# Upper bounds of the standard AQI categories, from cleanest to worst.
AQI_CATEGORIES = [
    (50, "GOOD"),
    (100, "MODERATE"),
    (150, "UNHEALTHY_FOR_SENSITIVE_GROUPS"),
    (200, "UNHEALTHY"),
    (300, "VERY_UNHEALTHY"),
]
# Days above the last bound are HAZARDOUS.


def aqi_category(aqi: str = "aqi"):
    expr = F.when(F.col(aqi) <= AQI_CATEGORIES[0][0], F.lit(AQI_CATEGORIES[0][1]))
    for bound, name in AQI_CATEGORIES[1:]:
        expr = expr.when(F.col(aqi) <= bound, F.lit(name))
    return expr.otherwise(F.lit("HAZARDOUS"))


def aqi_category_days(readings: DataFrame) -> DataFrame:
    """county, year, category, days: days per AQI category, by each day's highest reading.

    A county-day counts once, in the category of its greatest AQI; days
    without an AQI value do not count.
    """
    daily = with_day(with_aqi(readings)).groupBy("county", "d").agg(F.max("aqi").alias("max_aqi"))
    return daily.groupBy("county", F.year("d").alias("year"), aqi_category("max_aqi").alias("category")).agg(
        F.count(F.lit(1)).alias("days"))


def county_annual_trend(readings: DataFrame) -> DataFrame:
    """county, years, first_year, last_year, slope_per_year: least-squares trend of annual means.

    The slope is NULL for a county observed in a single year.
    """
    day = with_day(with_aqi(readings)).select("county", "aqi", F.year("d").alias("year"))
    annual = mean_by(day, ["county", "year"])
    return annual.groupBy("county").agg(
        F.count(F.lit(1)).alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope("mean_aqi", F.col("year").cast("double")).alias("slope_per_year"),
    )


AQI_CATEGORY_DAYS_SQL = f"""
WITH daily AS (SELECT county, d, year, max(aqi) AS m FROM ({READINGS_CALENDAR}) GROUP BY county, d, year)
SELECT county, year,
       CASE WHEN m <= 50 THEN 'GOOD' WHEN m <= 100 THEN 'MODERATE'
            WHEN m <= 150 THEN 'UNHEALTHY_FOR_SENSITIVE_GROUPS' WHEN m <= 200 THEN 'UNHEALTHY'
            WHEN m <= 300 THEN 'VERY_UNHEALTHY' ELSE 'HAZARDOUS' END AS category,
       count(*) AS days
FROM daily GROUP BY ALL
"""

COUNTY_ANNUAL_TREND_SQL = f"""
WITH a AS (SELECT county, year, avg(aqi) AS mean_aqi FROM ({READINGS_CALENDAR}) GROUP BY county, year)
SELECT county, count(*) AS years, min(year) AS first_year, max(year) AS last_year,
       regr_slope(mean_aqi, CAST(year AS DOUBLE)) AS slope_per_year
FROM a GROUP BY county
"""


def exceedance_streaks(readings: DataFrame, threshold: int = 100) -> DataFrame:
    """county, year, streaks, longest_days, longest_start, longest_end.

    An exceedance day is a UTC date whose highest AQI reading is above
    ``threshold`` (100 by default: unhealthy for sensitive groups or worse).
    A streak is a run of consecutive exceedance days; it belongs to the year
    it starts in.  Per county and year with a streak: how many streaks
    started, and the longest one (the earliest of equal length).  Streaks
    are found with the "date minus row number" rule over a county's
    exceedance days, a window of at most one row per day.
    """
    daily = with_day(with_aqi(readings)).groupBy("county", "d").agg(F.max("aqi").alias("max_aqi"))
    days = daily.where(F.col("max_aqi") > threshold).select("county", "d")
    in_order = Window.partitionBy("county").orderBy("d")
    islands = days.withColumn("island", F.date_sub("d", F.row_number().over(in_order)))
    streaks = islands.groupBy("county", "island").agg(
        F.min("d").alias("start"), F.max("d").alias("end"), F.count(F.lit(1)).alias("days"))
    longest = F.max_by(F.struct("days", "start", "end"), F.struct("days", -F.unix_date("start")))
    per_year = streaks.groupBy("county", F.year("start").alias("year")).agg(
        F.count(F.lit(1)).alias("streaks"), longest.alias("best"))
    return per_year.select(
        "county", "year", "streaks",
        F.col("best.days").alias("longest_days"),
        F.col("best.start").alias("longest_start"),
        F.col("best.end").alias("longest_end"),
    )


EXCEEDANCE_STREAKS_SQL = f"""
WITH daily AS (SELECT county, d FROM ({READINGS_CALENDAR}) GROUP BY county, d HAVING max(aqi) > 100),
islands AS (SELECT county, d, d - CAST(row_number() OVER (PARTITION BY county ORDER BY d) AS INTEGER) AS island
            FROM daily),
streaks AS (SELECT county, min(d) AS start, max(d) AS "end", count(*) AS days FROM islands GROUP BY county, island),
ranked AS (SELECT *, CAST(year(start) AS INTEGER) AS year,
                  count(*) OVER (PARTITION BY county, year(start)) AS streaks,
                  row_number() OVER (PARTITION BY county, year(start) ORDER BY days DESC, start) AS pos
           FROM streaks)
SELECT county, year, streaks, days AS longest_days, start AS longest_start, "end" AS longest_end
FROM ranked WHERE pos = 1
"""
