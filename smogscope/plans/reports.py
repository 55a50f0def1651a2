"""Text renderings of the analyses as numbered report lines.

Each function returns ``line_no int, line string``; the lines are written in
``line_no`` order to one file by :func:`smogscope.sources.text_files.write_lines`.
Means are written as the shortest decimal that reads back to the same
double, with at least one digit after the point (15.0, -93.0).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.functions.formatting import double_text, padded_magnitude, two_digit
from smogscope.operators.ranking import number_rows
from smogscope.plans import calendar_stats as cs
from smogscope.plans import county_rankings as cr
from smogscope.plans import ingest as ig
from smogscope.plans import weekly_changes as wc

# Labels of the extremes report by (grouping, extreme).  The two weekday
# labels differ in capitals; readers of the report match them as written.
EXTREME_LABELS = {
    ("weekday", "lowest"): "Lowest day: ",
    ("weekday", "highest"): "Highest Day: ",
    ("month", "lowest"): "Lowest: ",
    ("month", "highest"): "Highest: ",
}


def labelled_extremes(extremes: DataFrame, name_col: str, first_line: int) -> DataFrame:
    """line_no, line for one extremes frame: its lowest row then its highest row."""
    is_low = F.col("extreme") == "lowest"
    label = F.when(is_low, F.lit(EXTREME_LABELS[(name_col, "lowest")])).otherwise(
        F.lit(EXTREME_LABELS[(name_col, "highest")]))
    return extremes.select(
        (F.when(is_low, 0).otherwise(1) + F.lit(first_line)).cast("int").alias("line_no"),
        F.concat(label, F.col(name_col), F.lit("\t"), double_text("mean_aqi")).alias("line"))


def extremes_report(readings: DataFrame) -> DataFrame:
    """The four labelled extremes lines: 'Lowest day: W<TAB>m', 'Highest Day: ...', 'Lowest: M...', 'Highest: ...'.

    Weekday and month means come from one scan (:func:`calendar_stats.calendar_extremes`).
    """
    found = cs.calendar_extremes(readings)
    is_day, is_low = F.col("kind") == "weekday", F.col("extreme") == "lowest"
    label = F.when(is_day & is_low, F.lit(EXTREME_LABELS[("weekday", "lowest")])) \
        .when(is_day, F.lit(EXTREME_LABELS[("weekday", "highest")])) \
        .when(is_low, F.lit(EXTREME_LABELS[("month", "lowest")])) \
        .otherwise(F.lit(EXTREME_LABELS[("month", "highest")]))
    line_no = F.when(is_day, 1).otherwise(3) + F.when(is_low, 0).otherwise(1)
    return found.select(
        line_no.cast("int").alias("line_no"),
        F.concat(label, F.col("name"), F.lit("\t"), double_text("mean_aqi")).alias("line"),
    )


def county_value_lines(df: DataFrame, value_col: str, order: list) -> DataFrame:
    """line_no, line = 'county<TAB>value' numbered in ``order`` (a total order)."""
    numbered = number_rows(df, order, name="line_no")
    return numbered.select(
        "line_no", F.concat(F.col("county"), F.lit("\t"), double_text(value_col)).alias("line"))


def cleanest_lines(cleanest: DataFrame) -> DataFrame:
    """line_no, line = 'county<TAB>mean', the least mean first."""
    return county_value_lines(cleanest, "mean_aqi", [F.col("mean_aqi").asc(), F.col("county").asc()])


def worst_lines(worst: DataFrame) -> DataFrame:
    """line_no, line = 'county<TAB>mean', the greatest mean first."""
    return county_value_lines(worst, "mean_aqi", [F.col("mean_aqi").desc(), F.col("county").desc()])


def cleanest_report(readings: DataFrame) -> DataFrame:
    """The ten cleanest counties of 2020 as report lines."""
    return cleanest_lines(cr.cleanest_counties(readings))


def worst_report(readings: DataFrame) -> DataFrame:
    """The ten worst counties of 2020 as report lines."""
    return worst_lines(cr.worst_counties(readings))


def weekly_change_lines(largest: DataFrame) -> DataFrame:
    """line_no, line = 'county<TAB>change', numbered in county byte order."""
    return county_value_lines(largest, "change", [F.col("county").asc()])


def weekly_change_report(readings: DataFrame) -> DataFrame:
    """Every county's largest weekly change as report lines in county order."""
    return weekly_change_lines(wc.largest_weekly_change(readings))


def yearly_change_lines(top: DataFrame) -> DataFrame:
    """line_no = rank + 1, line = 'rank<TAB>MMMMM.MMMMMMMM,county,WW,year_pair'."""
    body = F.concat_ws(",", padded_magnitude("magnitude"), F.col("county"), two_digit("week"), F.col("year_pair"))
    return top.select(
        (F.col("rank") + 1).cast("int").alias("line_no"),
        F.concat(F.col("rank").cast("string"), F.lit("\t"), body).alias("line"),
    )


def yearly_changes_report(readings: DataFrame) -> DataFrame:
    """The ranked yearly changes of the ten report counties as padded lines."""
    return yearly_change_lines(wc.top_yearly_changes(readings))


# --- oracle statements (DuckDB) ------------------------------------------------

EXTREMES_REPORT_SQL = f"""
WITH w AS ({cs.WEEKDAY_EXTREMES_SQL}), m AS ({cs.MONTH_EXTREMES_SQL})
SELECT CAST(CASE extreme WHEN 'lowest' THEN 1 ELSE 2 END AS INTEGER) AS line_no,
       CASE extreme WHEN 'lowest' THEN 'Lowest day: ' ELSE 'Highest Day: ' END || weekday || chr(9)
         || CAST(mean_aqi AS VARCHAR) AS line FROM w
UNION ALL
SELECT CAST(CASE extreme WHEN 'lowest' THEN 3 ELSE 4 END AS INTEGER),
       CASE extreme WHEN 'lowest' THEN 'Lowest: ' ELSE 'Highest: ' END || month || chr(9)
         || CAST(mean_aqi AS VARCHAR) FROM m
"""

WEEKLY_CHANGE_REPORT_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY county) AS INTEGER) AS line_no,
       county || chr(9) || CAST(change AS VARCHAR) AS line
FROM ({wc.LARGEST_WEEKLY_CHANGE_SQL})
"""

YEARLY_CHANGES_REPORT_SQL = f"""
SELECT CAST(rank + 1 AS INTEGER) AS line_no,
       CAST(rank AS VARCHAR) || chr(9) || printf('%014.8f', magnitude) || ',' || county || ','
         || printf('%02d', week) || ',' || year_pair AS line
FROM ({wc.TOP_YEARLY_CHANGES_SQL})
"""

# Every report over the readings of the export table, whose county ids fit a CSV line.
FULL_ANALYSIS_SQL = f"""
WITH readings AS MATERIALIZED (SELECT * FROM ({ig.INGEST_JSON_EXPORT_SQL}) WHERE NOT regexp_matches(county, '^$|[,\r\n]'))
SELECT 'extremes' AS report, line_no, line FROM ({EXTREMES_REPORT_SQL})
UNION ALL SELECT 'weekly_change', line_no, line FROM ({WEEKLY_CHANGE_REPORT_SQL})
UNION ALL SELECT 'yearly_changes', line_no, line FROM ({YEARLY_CHANGES_REPORT_SQL})
UNION ALL SELECT 'cleanest', CAST(row_number() OVER (ORDER BY mean_aqi, county) AS INTEGER), county || chr(9) || CAST(mean_aqi AS VARCHAR)
FROM ({cr.CLEANEST_COUNTIES_SQL})
UNION ALL SELECT 'worst', CAST(row_number() OVER (ORDER BY mean_aqi DESC, county DESC) AS INTEGER), county || chr(9) || CAST(mean_aqi AS VARCHAR)
FROM ({cr.WORST_COUNTIES_SQL})
"""
