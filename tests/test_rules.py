"""Hand-sized cases pinning the calendar, tie and rounding rules of the analyses."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from smogscope.functions.calendar import us_week, utc_date
from smogscope.plans import calendar_stats as cs
from smogscope.plans import county_rankings as cr
from smogscope.plans import readings_filters as rf
from smogscope.plans import reports as rp
from smogscope.plans import weekly_changes as wc


def ms(text, hour=0):
    d = dt.date.fromisoformat(text)
    return int(dt.datetime(d.year, d.month, d.day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)


def readings(spark, spec):
    """spec: {county: 'YYYY-MM-DD=aqi ...'}"""
    rows = []
    for county, text in spec.items():
        for item in text.split():
            day, aqi = item.split("=")
            rows.append((county, int(aqi), ms(day)))
    return spark.createDataFrame(rows, "county string, aqi int, epoch_ms bigint")


@pytest.mark.parametrize("day,year,week", [
    ("2020-01-04", 2020, 1), ("2020-01-05", 2020, 2), ("2020-12-26", 2020, 52),
    ("2020-12-27", 2020, 1), ("2021-01-01", 2021, 1), ("2016-12-31", 2016, 53),
])
def test_us_week(spark, day, year, week):
    row = spark.range(1).select(F.lit(ms(day)).alias("e")).select(utc_date("e").alias("d")).select(
        F.year("d").alias("y"), us_week("d").alias("w")).first()
    assert (row.y, row.w) == (year, week)


def test_us_week_agrees_with_day_counting_over_thirty_years(spark):
    days = spark.range(0, 11323).select(F.date_add(F.lit(dt.date(1995, 1, 1)), F.col("id").cast("int")).alias("d"))
    got = {(r.d): r.w for r in days.select("d", us_week("d").alias("w")).collect()}
    for d, w in got.items():
        saturday = d + dt.timedelta(days=(5 - d.weekday()) % 7)
        assert w == (saturday.timetuple().tm_yday + 6) // 7


def test_dates_ignore_session_time_zone(spark):
    df = spark.createDataFrame([("A", 1, 1577836800000)], "county string, aqi int, epoch_ms bigint")
    assert spark.conf.get("spark.sql.session.timeZone") == "America/Denver"
    row = cs.calendar_fields(df).first()
    assert row.d == dt.date(2020, 1, 1) and row.year == 2020 and row.weekday == "WEDNESDAY"
    assert row.ts == dt.datetime(2020, 1, 1)


def test_largest_weekly_change_cases(spark):
    df = readings(spark, {
        "A": "2020-03-01=10 2020-03-02=20 2020-03-08=45 2020-03-15=15",
        "B": "2020-03-01=50",
        "C": "2020-03-01=90 2020-06-07=20",
        "D": "2020-01-01=10 2020-01-05=20 2020-12-31=90",
        "E": "2020-03-07=10 2020-03-08=40",
    })
    got = {r.county: r.change for r in wc.largest_weekly_change(df).collect()}
    assert got == {"A": 30.0, "B": 0.0, "C": -70.0, "D": -30.0, "E": 30.0}


def test_top_yearly_changes_cases(spark):
    df = readings(spark, {
        "A": "2017-11-12=10 2018-11-11=100 2019-11-10=10",
        "B": "2015-11-08=100 2018-11-11=10",
        "C": "2017-11-12=0 2017-11-13=0 2017-11-14=1 2018-11-11=0 2018-11-12=1 2018-11-13=1",
        "D": "2018-11-11=70",
        "Z": "2017-11-12=0 2018-11-11=500",
    })
    top = wc.top_yearly_changes(df, counties=["A", "B", "C", "D"], k=25)
    lines = [r.line for r in rp.yearly_change_lines(top).orderBy("line_no").collect()]
    assert lines == [
        "0\t00090.00000000,B,46,2018-2015",
        "1\t00090.00000000,A,46,2018-2017",
        "2\t00000.33333400,C,46,2018-2017",
        "3\t00000.00000000,D,46,",
    ]


def test_time_range_bounds(spark):
    rows = [("A", 1, e) for e in (1577836799999, 1577836800000, 1609459198999, 1609459199000, 1609459200000)]
    df = spark.createDataFrame(rows, "county string, aqi int, epoch_ms bigint")
    kept = sorted(r.epoch_ms for r in rf.filter_time_range(df).collect())
    assert kept == [1577836800000, 1609459198999]


def test_ranking_ties_and_short_input(spark):
    df = readings(spark, {"A": "2020-05-01=10", "B": "2020-05-01=10", "C": "2020-05-01=20", "D": "2020-05-01=20"})
    assert [r.county for r in cr.cleanest_counties(df, k=3).collect()] == ["A", "B", "C"]
    assert [r.county for r in cr.worst_counties(df, k=3).collect()] == ["D", "C", "B"]
    assert cr.cleanest_counties(df, k=10).count() == 4


def test_weekday_and_month_extremes(spark):
    df = readings(spark, {"X": "2020-03-02=10 2020-03-09=20 2020-03-06=40 2020-05-05=30"})
    days = {r.extreme: (r.weekday, r.mean_aqi) for r in cs.weekday_extremes(df).collect()}
    months = {r.extreme: (r.month, r.mean_aqi) for r in cs.month_extremes(df).collect()}
    assert days == {"lowest": ("MONDAY", 15.0), "highest": ("FRIDAY", 40.0)}
    assert months == {"lowest": ("MARCH", 23.333333333333332), "highest": ("MAY", 30.0)}
    lines = [r.line for r in rp.extremes_report(df).orderBy("line_no").collect()]
    assert lines == ["Lowest day: MONDAY\t15.0", "Highest Day: FRIDAY\t40.0",
                     "Lowest: MARCH\t23.333333333333332", "Highest: MAY\t30.0"]


def test_extremes_ties_and_empty_input(spark):
    df = readings(spark, {"X": "2020-03-02=10 2020-03-03=10"})
    got = {r.extreme: r.weekday for r in cs.weekday_extremes(df).collect()}
    assert got == {"lowest": "MONDAY", "highest": "TUESDAY"}
    one = readings(spark, {"X": "2020-03-02=10"})
    assert {r.weekday for r in cs.weekday_extremes(one).collect()} == {"MONDAY"}
    assert cs.weekday_extremes(one.limit(0)).count() == 0


def test_null_aqi_is_ignored_but_counted_by_coverage(spark):
    rows = [("A", None, ms("2020-01-01")), ("A", 10, ms("2020-01-01")), ("A", 10, ms("2020-01-01")),
            ("A", None, ms("2020-01-01"))]
    df = spark.createDataFrame(rows, "county string, aqi int, epoch_ms bigint")
    assert cs.mean_by_county(df).first()["n"] == 2
    cov = cs.county_coverage(df).first()
    assert (cov.rows, cov.null_aqi, cov.repeats, cov.days, cov.weeks) == (4, 2, 2, 1, 1)
    assert rf.readings_dedup(df).count() == 2


def test_weekly_means_split_new_year_week(spark):
    df = readings(spark, {"A": "2020-12-31=10 2021-01-01=20 2020-01-02=30"})
    got = sorted((r.year, r.week, r.n, r.mean_aqi) for r in wc.weekly_means(df).collect())
    assert got == [(2020, 1, 2, 20.0), (2021, 1, 1, 20.0)]


def test_names_of_null_numbers_are_null(spark):
    from smogscope.functions.calendar import month_name, weekday_name

    df = spark.createDataFrame([(None,), (1,)], "n int")
    got = [(r.w, r.m) for r in df.select(weekday_name("n").alias("w"), month_name("n").alias("m")).collect()]
    assert sorted(got, key=str) == sorted([(None, None), ("SUNDAY", "JANUARY")], key=str)
