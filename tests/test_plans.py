"""Physical plans: no Python in the hot path, pushed filters, pruned columns, bounded top-k;
and results that do not change with partitioning, row order or session time zone."""

import pytest
from pyspark.sql import functions as F

from smogscope.plans import calendar_stats as cs
from smogscope.plans import county_rankings as cr
from smogscope.plans import weekly_changes as wc
from smogscope.plans import words as wd
from smogscope.sources.tables import read_note_lines, read_readings

from .conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def scans(text):
    """Number of Parquet scan nodes in a formatted plan."""
    import re

    return len(re.findall(r"^\(\d+\) Scan parquet", text, re.M))


def plan(df):
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.fixture(scope="module")
def readings(spark):
    return read_readings(spark, f"{data_root()}/sf0.01")


ANALYSES = [cs.weekday_extremes, cs.month_extremes, cs.county_coverage, cs.county_rank_by_year,
            cs.annual_county_means, wc.largest_weekly_change, wc.top_yearly_changes,
            wc.top_weekly_changes, wc.year_over_year, cr.cleanest_counties, cr.worst_counties,
            cs.exceedance_streaks, cs.aqi_category_days, cs.calendar_extremes, wc.county_weekly_anomalies]


@pytest.mark.parametrize("analysis", ANALYSES, ids=[a.__name__ for a in ANALYSES])
def test_no_python_in_plan(readings, analysis):
    text = plan(analysis(readings))
    assert not any(node in text for node in PYTHON_NODES), text


def test_period_filter_reaches_the_scan(readings):
    text = plan(cr.cleanest_counties(readings))
    assert "GreaterThanOrEqual(epoch_ms,1577836800000)" in text
    assert "LessThan(epoch_ms,1609459199000)" in text
    assert "TakeOrderedAndProject" in text


def test_county_list_reaches_the_scan(readings):
    text = plan(wc.top_yearly_changes(readings))
    assert "In(county" in text and "TakeOrderedAndProject" in text


def test_weekday_means_read_two_columns(readings):
    text = plan(cs.mean_by_weekday(readings))
    assert "ReadSchema: struct<aqi:int,epoch_ms:bigint>" in text


def test_top_words_is_bounded(spark):
    text = plan(wd.top_words(read_note_lines(spark, f"{data_root()}/sf0.01")))
    assert "TakeOrderedAndProject" in text


def test_weekly_extremes_reuse_the_window_partitioning(readings):
    text = plan(wc.largest_weekly_change(readings))
    assert text.count("Exchange (") == 2


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("analysis", [cs.weekday_extremes, wc.largest_weekly_change, wc.top_yearly_changes_all_counties,
                                      cs.county_coverage, cr.worst_counties],
                         ids=["weekday_extremes", "largest_weekly_change", "top_yearly_changes_all_counties",
                              "county_coverage", "worst_counties"])
def test_invariant_to_partitioning_and_time_zone(spark, readings, analysis):
    base = rows(analysis(readings))
    shuffled = readings.repartition(13).sortWithinPartitions("epoch_ms", ascending=False)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        assert rows(analysis(shuffled)) == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.session.timeZone", "America/Denver")


def test_copies_collapse_before_the_shuffle(spark):
    import datetime as dt

    from smogscope.operators.merge import latest_records
    from smogscope.sources.tables import EXPORT_SCHEMA

    t1, t2 = dt.datetime(2021, 1, 1), dt.datetime(2021, 2, 1)
    # One record loaded 100,000 times over, next to a few ordinary ones.
    hot = spark.range(100_000).selectExpr(
        "'hot' AS oid", "'G1' AS gisjoin", "7 AS aqi", "named_struct('$numberLong', '5') AS epoch_time",
        "CAST(NULL AS STRING) AS defining_parameter", "CAST(NULL AS STRING) AS site_code", "'S' AS state",
        "id").withColumn("exported_at", F.when(F.col("id") % 2 == 0, F.lit(t1)).otherwise(F.lit(t2))).drop("id")
    cold = spark.createDataFrame([("c1", "G2", 1, ("9",), None, None, "S", t1)], EXPORT_SCHEMA)
    merged = latest_records(hot.unionByName(cold).repartition(8))
    text = plan(merged)
    assert "partial_max" in text and "partial_collect_set" in text
    got = sorted((r.oid, r.versions, r.exported_at) for r in merged.collect())
    assert got == [("c1", 1, t1), ("hot", 2, t2)]


def test_coverage_collapses_repeated_rows_map_side(spark):
    rows = spark.range(50_000).selectExpr("'A' AS county", "5 AS aqi", "1577836800000 AS epoch_ms")
    df = rows.unionByName(spark.createDataFrame([("A", None, 1577836800000)], "county string, aqi int, epoch_ms bigint"))
    cov = cs.county_coverage(df.repartition(8))
    text = plan(cov)
    assert "Functions [1]: [partial_count(1)]" in text
    row = cov.first()
    assert (row.rows, row.null_aqi, row.repeats, row.days) == (50_001, 1, 49_999, 1)


def test_extremes_report_scans_the_readings_once(readings):
    from smogscope.plans import reports as rp

    text = plan(rp.extremes_report(readings))
    assert scans(text) == 1 and "Expand" in text


def test_heavy_hitters_scan_the_text_once(spark):
    lines = read_note_lines(spark, f"{data_root()}/sf0.01")
    result = wd.approx_top_words(lines)
    text = plan(result)
    assert scans(text) <= 1
