"""Export summaries, filled series, keywords, backtest and the full run against DuckDB."""

import datetime as dt

import pytest

from smogscope import jobs
from smogscope.plans import calendar_stats as cs
from smogscope.plans import export_summaries as es
from smogscope.plans import reports as rp
from smogscope.plans import words as wd
from smogscope.sources.tables import EXPORT_SCHEMA

from .conftest import data_root
from .oracle import assert_same

CASES = [
    (jobs.annual_mean_vintages, es.ANNUAL_MEAN_VINTAGES_SQL),
    (jobs.county_annual_summary, es.COUNTY_ANNUAL_SUMMARY_SQL),
    (jobs.readings_export_reconciliation, es.READINGS_EXPORT_RECONCILIATION_SQL),
    (jobs.daily_series_filled, cs.DAILY_SERIES_FILLED_SQL),
    (jobs.log_keywords, wd.LOG_KEYWORDS_SQL),
    (jobs.full_analysis_run, rp.FULL_ANALYSIS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _record(oid, county, aqi, read, exported, pollutant="OZONE"):
    epoch = int(dt.datetime(*read, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return oid, county, aqi, (str(epoch),), pollutant, "1", "Utah", dt.datetime(*exported, tzinfo=dt.timezone.utc)


def test_vintages_follow_corrections_and_invalid_versions(spark):
    rows = [_record("a", "X", 10, (2019, 5, 1), (2020, 1, 1)), _record("a", "X", 30, (2019, 5, 1), (2022, 1, 1)),
            _record("b", "X", 50, (2019, 6, 1), (2020, 1, 1)), _record("b", "X", None, (2019, 6, 1), (2021, 1, 1)),
            _record("c", None, 5, (2019, 6, 1), (2023, 1, 1))]
    found = es.annual_mean_vintages(spark.createDataFrame(rows * 2, EXPORT_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [
        ("X", 2019, 2020, 2, 30.0), ("X", 2019, 2021, 1, 10.0), ("X", 2019, 2022, 1, 30.0), ("X", 2019, 2023, 1, 30.0)]


def test_full_run_from_files_quarantines_unfit_counties(spark, tmp_path):
    made = '{"_id":{"$oid":"%s"},"GISJOIN":"%s","aqi":%d,"epoch_time":{"$numberLong":"1580000000000"}}'
    (tmp_path / "utah.json").write_text("[" + ",".join(made % x for x in [("1", "A", 7), ("2", "B,C", 8), ("3", "", 9), ("4", " D", 5)]) + "]")
    out = str(tmp_path / "out")
    for _ in range(2):
        found = jobs.analyse_exports(spark, str(tmp_path / "utah.json"), out)
    assert [r.line for r in found.where("report = 'cleanest'").orderBy("line_no").collect()] == [" D\t5.0", "A\t7.0"]
    assert spark.read.parquet(f"{out}/quarantine").where("reason = 'unfit_county'").count() == 2
