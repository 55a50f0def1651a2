"""Each readings analysis against its DuckDB statement, on the small and the odd tables."""

import pytest

from smogscope import jobs
from smogscope.plans import calendar_stats as cs
from smogscope.plans import county_rankings as cr
from smogscope.plans import readings_filters as rf
from smogscope.plans import weekly_changes as wc

from .conftest import data_root
from .oracle import assert_same

CASES = [
    (jobs.mean_by_weekday, cs.MEAN_BY_WEEKDAY_SQL),
    (jobs.mean_by_month, cs.MEAN_BY_MONTH_SQL),
    (jobs.mean_by_county, cs.MEAN_BY_COUNTY_SQL),
    (jobs.weekday_extremes, cs.WEEKDAY_EXTREMES_SQL),
    (jobs.month_extremes, cs.MONTH_EXTREMES_SQL),
    (jobs.weekday_extremes_by_year, cs.WEEKDAY_EXTREMES_BY_YEAR_SQL),
    (jobs.county_weekday_extremes, cs.COUNTY_WEEKDAY_EXTREMES_SQL),
    (jobs.county_month_extremes, cs.COUNTY_MONTH_EXTREMES_SQL),
    (jobs.daily_county_means, cs.DAILY_COUNTY_MEANS_SQL),
    (jobs.annual_county_means, cs.ANNUAL_COUNTY_MEANS_SQL),
    (jobs.monthly_county_means, cs.MONTHLY_COUNTY_MEANS_SQL),
    (jobs.county_rank_by_year, cs.COUNTY_RANK_BY_YEAR_SQL),
    (jobs.county_coverage, cs.COUNTY_COVERAGE_SQL),
    (jobs.calendar_fields, cs.CALENDAR_FIELDS_SQL),
    (jobs.cleanest_counties, cr.CLEANEST_COUNTIES_SQL),
    (jobs.worst_counties, cr.WORST_COUNTIES_SQL),
    (jobs.filter_time_range, rf.FILTER_TIME_RANGE_SQL),
    (jobs.filter_counties, rf.FILTER_COUNTIES_SQL),
    (jobs.readings_dedup, rf.READINGS_DEDUP_SQL),
    (jobs.weekly_means, wc.WEEKLY_MEANS_SQL),
    (jobs.week_over_week, wc.WEEK_OVER_WEEK_SQL),
    (jobs.year_over_year, wc.YEAR_OVER_YEAR_SQL),
    (jobs.largest_weekly_change, wc.LARGEST_WEEKLY_CHANGE_SQL),
    (jobs.largest_weekly_change_by_year, wc.LARGEST_WEEKLY_CHANGE_BY_YEAR_SQL),
    (jobs.top_weekly_changes, wc.TOP_WEEKLY_CHANGES_SQL),
    (jobs.largest_yearly_change, wc.LARGEST_YEARLY_CHANGE_SQL),
    (jobs.top_yearly_changes, wc.TOP_YEARLY_CHANGES_SQL),
    (jobs.top_yearly_changes_all_counties, wc.TOP_YEARLY_CHANGES_ALL_COUNTIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)
