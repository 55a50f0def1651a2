"""Entry points: each function takes ``(spark, data_dir)``, reads the tables
stored under ``data_dir`` and returns the result DataFrame of one analysis.

Jobs whose result is also a file (reports, CSV exports, round trips) write
it into the folder ``out``, replacing their earlier output there, and return the
DataFrame of what was written.  By default ``out`` is a fresh folder under the
session's ``spark.checkpoint.dir``.  Analyses of readings also take readings CSV:
a path that ends in ``.csv`` in place of the data folder.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.plans import alerts as al
from smogscope.plans import calendar_stats as cs
from smogscope.plans import comovement as cm
from smogscope.plans import county_rankings as cr
from smogscope.plans import export_current as ec
from smogscope.plans import export_history as eh
from smogscope.plans import export_summaries as es
from smogscope.plans import exposure as ex
from smogscope.plans import ingest as ig
from smogscope.plans import log_index as li
from smogscope.plans import profiles as pf
from smogscope.plans import readings_filters as rf
from smogscope.plans import releases as rl
from smogscope.plans import reports as rp
from smogscope.plans import rollups as ru
from smogscope.plans import weekly_changes as wc
from smogscope.plans import words as wd
from smogscope.session import work_dir
from smogscope.sources.export_json import read_export_json
from smogscope.sources.storage import saved
from smogscope.sources.readings_csv import read_readings_csv, write_readings_csv
from smogscope.sources.text_files import (
    read_lines, read_text, write_lines, write_sorted_lines, write_text_files,
)
from smogscope.sources.tables import read_export, read_note_lines, read_reading_lines, read_readings
from smogscope.sources.weekly_csv import read_weekly_csv, write_weekly_csv


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readings table of a data folder, or readings CSV if the path ends in ``.csv``."""
    return read_readings_csv(spark, data_dir) if data_dir.endswith(".csv") else read_readings(spark, data_dir)


def _with_report(spark: SparkSession, name: str, result: DataFrame,
                 lines: Callable[[DataFrame], DataFrame], out: str | None = None) -> DataFrame:
    """Write ``lines(result)`` as the report file ``<out>/report`` and return ``result``.

    ``out`` defaults to a fresh folder for job ``name``.  Only for small
    results (a few rows per county at most): the result is stored, so that
    the report and the caller share one computation.
    """
    result = saved(result, f"{name}-result")
    write_lines(lines(result), f"{out or work_dir(spark, name)}/report")
    return result


# --- calendar statistics ---------------------------------------------------------

def calendar_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.calendar_fields(_readings(spark, data_dir))


def mean_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.mean_by_weekday(_readings(spark, data_dir))


def mean_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.mean_by_month(_readings(spark, data_dir))


def mean_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.mean_by_county(_readings(spark, data_dir))


def weekday_extremes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Weekday extremes; also written as the 'Lowest day' / 'Highest Day' report file."""
    return _with_report(spark, "weekday_extremes", cs.weekday_extremes(_readings(spark, data_dir)),
                        lambda r: rp.labelled_extremes(r, "weekday", first_line=1), out)


def month_extremes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Month extremes; also written as the 'Lowest' / 'Highest' report file."""
    return _with_report(spark, "month_extremes", cs.month_extremes(_readings(spark, data_dir)),
                        lambda r: rp.labelled_extremes(r, "month", first_line=1), out)


def weekday_extremes_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.weekday_extremes_by_year(_readings(spark, data_dir))


def county_weekday_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.county_weekday_extremes(_readings(spark, data_dir))


def county_month_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.county_month_extremes(_readings(spark, data_dir))


def daily_county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.daily_county_means(_readings(spark, data_dir))


def daily_series_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.daily_series_filled(_readings(spark, data_dir))


def annual_county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.annual_county_means(_readings(spark, data_dir))


def monthly_county_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.monthly_county_means(_readings(spark, data_dir))


def county_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.county_rank_by_year(_readings(spark, data_dir))


def county_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.county_coverage(_readings(spark, data_dir))


def approx_county_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.approx_county_percentiles(_readings(spark, data_dir))


# --- rankings and selections -------------------------------------------------

def cleanest_counties(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ten cleanest counties of 2020; also written as 'county<TAB>mean' report lines."""
    return _with_report(spark, "cleanest_counties", cr.cleanest_counties(_readings(spark, data_dir)), rp.cleanest_lines, out)


def worst_counties(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The ten worst counties of 2020; also written as 'county<TAB>mean' report lines."""
    return _with_report(spark, "worst_counties", cr.worst_counties(_readings(spark, data_dir)), rp.worst_lines, out)


def filter_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.filter_time_range(_readings(spark, data_dir))


def filter_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.filter_counties(_readings(spark, data_dir))


def readings_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rf.readings_dedup(_readings(spark, data_dir))


# --- weekly and yearly changes -------------------------------------------------

def weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.weekly_means(_readings(spark, data_dir))


def weekly_means_roundtrip(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Weekly means written as 'county,WW,year,mean' files and read back with a declared schema."""
    path = f"{out or work_dir(spark, 'weekly_means_roundtrip')}/weekly"
    write_weekly_csv(wc.weekly_means(_readings(spark, data_dir)), path)
    return read_weekly_csv(spark, path)


def week_over_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.week_over_week(_readings(spark, data_dir))


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.year_over_year(_readings(spark, data_dir))


def largest_weekly_change(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Largest weekly change per county, in two steps joined by a stored table.

    The weekly means are written as comma-separated files and read back,
    which also cuts the lineage; the change report is then written as
    'county<TAB>change' lines in county order.
    """
    out = out or work_dir(spark, "largest_weekly_change")
    write_weekly_csv(wc.weekly_means(_readings(spark, data_dir)), f"{out}/weekly")
    result = wc.largest_change_of_weekly(read_weekly_csv(spark, f"{out}/weekly"))
    return _with_report(spark, "largest_weekly_change", result, rp.weekly_change_lines, out=out)


def largest_weekly_change_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.largest_weekly_change_by_year(_readings(spark, data_dir))


def top_weekly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.top_weekly_changes(_readings(spark, data_dir))


def largest_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.largest_yearly_change(_readings(spark, data_dir))


def top_yearly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.top_yearly_changes(_readings(spark, data_dir))


def top_yearly_changes_all_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.top_yearly_changes_all_counties(_readings(spark, data_dir))


# --- station-log words ---------------------------------------------------------

def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.tokenize(read_note_lines(spark, data_dir))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.word_count_by_file(read_note_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.top_words(read_note_lines(spark, data_dir))


def log_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.log_keywords(read_note_lines(spark, data_dir))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.approx_distinct_words(read_note_lines(spark, data_dir))


def approx_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return wd.approx_top_words(read_note_lines(spark, data_dir))


# --- ingest ----------------------------------------------------------------------

def scan_readings_csv(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Typed readings of every good CSV line; bad non-empty lines go to a quarantine folder."""
    lines = read_reading_lines(spark, data_dir)
    ig.reading_lines_rejects(lines).write.mode("overwrite").parquet(
        f"{out or work_dir(spark, 'scan_readings_csv')}/quarantine")
    return ig.scan_readings_csv(lines)


def reading_lines_suspect_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.reading_lines_suspect_times(read_reading_lines(spark, data_dir))


def reading_lines_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.reading_lines_rejects(read_reading_lines(spark, data_dir))


def ingest_json_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Flatten the export records into readings CSV (and a quarantine); return the CSV read back."""
    return _ingest(spark, read_export(spark, data_dir), out or work_dir(spark, "ingest_json_export"))


def ingest(spark: SparkSession, json_paths: str | Sequence[str], out: str, record_per_line: bool = False) -> DataFrame:
    """Turn export files into ``<out>/readings`` (headerless CSV) and ``<out>/quarantine``; return the readings.

    ``record_per_line`` reads arrays with one record per line in parallel.
    """
    return _ingest(spark, read_export_json(spark, json_paths, record_per_line), out)


def _ingest(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    ig.export_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine")
    write_readings_csv(ig.ingest_export(raw), f"{out}/readings")
    return read_readings_csv(spark, f"{out}/readings")


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.export_quarantine(read_export(spark, data_dir))


def export_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ig.export_batch_profile(read_export(spark, data_dir))


def export_latest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all export batches into a fresh current-record table and return its latest version."""
    target = f"{work_dir(spark, 'export_latest_records')}/current"
    version = ec.upsert_export(spark, target, read_export(spark, data_dir))
    return ec.read_current(spark, target, version)


def word_count(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Token counts; also written as 'word<TAB>count' lines in word byte order (ordered part files)."""
    counts = wd.word_count(read_note_lines(spark, data_dir))
    lines = counts.select("word", F.concat_ws("\t", "word", F.col("count").cast("string")).alias("line"))
    path = f"{out or work_dir(spark, 'word_count')}/report"
    write_sorted_lines(lines, path, order_col="word")
    word, count = F.substring_index("value", "\t", 1), F.substring_index("value", "\t", -1)
    return spark.read.text(path).select(word.alias("word"), count.cast("bigint").alias("count"))


# --- reports -----------------------------------------------------------------------

def extremes_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _with_report(spark, "extremes_report", rp.extremes_report(_readings(spark, data_dir)), lambda lines: lines, out)


def weekly_change_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _with_report(spark, "weekly_change_report", rp.weekly_change_report(_readings(spark, data_dir)), lambda lines: lines, out)


def yearly_changes_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    return _with_report(spark, "yearly_changes_report", rp.yearly_changes_report(_readings(spark, data_dir)), lambda lines: lines, out)


# --- profiles and forecasts ----------------------------------------------------------

def county_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.county_profile_clusters(_readings(spark, data_dir))


def weekly_aqi_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.weekly_aqi_forecast(_readings(spark, data_dir))


def weekly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.weekly_forecast_backtest(_readings(spark, data_dir))


# --- text files and report sinks -----------------------------------------------------

def scan_text(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Station-log lines written out as text files (one per log) and scanned back, one row per line."""
    out = f"{out or work_dir(spark, 'scan_text')}/notes"
    write_text_files(read_note_lines(spark, data_dir), out)
    return read_text(spark, out).select("value")


def sink_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The weekly change report written to its single file and read back with line numbers."""
    out = f"{out or work_dir(spark, 'sink_report')}/report"
    write_lines(rp.weekly_change_report(_readings(spark, data_dir)), out)
    return read_lines(spark, out).select(F.col("line_no").cast("int").alias("line_no"), "line")


# --- further analyses -------------------------------------------------------------------

def aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.aqi_category_days(_readings(spark, data_dir))


def exceedance_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.exceedance_streaks(_readings(spark, data_dir))


def county_annual_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.county_annual_trend(_readings(spark, data_dir))


def county_weekly_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return wc.county_weekly_anomalies(_readings(spark, data_dir))


def export_correction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return eh.export_correction_log(read_export(spark, data_dir))


def pollutant_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return eh.pollutant_mix_by_state(read_export(spark, data_dir))


def annual_mean_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    return es.annual_mean_vintages(read_export(spark, data_dir))


def county_annual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return es.county_annual_summary(read_export(spark, data_dir))


def readings_export_reconciliation(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Agreement of readings and current export records; the points that disagree go to ``<out>/disagreements``."""
    points = saved(es.compare_points(read_readings(spark, data_dir), read_export(spark, data_dir)), "compared-points")
    points.where("status <> 'equal'").write.mode("overwrite").parquet(
        f"{out or work_dir(spark, 'readings_export_reconciliation')}/disagreements")
    return es.reconciliation(points)


def yearly_release_changes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Publish yearly releases of the readings to ``<out>/releases`` and return what changed in each."""
    return rl.publish_releases(read_export(spark, data_dir), f"{out or work_dir(spark, 'yearly_release_changes')}/releases")


def export_summary_rollup(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Store a summary of each monitor site and year in ``<out>/summaries`` and add them up by county, state and overall."""
    path = f"{out or work_dir(spark, 'export_summary_rollup')}/summaries"
    ru.site_summaries(read_export(spark, data_dir)).write.parquet(path)
    return ru.roll_up(spark.read.parquet(path))


def log_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the search index of the station logs to ``<out>/index`` and return it."""
    return li.write_index(read_note_lines(spark, data_dir), f"{out or work_dir(spark, 'log_index')}/index")


def county_comovement(spark: SparkSession, data_dir: str) -> DataFrame:
    return cm.county_comovement(_readings(spark, data_dir))


# --- exposure ------------------------------------------------------------------------------

def export_asof_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.export_asof_readings(read_export(spark, data_dir), read_readings(spark, data_dir))


def rolling_30_day_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.rolling_exposure(_readings(spark, data_dir))


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.pollution_episodes(_readings(spark, data_dir))


def aqi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.alerts(al.alert_points(_readings(spark, data_dir)))


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.regional_episodes(_readings(spark, data_dir))


# --- from raw exports to all reports ------------------------------------------------------

def full_analysis_run(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """:func:`analyse_exports` over the export table."""
    return _analyse(spark, read_export(spark, data_dir), out or work_dir(spark, "full_analysis_run"))


def analyse_exports(spark: SparkSession, json_paths: str | Sequence[str], out: str, record_per_line: bool = False) -> DataFrame:
    """Turn export files into readings CSV and produce every AQI report from that CSV.

    Writes ``<out>/readings``, ``<out>/quarantine`` and one file for each report in ``<out>/reports/<name>``, and
    returns the report lines: report, line_no, line.  A county id that a CSV line cannot carry sends
    its record to the quarantine.
    """
    return _analyse(spark, read_export_json(spark, json_paths, record_per_line), out)


def _analyse(spark: SparkSession, raw: DataFrame, out: str) -> DataFrame:
    fits = F.coalesce(F.col("gisjoin").rlike(r"^[^,\r\n]+\z"), F.lit(True))  # a missing county is found by the ingest
    unfit = raw.where(~fits).select("oid", "exported_at", F.lit("unfit_county").alias("reason"))
    ig.export_quarantine(raw.where(fits)).union(unfit).write.mode("overwrite").parquet(f"{out}/quarantine")
    write_readings_csv(ig.ingest_export(raw.where(fits)), f"{out}/readings")
    readings = read_readings_csv(spark, f"{out}/readings")
    reports = {
        "extremes": rp.extremes_report(readings),
        "weekly_change": rp.weekly_change_report(readings),
        "yearly_changes": rp.yearly_changes_report(readings),
        "cleanest": rp.cleanest_report(readings),
        "worst": rp.worst_report(readings),
    }
    for name, lines in reports.items():
        write_lines(lines, f"{out}/reports/{name}")
    written = read_lines(spark, [f"{out}/reports/{name}" for name in reports])
    return written.select(F.element_at(F.split("path", "/"), -2).alias("report"), F.col("line_no").cast("int").alias("line_no"), "line")
