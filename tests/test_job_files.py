"""The files the jobs write: one ordered report file, headerless unquoted CSV, ordered parts."""

import glob
import os

from smogscope import jobs
from smogscope.session import checkpoint_root

from .conftest import data_root


def latest_output(spark, name, *parts):
    root = checkpoint_root(spark).replace("file:", "")
    runs = sorted(glob.glob(os.path.join(root, "smogscope", f"{name}-*")), key=os.path.getmtime)
    return os.path.join(runs[-1], *parts)


def part_lines(folder):
    files = sorted(glob.glob(os.path.join(folder, "part-*")))
    # Split on LF only: tokens may hold vertical tabs or other characters that splitlines() breaks on.
    lines = []
    for f in files:
        text = open(f, encoding="utf-8", newline="").read()
        lines.extend(text.split("\n")[:-1] if text else [])
    return lines


def test_ranking_report_file(spark):
    result = [tuple(r) for r in jobs.cleanest_counties(spark, f"{data_root()}/sf0.01").collect()]
    files = glob.glob(os.path.join(latest_output(spark, "cleanest_counties", "report"), "part-*"))
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines == [f"{c}\t{m!r}" for c, m in result]


def test_extremes_report_file(spark):
    jobs.weekday_extremes(spark, f"{data_root()}/sf0.01")
    lines = part_lines(latest_output(spark, "weekday_extremes", "report"))
    assert len(lines) == 2
    assert lines[0].startswith("Lowest day: ") and lines[1].startswith("Highest Day: ")


def test_ingest_writes_headerless_unquoted_csv(spark):
    back = jobs.ingest_json_export(spark, f"{data_root()}/odd")
    lines = part_lines(latest_output(spark, "ingest_json_export", "readings"))
    assert len(lines) == back.count()
    assert all(line.count(",") >= 2 and not line.startswith('"') for line in lines)
    county, aqi, epoch = lines[0].rsplit(",", 2)
    assert int(aqi) >= 0 and int(epoch) > 0


def test_weekly_intermediate_and_change_report(spark):
    result = {r.county: r.change for r in jobs.largest_weekly_change(spark, f"{data_root()}/sf0.01").collect()}
    weekly = part_lines(latest_output(spark, "largest_weekly_change", "weekly"))
    county, week, year, mean = weekly[0].split(",")
    assert len(week) == 2 and len(year) == 4 and float(mean) >= 0
    report = part_lines(latest_output(spark, "largest_weekly_change", "report"))
    assert [line.split("\t")[0] for line in report] == sorted(result)
    assert {c: float(v) for c, v in (line.split("\t") for line in report)} == result


def test_word_count_parts_are_in_byte_order(spark):
    counts = jobs.word_count(spark, f"{data_root()}/sf0.01")
    lines = part_lines(latest_output(spark, "word_count", "report"))
    words = [line.split("\t")[0] for line in lines]
    assert len(words) == counts.count()
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
