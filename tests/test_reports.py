"""Report lines against DuckDB, report files on disk, and the weekly CSV round trip."""

import glob
import os

import pytest
from pyspark.sql import functions as F

from smogscope import jobs
from smogscope.plans import calendar_stats as cs
from smogscope.functions.formatting import double_text
from smogscope.plans import reports as rp
from smogscope.plans import weekly_changes as wc
from smogscope.sources.text_files import read_lines, write_lines
from smogscope.sources.weekly_csv import read_weekly_csv, write_weekly_csv

from .conftest import data_root
from .oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.extremes_report, rp.EXTREMES_REPORT_SQL),
    (jobs.weekly_change_report, rp.WEEKLY_CHANGE_REPORT_SQL),
    (jobs.yearly_changes_report, rp.YEARLY_CHANGES_REPORT_SQL),
    (jobs.weekly_means_roundtrip, "SELECT county, year, week, mean_aqi FROM (" + wc.WEEKLY_MEANS_SQL + ")"),
    (jobs.largest_weekly_change, wc.LARGEST_WEEKLY_CHANGE_SQL),
    (jobs.weekday_extremes, "SELECT * FROM (" + cs.WEEKDAY_EXTREMES_SQL + ")"),
], ids=["extremes_report", "weekly_change_report", "yearly_changes_report", "weekly_means_roundtrip",
        "largest_weekly_change", "weekday_extremes"])
def test_matches_oracle(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_double_text(spark):
    vals = [15.0, -93.0, 0.0, 25.18972979295824, 0.0005, 1e7, 123456789.5, 2.0 / 3]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r.t for r in df.select(double_text("x").alias("t")).collect()]
    assert got == ["15.0", "-93.0", "0.0", "25.18972979295824", "0.0005", "10000000.0",
                   "123456789.5", "0.6666666666666666"]
    assert [float(t) for t in got] == vals


def test_report_file_is_one_ordered_file(spark, tmp_path):
    lines = spark.createDataFrame([(i, f"line {i}") for i in range(50, 0, -1)], "line_no int, line string")
    out = str(tmp_path / "report")
    write_lines(lines.repartition(5), out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    assert open(parts[0]).read().splitlines() == [f"line {i}" for i in range(1, 51)]
    write_lines(lines.limit(2), out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1 and len(open(parts[0]).read().splitlines()) == 2


def test_yearly_lines_format(spark):
    top = spark.createDataFrame([(0, 186.428572, "G0600070", 46, "2018-2017"), (1, 0.0, "G0800690", 4, "")],
                                "rank int, magnitude double, county string, week int, year_pair string")
    got = [r.line for r in rp.yearly_change_lines(top).orderBy("line_no").collect()]
    assert got == ["0\t00186.42857200,G0600070,46,2018-2017", "1\t00000.00000000,G0800690,04,"]


def test_weekly_csv_round_trip_is_exact(spark, tmp_path):
    rows = [("G1", 2020, 1, 1 / 3), ("G1", 2020, 53, 2.0), ("G2", 2001, 9, 1e-7), ("G3", 2019, 10, 123456.125)]
    df = spark.createDataFrame(rows, "county string, year int, week int, mean_aqi double")
    out = str(tmp_path / "weekly")
    write_weekly_csv(df, out)
    text = "".join(open(p).read() for p in sorted(glob.glob(os.path.join(out, "part-*"))))
    assert "G1,01,2020,0.3333333333333333" in text.splitlines()
    back = sorted(tuple(r) for r in read_weekly_csv(spark, out).collect())
    assert back == sorted(rows)


def test_read_lines_numbers_lines_per_file(spark, tmp_path):
    (tmp_path / "a.txt").write_text("x\r\n\ny z\n")
    (tmp_path / "b.txt").write_text("only")
    (tmp_path / "c.txt").write_text("")
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 1, "x\r"), ("a.txt", 2, ""), ("a.txt", 3, "y z"), ("b.txt", 1, "only")]
    assert spark.range(1).select(F.lit(1)).count() == 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_files_round_trip(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(jobs.scan_text(spark, data_dir), data_dir, "SELECT value FROM note_lines")


def test_report_sink_round_trip(spark):
    data_dir = f"{data_root()}/sf0.01"
    assert_same(jobs.sink_report(spark, data_dir), data_dir, rp.WEEKLY_CHANGE_REPORT_SQL)


def test_number_rows_matches_a_global_row_number(spark):
    from pyspark.sql import Window

    from smogscope.operators.ranking import number_rows

    df = spark.range(5000).selectExpr("id", "CAST((id * 7919) % 1000 AS INT) AS k").repartition(7)
    order = [F.col("k").desc(), F.col("id").asc()]
    got = sorted((r.id, r.line_no) for r in number_rows(df, order).collect())
    want = sorted((r.id, r.n) for r in df.select("id", F.row_number().over(Window.orderBy(*order)).alias("n")).collect())
    assert got == want
    assert number_rows(df.limit(0), order).count() == 0


def test_read_lines_numbers_lines_across_many_blocks(spark, tmp_path):
    texts = {"a.txt": "".join(f"line {i}\n" if i % 5 else "\n" for i in range(400)),
             "b.txt": "short\r\nlast without newline"}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    try:
        got = sorted((os.path.basename(r.path), r.line_no, r.line)
                     for r in read_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = sorted((name, i + 1, line) for name, text in texts.items()
                  for i, line in enumerate(text[:-1].split("\n") if text.endswith("\n") else text.split("\n")))
    assert got == want
