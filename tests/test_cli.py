"""The command line lists the jobs and runs one over a data folder."""

import glob
import os

from smogscope.__main__ import available_jobs, main

from .conftest import data_root


def test_every_job_is_listed():
    names = available_jobs()
    assert {"largest_weekly_change", "word_count", "ingest_json_export", "top_yearly_changes"} <= set(names)


def test_run_to_folder(spark, tmp_path):
    out = str(tmp_path / "result")
    assert main(["cleanest_counties", f"{data_root()}/sf0.001", "--out", out, "--format", "csv"]) == 0
    text = "".join(open(p).read() for p in glob.glob(os.path.join(out, "part-*")))
    assert text.startswith("county,mean_aqi")


def test_explain_prints_the_plan(spark, capsys):
    assert main(["mean_by_weekday", f"{data_root()}/sf0.001", "--explain"]) == 0
    printed = capsys.readouterr().out
    assert "ReadSchema: struct<aqi:int,epoch_ms:bigint>" in printed
