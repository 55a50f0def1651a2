"""Releases, summaries, alerts, co-movement and the search index: against SQL on the sample tables, and on small cases."""

import math
import random
import uuid

import pytest

from smogscope import jobs
from smogscope.operators.timelines import DAY_MS
from smogscope.plans import alerts as al
from smogscope.plans import comovement as cm
from smogscope.plans import log_index as li
from smogscope.plans import releases as rl

from .conftest import data_root, joined_rows
from .oracle import assert_same, duck_rows

CASES = {
    "yearly_release_changes": rl.RELEASE_CHANGES_SQL,
    "aqi_alerts": al.ALERTS_SQL,
    "county_comovement": cm.COUNTY_COMOVEMENT_SQL,
    "log_index": li.LOG_INDEX_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_equals_sql(spark, name, folder):
    data = f"{data_root()}/{folder}"
    assert_same(getattr(jobs, name)(spark, data), data, CASES[name])


def plain_alerts(points):
    """Walk through the readings in order of time."""
    made, now = [], max(t for _, t, _ in points)
    for county in sorted({c for c, _, _ in points}):
        on = before = None
        for t, v in sorted((t, v) for c, t, v in points if c == county):
            if on and t - before > al.SILENCE_MS:
                made.append((county, *on, "silent"))
                on = None
            if on:
                on = (on[0], t, max(on[2], v))
                if v <= 100:
                    made.append((county, *on, "cleared"))
                    on = None
            elif v > 150:
                on = (t, t, v)
            before = t
        if on:
            made.append((county, *on, "silent" if now - before > al.SILENCE_MS else "open"))
    return made


@pytest.mark.parametrize("period_days", [1, 5, 90])
def test_alerts_at_every_border(spark, period_days):
    rng = random.Random(period_days)
    points = {(c, rng.randrange(-200, 400) * DAY_MS // 2): rng.choice([90, 100, 101, 120, 150, 151, 200]) for c in "ABCD" for _ in range(220)}
    points = [(c, t, v) for (c, t), v in points.items() if c != "D" or t < 100 * DAY_MS]
    found = al.alerts(spark.createDataFrame(points, "county string, epoch_ms long, aqi int"), period_days * DAY_MS)
    expected = plain_alerts(points)
    assert sorted(map(tuple, found.collect())) == expected and {e for *_, e in expected} >= {"cleared", "silent"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_summaries_stay_within_their_errors(spark, folder):
    data = f"{data_root()}/{folder}"
    _, rows = duck_rows(data, f"SELECT state, county, site_code, CAST(year(make_timestamp(epoch_ms * 1000)) AS INT), oid, aqi FROM ({VALID_SQL})")
    groups = {}
    for state, county, site, year, oid, aqi in rows:
        for level, place in {"site": (state, county, site), "county": (state, county, None), "state": (state, None, None), "all": (None,) * 3}.items():
            groups.setdefault((level, *place, year), []).append((oid, aqi))
    found = jobs.export_summary_rollup(spark, data).collect()
    assert {tuple(r[:5]) for r in found} == set(groups) and len(found) == len(groups)
    for r in found:
        held = groups[tuple(r[:5])]
        distinct = len({oid for oid, _ in held})
        assert r.n_rows == len(held) and abs(r.records - distinct) <= max(1, 0.1 * distinct)
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            below, upto = sum(a < value for _, a in held), sum(a <= value for _, a in held)
            rank, slack = math.ceil(q * len(held)), 0.02 * len(held)
            assert upto > below and below + 1 <= rank + slack and upto >= rank - slack


VALID_SQL = f"SELECT *, gisjoin AS county FROM (SELECT *, {rl.EXPORT_REASON_SQL} AS reason FROM ({rl.EXPORT_WITH_EPOCH_SQL})) WHERE reason IS NULL"


def test_constant_counties_have_no_correlation(spark):
    rows = [(c, v(w), w * 7 * DAY_MS) for w in range(60) for c, v in
            {"G10a": lambda w: w, "G10b": lambda w: 200 - 2 * w, "G10c": lambda w: 7, "G20a": lambda w: w}.items()]
    found = cm.county_comovement(spark.createDataFrame(rows, "county string, aqi int, epoch_ms long")).collect()
    assert {(r.county_a, r.county_b): r.correlation for r in found} == {
        ("G10a", "G10b"): pytest.approx(-1), ("G10a", "G10c"): None, ("G10b", "G10c"): None}


def test_comovement_of_many_counties_joins_no_weeks(spark):
    """Made-up readings of 40 counties over 60 weeks, in one block and in several; one county changes only in its last week."""
    rng = random.Random(2)
    rows = [(f"G10{c:02}", 5 + (w == 60) * 1000 if c == 0 else rng.randrange(99), w * 7 * DAY_MS) for c in range(40) for w in range(1, 61) if c != 1 or w < 60]
    readings = spark.createDataFrame(rows, "county string, aqi int, epoch_ms long")
    whole, parts = cm.county_comovement(readings), cm.county_comovement(readings, block_counties=9)
    assert joined_rows(whole) + joined_rows(parts) <= 80
    found = {(r.county_a, r.county_b): (r.weeks, r.correlation) for r in whole.collect()}
    assert len(found) == 40 * 39 // 2 and found["G1000", "G1001"] == (59, None)
    again = {(r.county_a, r.county_b): (r.weeks, r.correlation) for r in parts.collect()}
    assert again.keys() == found.keys() and all(again[k] == pytest.approx(found[k]) for k in found if None not in found[k])


def test_one_word_is_looked_up_by_a_pushed_filter(spark, scratch_dir):
    out = f"{scratch_dir}/{uuid.uuid4().hex}"
    lines = spark.createDataFrame([("a", 2, "x y x"), ("a", 1, "x"), ("b", 1, "y"), ("b", 2, "")], "path string, line_no long, value string")
    li.write_index(lines, out)
    found = li.find_word(spark, out, "x")
    assert [tuple(r) for r in found.collect()] == [("x", "a", 3, [1, 2])]
    assert "EqualTo(word,x)" in found._jdf.queryExecution().toString()


def test_more_text_is_indexed_by_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(li, "TASK_CHARS", 100)
    out = f"{scratch_dir}/{uuid.uuid4().hex}"
    lines = spark.createDataFrame([("a", i, f"w{i:04} w{i:04} all") for i in range(200)], "path string, line_no long, value string")
    found = li.write_index(lines, out)
    assert len(found.inputFiles()) > 20
    assert {r.word: (r.n, r.line_nos) for r in found.collect()} == {f"w{i:04}": (2, [i]) for i in range(200)} | {"all": (200, list(range(200)))}
