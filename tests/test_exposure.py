"""Joins and windows along time: against SQL on the sample tables, and at the borders where work is divided."""

import random

import pytest
from pyspark.sql import functions as F

from smogscope import jobs
from smogscope.operators.intervals import covering_blocks
from smogscope.operators.timelines import DAY_MS, latest_before, merge_episodes, trailing
from smogscope.plans import exposure as ex

from .conftest import data_root, joined_rows
from .oracle import assert_same

CASES = {
    "export_asof_readings": ex.EXPORT_ASOF_READINGS_SQL,
    "rolling_30_day_exposure": ex.ROLLING_EXPOSURE_SQL,
    "pollution_episodes": ex.POLLUTION_EPISODES_SQL,
    "regional_episodes": ex.REGIONAL_EPISODES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_exposure_equals_sql(spark, name, folder):
    data = f"{data_root()}/{folder}"
    assert_same(getattr(jobs, name)(spark, data), data, CASES[name])


def series(seed, rows, counties="ABB", until=400):
    rng = random.Random(seed)
    return [(rng.choice(counties), rng.randrange(until), rng.randrange(200)) for _ in range(rows)]


@pytest.mark.parametrize("period", [1, 7, 1000])
def test_latest_before_at_every_border(spark, period):
    facts, events = series(1, 60), series(2, 150, "ABBC")
    found = latest_before(spark.createDataFrame(events, "k string, t long, period int"), spark.createDataFrame(facts, "k string, t long, v int"),
                          "k", "t", "v", period).collect()
    expected = [(k, t, x, max(((u, v) for j, u, v in facts if j == k and u <= t), default=None)) for k, t, x in events]
    assert sorted(map(repr, expected)) == sorted(repr((r.k, r.t, r.period, r.latest and tuple(r.latest))) for r in found)


@pytest.mark.parametrize("period", [20, 33, 1000])
def test_trailing_windows_at_every_border(spark, period):
    rows = series(3, 200)
    found = trailing(spark.createDataFrame(rows, "k string, t long, v int"), "k", "t", 20, {"n": F.count("v"), "top": F.max("v")}, period).collect()
    near = {(k, t): [v for j, u, v in rows if j == k and t - 20 < u <= t] for k, t, _ in rows}
    assert sorted(map(tuple, found)) == sorted((k, t, v, len(near[k, t]), max(near[k, t])) for k, t, v in rows)


def test_a_hot_key_is_divided_by_time(spark):
    hot = spark.range(40_000).select(F.lit("hot").alias("k"), (F.col("id") * 3_600_000).alias("t"), F.lit(1).alias("v"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for found in (latest_before(hot, hot, "k", "t", "v"), trailing(hot, "k", "t", 30 * DAY_MS, {"n": F.count("v")})):
            parts = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
            assert len(parts) > 4 and max(parts) < 20_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_episodes_are_the_same_in_any_order_of_merging(spark):
    rows = [(k, t, t, 1, v) for k, t, v in series(4, 150, until=3000)]
    parts = spark.createDataFrame(rows, "county string, start_ms long, end_ms long, n long, peak_aqi int")
    whole = sorted(map(tuple, merge_episodes(parts, "county", 10).collect()))
    expected = []
    for county in "AB":
        times = sorted((t, v) for k, t, _, _, v in rows if k == county)
        for t, v in times:
            if expected and expected[-1][0] == county and t - expected[-1][2] <= 10:
                _, start, _, n, peak = expected.pop()
                expected.append((county, start, t, n + 1, max(peak, v)))
            else:
                expected.append((county, t, t, 1, v))
    assert whole == sorted(expected) and len(whole) > 20
    halves = [merge_episodes(half, "county", 10) for half in parts.randomSplit([0.5, 0.5], seed=5)]
    assert sorted(map(tuple, merge_episodes(halves[0].union(halves[1]), "county", 10).collect())) == whole


def test_blocks_cover_each_day_once(spark):
    spans = [(0, 0), (-3, 5), (7, 8), (8, 63), (1, 9000), (5, 70), (4096, 8191), (17_000, 17_001), (-4097, 4096), (63, 64)]
    frame = spark.createDataFrame(spans, "a long, b long")
    for r in frame.select("a", "b", covering_blocks(F.col("a"), F.col("b")).alias("blocks")).collect():
        days = [d for level, block in r.blocks for d in range(block * 8 ** level, (block + 1) * 8 ** level)]
        assert sorted(days) == list(range(r.a, r.b + 1)) and len(r.blocks) <= 14 * 5


def test_interval_join_compares_no_pairs(spark):
    plan = jobs.regional_episodes(spark, f"{data_root()}/sf0.01")._jdf.queryExecution().toString()
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_episodes_do_not_meet_every_county_of_their_state(spark):
    """Made-up readings: 60 counties with 20 episodes each.  An episode takes a few sums, not a row of every other county."""
    rows = [(f"G01{c:03}", 150, 10 * e * DAY_MS) for c in range(60) for e in range(20)]
    found = ex.regional_episodes(spark.createDataFrame(rows, "county string, aqi int, epoch_ms long"))
    assert joined_rows(found) <= 5 * len(rows)
    assert {(r.readings, r.counties, r.high_counties, r.mean_aqi) for r in found.collect()} == {(59, 59, 59, 150.0)}
