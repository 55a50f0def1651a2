"""What people in a county were exposed to: pollution episodes, trailing means, and the reading known at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.functions.calendar import utc_date
from smogscope.operators.filters import with_aqi
from smogscope.operators.intervals import covering_blocks, day_blocks
from smogscope.operators.merge import latest_records
from smogscope.operators.timelines import DAY_MS, latest_before, merge_episodes, trailing
from smogscope.plans.ingest import EXPORT_LATEST_RECORDS_SQL

#: A reading above this AQI is unhealthy for sensitive groups and belongs to an episode.
UNHEALTHY = 100
EPISODE_GAP_MS = 3 * DAY_MS
EXPOSURE_MS = 30 * DAY_MS


def export_asof_readings(raw: DataFrame, readings: DataFrame) -> DataFrame:
    """oid, county, epoch_ms, aqi, reading_ms, reading_aqi: every current export record with the latest reading by then.

    Only records with a county and a time take part.  The reading is the county's latest at or before the
    record's time, however old; of readings at the same time the greatest AQI counts.
    """
    records = latest_records(raw).where("county is not null and epoch_ms is not null").select("oid", "county", "epoch_ms", "aqi")
    return latest_before(records, with_aqi(readings), "county", "epoch_ms", "aqi").select(
        *records.columns, F.col("latest.time").alias("reading_ms"), F.col("latest.value").alias("reading_aqi"))


def rolling_exposure(readings: DataFrame, span_ms: int = EXPOSURE_MS) -> DataFrame:
    """county, epoch_ms, n, mean_aqi, max_aqi over the ``span_ms`` up to each time at which a county has a reading."""
    points = with_aqi(readings).groupBy("county", "epoch_ms").agg(
        F.count("*").alias("_n"), F.sum("aqi").alias("_total"), F.max("aqi").alias("_top"))
    found = trailing(points, "county", "epoch_ms", span_ms, {"n": F.sum("_n"), "total": F.sum("_total"), "max_aqi": F.max("_top")})
    return found.select("county", "epoch_ms", "n", (F.col("total") / F.col("n")).alias("mean_aqi"), "max_aqi")


def as_episode_parts(readings: DataFrame, above: int = UNHEALTHY) -> DataFrame:
    """Every reading above ``above`` as a part for :func:`~smogscope.operators.timelines.merge_episodes`."""
    return readings.where(F.col("aqi") > F.lit(above)).select(
        "county", F.col("epoch_ms").alias("start_ms"), F.col("epoch_ms").alias("end_ms"), F.lit(1).cast("long").alias("n"), F.col("aqi").alias("peak_aqi"))


def pollution_episodes(readings: DataFrame) -> DataFrame:
    """county, start_ms, end_ms, n, peak_aqi: runs of unhealthy readings with at most 72 hours between neighbours."""
    return merge_episodes(as_episode_parts(readings), "county", EPISODE_GAP_MS)


def regional_episodes(readings: DataFrame) -> DataFrame:
    """Every pollution episode of a county with what the other counties of its state measured meanwhile.

    county, first_d, last_d; then, over the readings of the other counties from the first to the last date: ``readings``,
    ``counties``, ``high_counties`` (with an unhealthy reading) and ``mean_aqi``.  An episode without any has zeros and no mean.
    Counties share a state if the first three characters of their ids are equal.
    """
    day = lambda time: F.floor(F.col(time) / F.lit(DAY_MS))
    state = F.substring("county", 1, 3).alias("state")
    keys, block = ["county", "first", "last"], ["level", "block"]
    daily = with_aqi(readings).groupBy("county", day("epoch_ms").alias("day")).agg(
        F.count("*").alias("n"), F.sum("aqi").alias("total"), F.max("aqi").alias("top"))
    # A county counts in the block that holds its first day within an episode: there, its day before lies ahead of the episode.
    earlier = Window.partitionBy("county").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    high = F.col("top") > F.lit(UNHEALTHY)
    never = F.lit(-1 << 62)
    dated = daily.select(
        "county", "day", "n", "total", F.coalesce(F.max("day").over(earlier), never).alias("before"),
        F.when(high, F.coalesce(F.max(F.when(high, F.col("day"))).over(earlier), never)).alias("high_before"))
    facts = day_blocks(dated, ["county"], "day", [F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("before").alias("before"),
                                                  F.min("high_before").alias("high_before")])
    regional = facts.groupBy(state, *block, "before", "high_before").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.count("*").alias("counties"))
    episodes = pollution_episodes(readings).select("county", state, day("start_ms").alias("first"), day("end_ms").alias("last"))
    pieces = episodes.select("*", F.inline(covering_blocks(F.col("first"), F.col("last"))))
    begins = lambda before: F.when(F.col(before) < F.col("first"), F.col("counties")).otherwise(0)
    around = pieces.join(regional, ["state", *block]).select(
        *keys, "n", "total", begins("before").alias("counties"), begins("high_before").alias("high_counties"))
    own = pieces.join(facts, ["county", *block]).select(
        *keys, -F.col("n"), -F.col("total"), -F.when(F.col("before") < F.col("first"), 1).otherwise(0),
        -F.when(F.col("high_before") < F.col("first"), 1).otherwise(0))
    met = around.union(own).groupBy(*keys).agg(
        F.sum("n").alias("readings"), F.sum("counties").alias("counties"), F.sum("high_counties").alias("high_counties"),
        (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("mean_aqi"))
    date = lambda number: F.date_from_unix_date(F.col(number).cast("int"))
    count = lambda name: F.coalesce(name, F.lit(0).cast("long")).alias(name)
    return episodes.join(met, ["county", "first", "last"], "left").select(
        "county", date("first").alias("first_d"), date("last").alias("last_d"), count("readings"), count("counties"), count("high_counties"), "mean_aqi")


# --- the same results in SQL (DuckDB) --------------------------------------------

EXPORT_ASOF_READINGS_SQL = f"""
WITH e AS (SELECT oid, county, epoch_ms, aqi FROM ({EXPORT_LATEST_RECORDS_SQL}) WHERE county IS NOT NULL AND epoch_ms IS NOT NULL),
r AS (SELECT county, epoch_ms AS reading_ms, max(aqi) AS reading_aqi FROM readings WHERE aqi IS NOT NULL GROUP BY ALL)
SELECT e.oid, e.county, e.epoch_ms, e.aqi, r.reading_ms, r.reading_aqi
FROM e ASOF LEFT JOIN r ON e.county = r.county AND e.epoch_ms >= r.reading_ms
"""

ROLLING_EXPOSURE_SQL = f"""
SELECT DISTINCT county, epoch_ms, count(*) OVER w AS n, avg(aqi) OVER w AS mean_aqi, max(aqi) OVER w AS max_aqi
FROM readings WHERE aqi IS NOT NULL
WINDOW w AS (PARTITION BY county ORDER BY epoch_ms RANGE BETWEEN {EXPOSURE_MS - 1} PRECEDING AND CURRENT ROW)
"""

POLLUTION_EPISODES_SQL = f"""
WITH high AS (SELECT county, epoch_ms, aqi, coalesce(epoch_ms - lag(epoch_ms) OVER (PARTITION BY county ORDER BY epoch_ms) > {EPISODE_GAP_MS}, true) AS begins
              FROM readings WHERE aqi > {UNHEALTHY}),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY county ORDER BY epoch_ms ROWS UNBOUNDED PRECEDING) AS e FROM high)
SELECT county, min(epoch_ms) AS start_ms, max(epoch_ms) AS end_ms, count(*) AS n, max(aqi) AS peak_aqi FROM numbered GROUP BY county, e
"""

REGIONAL_EPISODES_SQL = f"""
WITH e AS (SELECT county, CAST(floor(start_ms / {DAY_MS}) AS INT) AS a, CAST(floor(end_ms / {DAY_MS}) AS INT) AS b FROM ({POLLUTION_EPISODES_SQL})),
r AS (SELECT county AS other, CAST(floor(epoch_ms / {DAY_MS}) AS INT) AS d, aqi FROM readings WHERE aqi IS NOT NULL)
SELECT e.county, DATE '1970-01-01' + a AS first_d, DATE '1970-01-01' + b AS last_d, count(other) AS readings, count(DISTINCT other) AS counties,
       count(DISTINCT other) FILTER (WHERE aqi > {UNHEALTHY}) AS high_counties, avg(aqi) AS mean_aqi
FROM e LEFT JOIN r ON left(other, 3) = left(county, 3) AND other <> county AND d BETWEEN a AND b GROUP BY ALL
"""
