"""Air-quality alerts: raised above one AQI, cleared at a lower one, and ended when a county falls silent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.operators.filters import with_aqi
from smogscope.operators.timelines import DAY_MS

RAISED_ABOVE = 150
CLEARED_AT = 100
SILENCE_MS = 7 * DAY_MS


def alert_points(readings: DataFrame) -> DataFrame:
    """county, epoch_ms, aqi: the greatest AQI at each time at which a county has a reading."""
    return with_aqi(readings).groupBy("county", "epoch_ms").agg(F.max("aqi").alias("aqi"))


def alerts(points: DataFrame, period_ms: int = 90 * DAY_MS) -> DataFrame:
    """county, raised_ms, last_ms, peak_aqi, ending: every alert in the result of :func:`alert_points`.

    ``ending`` is 'cleared' (``last_ms`` is the time of the clearing reading), 'silent' or, if neither has happened by
    the latest reading of any county, 'open' (``last_ms`` is the county's last reading in the alert).

    A reading above 150 turns the alert on; one of 100 or less, or a silence, turns it off; others
    leave it as it was.  Runs of equal state are first formed within periods, side by side, so only a few rows of each
    period are put in order for a whole county.
    """
    time = F.col("epoch_ms")
    near = Window.partitionBy("county", F.floor(time / F.lit(period_ms))).orderBy("epoch_ms")
    turned = F.when(F.col("aqi") > RAISED_ABOVE, True).when((F.col("aqi") <= CLEARED_AT) | F.col("silent"), False)
    runs = (
        points.withColumn("period", F.floor(time / F.lit(period_ms)))
        .withColumn("silent", F.coalesce(time - F.lag("epoch_ms").over(near) > SILENCE_MS, F.lit(False)))
        .withColumn("on", F.last(turned, ignorenulls=True).over(near))  # null until the first turn of the period
        .withColumn("begins", F.col("silent") | ~F.col("on").eqNullSafe(F.lag("on").over(near)))
        .withColumn("run", F.count_if("begins").over(near))
        .groupBy("county", "period", "run")
        .agg(F.min("epoch_ms").alias("start"), F.max("epoch_ms").alias("end"), F.max("aqi").alias("peak"), F.first("on").alias("on"))
    )
    ordered = Window.partitionBy("county").orderBy("start")
    found = (
        runs.withColumn("silent", F.coalesce(F.col("start") - F.lag("end").over(ordered) > SILENCE_MS, F.lit(True)))
        .withColumn("on", F.last(F.coalesce("on", F.when(F.col("silent"), False)), ignorenulls=True).over(ordered))
        .withColumn("begins", F.col("on") & (F.col("silent") | ~F.lag("on").over(ordered)))
        .withColumns({"alert": F.count_if("begins").over(ordered), "next": F.lead("start").over(ordered)}).where("on")
        .groupBy("county", "alert")
        .agg(F.min("start").alias("raised_ms"), F.max("end").alias("end"), F.max("peak").alias("peak_aqi"), F.max_by("next", "start").alias("next"))
        .withColumn("now", points.agg(F.max("epoch_ms")).scalar())
    )
    cleared = F.coalesce(F.col("next") - F.col("end") <= SILENCE_MS, F.lit(False))
    return found.select(
        "county", "raised_ms", F.when(cleared, F.col("next")).otherwise(F.col("end")).alias("last_ms"), "peak_aqi",
        F.when(cleared, "cleared").when(F.col("now") - F.col("end") > SILENCE_MS, "silent").otherwise("open").alias("ending"))


# --- the same result in SQL (DuckDB) -------------------------------------------------

ALERTS_SQL = f"""
WITH p AS (SELECT county, epoch_ms, max(aqi) AS aqi FROM readings WHERE aqi IS NOT NULL GROUP BY ALL),
g AS (SELECT *, coalesce(epoch_ms - lag(epoch_ms) OVER w > {SILENCE_MS}, true) AS silent, lead(epoch_ms) OVER w AS next
      FROM p WINDOW w AS (PARTITION BY county ORDER BY epoch_ms)),
s AS (SELECT *, last_value(CASE WHEN aqi > {RAISED_ABOVE} THEN true WHEN aqi <= {CLEARED_AT} OR silent THEN false END IGNORE NULLS)
             OVER (PARTITION BY county ORDER BY epoch_ms) AS active FROM g),
b AS (SELECT *, active AND (silent OR NOT lag(active) OVER (PARTITION BY county ORDER BY epoch_ms)) AS begins FROM s),
n AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY county ORDER BY epoch_ms) AS alert FROM b),
a AS (SELECT county, min(epoch_ms) AS raised_ms, max(epoch_ms) AS last, max(aqi) AS peak_aqi, arg_max(coalesce(next, 1 << 60), epoch_ms) AS next
      FROM n WHERE active GROUP BY county, alert)
SELECT county, raised_ms, CASE WHEN next - last <= {SILENCE_MS} THEN next ELSE last END AS last_ms, peak_aqi,
       CASE WHEN next - last <= {SILENCE_MS} THEN 'cleared' WHEN (SELECT max(epoch_ms) FROM p) - last > {SILENCE_MS} THEN 'silent' ELSE 'open' END AS ending
FROM a
"""
