"""How closely the air quality of neighbouring counties moves together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.plans.weekly_changes import WEEKLY_MEANS_SQL, weekly_means
from smogscope.sources.storage import saved

MIN_WEEKS = 52
#: A task compares about this many counties with as many others.
BLOCK_COUNTIES = 1024


def county_comovement(readings: DataFrame, min_weeks: int = MIN_WEEKS, block_counties: int = BLOCK_COUNTIES) -> DataFrame:
    """county_a, county_b, weeks, correlation of the weekly means of every two counties of a state.

    Only weeks in which both have a mean count, and pairs with fewer than ``min_weeks`` of them are left out.  The
    correlation is null if one of the counties never changes.  Counties share a state if the first three characters of their
    ids are equal.

    The counties of a state are divided into blocks, and every two blocks are compared by one task, which
    adds up all their pairs in a few matrix products.
    """
    series = saved(
        weekly_means(readings).groupBy(F.substring("county", 1, 3).alias("state"), "county").agg(
            F.collect_list(F.col("year") * F.lit(64) + F.col("week")).alias("weeks"), F.collect_list("mean_aqi").alias("means"))
        .where(F.size("weeks") >= F.lit(min_weeks)), "weekly-series")
    blocks = series.groupBy("state").agg(F.ceil(F.count("*") / F.lit(block_counties)).alias("blocks"))
    block, other = F.col("block"), F.col("other")
    paired = (
        series.join(blocks, "state").withColumn("block", F.pmod(F.xxhash64("county"), F.col("blocks")))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select("state", F.least(block, other).alias("low"), F.greatest(block, other).alias("high"), "block", "county", "weeks", "means")
    )
    return paired.groupBy("state", "low", "high").applyInArrow(
        lambda rows: _correlations(rows, min_weeks), "county_a string, county_b string, weeks long, correlation double")


def _correlations(rows: pa.Table, min_weeks: int) -> pa.Table:
    """The result for the pairs between two blocks, or within one."""
    rows = rows.take(pa.array(np.argsort(np.array(rows.column("county").to_pylist(), object)))).combine_chunks()
    lists = rows.column("weeks").combine_chunks()
    at = np.repeat(np.arange(len(rows)), np.diff(lists.offsets.to_numpy()))
    weeks, week = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    known, means = np.zeros((len(rows), len(weeks))), np.full((len(rows), len(weeks)), np.nan)
    known[at, week], means[at, week] = 1, rows.column("means").combine_chunks().flatten().to_numpy()
    # Sums of squares are exact enough near a middle value, and zero for a county that never changes.
    means = np.where(known > 0, means - np.nanquantile(means, 0.5, axis=1, method="lower", keepdims=True), 0)
    left, right = (np.flatnonzero(rows.column("block").to_numpy() == rows.column(side)[0].as_py()) for side in ("low", "high"))
    k, m = known[left], means[left]
    l, o = known[right].T, means[right].T
    n = k @ l
    wanted = n >= max(min_weeks, 1)
    if rows.column("low")[0] == rows.column("high")[0]:
        wanted &= left[:, None] < right
    i, j = np.nonzero(wanted)
    n, sum_a, sum_b, square_a, square_b, product = (x[i, j] for x in (n, m @ l, k @ o, m ** 2 @ l, k @ o ** 2, m @ o))
    spread_a, spread_b = square_a - sum_a ** 2 / n, square_b - sum_b ** 2 / n
    with np.errstate(divide="ignore", invalid="ignore"):
        found = (product - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    found[(square_a == 0) | (square_b == 0)] = np.nan
    # Where a county hardly changes in the common weeks, the difference of sums is not exact enough.
    for at in np.flatnonzero((square_a > 0) & (square_b > 0) & ((spread_a < 1e-5 * square_a) | (spread_b < 1e-5 * square_b))):
        common = (k[i[at]] > 0) & (l[:, j[at]] > 0)
        a, b = m[i[at], common], o[common, j[at]]
        a, b = a - a[0], b - b[0]
        found[at] = np.corrcoef(a, b)[0, 1] if a.any() and b.any() else np.nan
    first, second = np.minimum(left[i], right[j]), np.maximum(left[i], right[j])
    counties = rows.column("county")
    return pa.table({
        "county_a": counties.take(pa.array(first)), "county_b": counties.take(pa.array(second)),
        "weeks": pa.array(n.astype(np.int64)), "correlation": pa.array(np.clip(found, -1, 1), from_pandas=True)})


# --- the same result in SQL (DuckDB) -------------------------------------------------

COUNTY_COMOVEMENT_SQL = f"""
WITH w AS ({WEEKLY_MEANS_SQL})
SELECT a.county AS county_a, b.county AS county_b, count(*) AS weeks,
       CASE WHEN min(a.mean_aqi) < max(a.mean_aqi) AND min(b.mean_aqi) < max(b.mean_aqi) THEN corr(a.mean_aqi, b.mean_aqi) END AS correlation
FROM w a JOIN w b ON left(a.county, 3) = left(b.county, 3) AND a.county < b.county AND a.year = b.year AND a.week = b.week
GROUP BY ALL HAVING count(*) >= {MIN_WEEKS}
"""
