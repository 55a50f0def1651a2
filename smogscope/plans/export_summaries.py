"""County summaries of the monitoring exports, and how they compare with the readings table.

Exports correct and complete each other over the years, so every summary first
settles which version of a record is in force.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogscope.functions.calendar import utc_date
from smogscope.operators.merge import latest_records
from smogscope.plans.ingest import (
    EXPORT_LATEST_RECORDS_SQL, EXPORT_REASON_SQL, EXPORT_WITH_EPOCH_SQL, export_epoch_ms, export_reason,
)

# Columns of the annual summary and the pollutants whose days they count.
POLLUTANT_DAYS = {
    "ozone_days": "OZONE", "pm25_days": "PM2.5", "pm10_days": "PM10",
    "no2_days": "NO2", "co_days": "CO", "so2_days": "SO2",
}


def annual_mean_vintages(raw: DataFrame) -> DataFrame:
    """county, year, as_of, n, mean_aqi: each annual mean as it was known at the end of every export year.

    At the end of ``as_of`` a record counts with its latest version exported by then, or not at all
    if that version is invalid.  A version adds its AQI to its group in the year it comes into force
    and takes it out in the year the next one replaces it; only these changes are summed, so records
    are not repeated for each export year.
    """
    exported = F.year(utc_date(F.unix_millis("exported_at")))
    valid = export_reason().isNull()
    version = F.struct(
        "exported_at", F.when(valid, F.col("gisjoin")).alias("county"),
        F.when(valid, F.year(utc_date(export_epoch_ms()))).alias("year"), F.when(valid, F.col("aqi")).alias("aqi"))
    in_force = raw.groupBy("oid", exported.alias("as_of")).agg(F.max(version).alias("v"))
    replaced = F.lead("as_of").over(Window.partitionBy("oid").orderBy("as_of"))
    change = lambda at, sign: F.struct(at.alias("as_of"), F.lit(sign).alias("n"), (F.col("v.aqi") * sign).cast("long").alias("total"))
    changes = (
        in_force.withColumn("replaced", replaced).where("v.aqi is not null")
        .select("v.county", "v.year", F.inline(F.array(change(F.col("as_of"), 1), change(F.col("replaced"), -1))))
        .where("as_of is not null")
        .groupBy("county", "year", "as_of").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
    # One group has at most one change for each export year.
    groups = changes.groupBy("county", "year").agg(F.collect_list(F.struct("as_of", "n", "total")).alias("changes"))
    export_years = raw.select(exported.alias("as_of")).distinct().agg(F.collect_list("as_of")).scalar()
    known = F.filter("changes", lambda c: c["as_of"] <= F.col("as_of"))
    sum_of = lambda field: F.aggregate(known, F.lit(0).cast("long"), lambda total, c: total + c[field])
    return (
        groups.withColumn("export_years", export_years).withColumn("as_of", F.explode("export_years"))
        .select("county", "year", "as_of", sum_of("n").alias("n"), sum_of("total").alias("total"))
        .where("n > 0").select("county", "year", "as_of", "n", (F.col("total") / F.col("n")).alias("mean_aqi"))
    )


def _complete(current: DataFrame) -> DataFrame:
    return current.where("county is not null and aqi is not null and epoch_ms is not null")


def county_annual_summary(raw: DataFrame) -> DataFrame:
    """The yearly air-quality summary of every county, from current export records.

    county, year, days (dates with a value), max_aqi, median_aqi, p90_aqi and the days of each
    leading pollutant.  A day's AQI is the greatest of its records, and it counts for each pollutant
    that reaches it.  The quantiles are the daily values at places ceil(days / 2) and
    ceil(9 * days / 10) in ascending order.
    """
    reached = {name: F.max(F.when(F.col("defining_parameter") == p, F.col("aqi"))) for name, p in POLLUTANT_DAYS.items()}
    daily = _complete(latest_records(raw)).groupBy("county", utc_date("epoch_ms").alias("d")).agg(
        F.max("aqi").alias("aqi"), *[top.alias(name) for name, top in reached.items()])
    yearly = daily.groupBy("county", F.year("d").alias("year")).agg(
        F.count(F.lit(1)).alias("days"), F.max("aqi").alias("max_aqi"),
        F.sort_array(F.collect_list("aqi")).alias("values"),  # at most 366
        *[F.count_if(F.col(name) == F.col("aqi")).alias(name) for name in POLLUTANT_DAYS])
    place = lambda tenths: F.expr(f"values[cast(({tenths} * days + 9) div 10 as int) - 1]")
    return yearly.select("county", "year", "days", "max_aqi", place(5).alias("median_aqi"), place(9).alias("p90_aqi"), *POLLUTANT_DAYS)


def compare_points(readings: DataFrame, raw: DataFrame) -> DataFrame:
    """Every (county, epoch_ms) of the readings or the current export records, with the values of both sides.

    ``in_readings`` and ``in_export`` hold the distinct AQI values in ascending order.  ``status`` is 'equal',
    'different', 'only_readings' or 'only_export'.  Rows without a county, AQI or time are left out.
    """
    none = F.lit(None).cast("int")
    both = _complete(readings).select("county", "epoch_ms", F.col("aqi").alias("r"), none.alias("e")).union(
        _complete(latest_records(raw)).select("county", "epoch_ms", none, "aqi"))
    points = both.groupBy("county", "epoch_ms").agg(
        F.sort_array(F.collect_set("r")).alias("in_readings"), F.sort_array(F.collect_set("e")).alias("in_export"))
    status: Column = (
        F.when(F.size("in_export") == 0, "only_readings").when(F.size("in_readings") == 0, "only_export")
        .when(F.col("in_readings") == F.col("in_export"), "equal").otherwise("different")
    )
    return points.withColumn("status", status)


def reconciliation(points: DataFrame) -> DataFrame:
    """county, year and the number of points of each status, from :func:`compare_points`."""
    return points.groupBy("county", F.year(utc_date("epoch_ms")).alias("year")).agg(
        *[F.count_if(F.col("status") == s).alias(f"n_{s}") for s in ("equal", "different", "only_readings", "only_export")])


# --- the same results in SQL (DuckDB) --------------------------------------------

_YEAR_OF_EPOCH = "CAST(year(CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE)) AS INTEGER)"

ANNUAL_MEAN_VINTAGES_SQL = f"""
WITH e AS (SELECT *, CAST(year(exported_at) AS INTEGER) AS exported, {EXPORT_REASON_SQL} AS reason FROM ({EXPORT_WITH_EPOCH_SQL})),
y AS (SELECT DISTINCT exported AS as_of FROM e),
v AS (SELECT as_of, gisjoin AS county, aqi, epoch_ms, reason FROM e JOIN y ON exported <= as_of
      QUALIFY row_number() OVER (PARTITION BY as_of, oid ORDER BY exported_at DESC) = 1)
SELECT county, {_YEAR_OF_EPOCH} AS year, as_of, count(*) AS n, avg(aqi) AS mean_aqi
FROM v WHERE reason IS NULL GROUP BY ALL
"""

_CURRENT = f"""
SELECT * FROM ({EXPORT_LATEST_RECORDS_SQL}) WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL
"""

COUNTY_ANNUAL_SUMMARY_SQL = f"""
WITH r AS (SELECT county, aqi, defining_parameter AS p, {_YEAR_OF_EPOCH} AS year,
                  CAST(floor(epoch_ms / 86400000) AS INTEGER) AS d FROM ({_CURRENT})),
top AS (SELECT *, max(aqi) OVER (PARTITION BY county, d) AS m FROM r),
daily AS (SELECT county, year, d, any_value(m) AS m, list(p) FILTER (WHERE aqi = m) AS ps FROM top GROUP BY county, year, d),
numbered AS (SELECT *, row_number() OVER (PARTITION BY county, year ORDER BY m) AS i, count(*) OVER (PARTITION BY county, year) AS days FROM daily)
SELECT county, year, count(*) AS days, max(m) AS max_aqi,
       max(m) FILTER (WHERE i = (days + 1) // 2) AS median_aqi, max(m) FILTER (WHERE i = (9 * days + 9) // 10) AS p90_aqi,
       {", ".join(f"count(*) FILTER (WHERE list_contains(ps, '{p}')) AS {name}" for name, p in POLLUTANT_DAYS.items())}
FROM numbered GROUP BY county, year
"""

READINGS_EXPORT_RECONCILIATION_SQL = f"""
WITH r AS (SELECT county, epoch_ms, list_sort(list(DISTINCT aqi)) AS a FROM readings
           WHERE county IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL GROUP BY county, epoch_ms),
e AS (SELECT county, epoch_ms, list_sort(list(DISTINCT aqi)) AS b FROM ({_CURRENT}) GROUP BY county, epoch_ms)
SELECT county, {_YEAR_OF_EPOCH} AS year, count(*) FILTER (WHERE a = b) AS n_equal, count(*) FILTER (WHERE a <> b) AS n_different,
       count(*) FILTER (WHERE b IS NULL) AS n_only_readings, count(*) FILTER (WHERE a IS NULL) AS n_only_export
FROM r FULL JOIN e USING (county, epoch_ms) GROUP BY ALL
"""
