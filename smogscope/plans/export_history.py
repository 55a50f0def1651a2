"""Histories of the monitoring exports: corrections between versions and the pollutant mix.

Both work per record (``oid``) first, so a window or a group never holds
more than one record's versions, then aggregate small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.functions.calendar import utc_date
from smogscope.operators.merge import latest_records
from smogscope.plans.ingest import EXPORT_WITH_EPOCH_SQL


def export_correction_log(raw: DataFrame) -> DataFrame:
    """oid, county, previous_exported_at, exported_at, old_aqi, new_aqi for every AQI correction.

    Exact repeats (one record loaded twice in a batch) are collapsed first;
    then the versions of each record are compared in export order and a row
    is written whenever the AQI differs from the previous version (a NULL
    counts as a value).
    """
    versions = raw.select("oid", "gisjoin", "aqi", "exported_at").distinct()
    w = Window.partitionBy("oid").orderBy("exported_at")
    compared = versions.select(
        "oid", F.col("gisjoin").alias("county"),
        F.lag("exported_at").over(w).alias("previous_exported_at"), "exported_at",
        F.lag("aqi").over(w).alias("old_aqi"), F.col("aqi").alias("new_aqi"),
    )
    return compared.where(F.col("previous_exported_at").isNotNull()
                          & ~F.col("old_aqi").eqNullSafe(F.col("new_aqi")))


def pollutant_mix_by_state(raw: DataFrame) -> DataFrame:
    """state, year, defining_parameter, n, share over the records whose current version is valid.

    year is the UTC calendar year of the reading; a missing pollutant is
    reported as 'UNKNOWN'.  share is n over the state's records that year.
    """
    current = latest_records(raw).where("county is not null and aqi is not null and epoch_ms is not null")
    per = current.select(
        "state", F.year(utc_date("epoch_ms")).alias("year"),
        F.coalesce("defining_parameter", F.lit("UNKNOWN")).alias("defining_parameter"),
    ).groupBy("state", "year", "defining_parameter").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("state", "year"))
    return per.select("state", "year", "defining_parameter", "n", (F.col("n") / total).alias("share"))


# --- oracle statements (DuckDB) ------------------------------------------------

EXPORT_CORRECTION_LOG_SQL = """
WITH v AS (SELECT DISTINCT oid, gisjoin, aqi, exported_at FROM aqi_export),
c AS (SELECT oid, gisjoin AS county, lag(exported_at) OVER w AS previous_exported_at, exported_at,
             lag(aqi) OVER w AS old_aqi, aqi AS new_aqi
      FROM v WINDOW w AS (PARTITION BY oid ORDER BY exported_at))
SELECT * FROM c WHERE previous_exported_at IS NOT NULL AND old_aqi IS DISTINCT FROM new_aqi
"""

POLLUTANT_MIX_BY_STATE_SQL = f"""
WITH e AS ({EXPORT_WITH_EPOCH_SQL}),
latest AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY oid ORDER BY exported_at DESC) = 1),
cur AS (SELECT * FROM latest WHERE gisjoin IS NOT NULL AND aqi IS NOT NULL AND epoch_ms IS NOT NULL),
p AS (SELECT state, CAST(year(CAST(DATE '1970-01-01' + CAST(floor(epoch_ms / 86400000) AS INTEGER) AS DATE)) AS INTEGER) AS year,
             coalesce(defining_parameter, 'UNKNOWN') AS defining_parameter, count(*) AS n
      FROM cur GROUP BY ALL)
SELECT state, year, defining_parameter, n, n / sum(n) OVER (PARTITION BY state, year) AS share FROM p
"""
