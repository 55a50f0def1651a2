"""Yearly releases of the readings, published as exact changes.

A release holds the readings as they were known at the end of an export year.  Storing only what
changed since the release before keeps every release readable without a copy of the whole table for each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smogscope.functions.calendar import utc_date
from smogscope.plans.ingest import EXPORT_REASON_SQL, EXPORT_WITH_EPOCH_SQL, export_epoch_ms, export_reason

CHANGES_SCHEMA = "release int, county string, aqi int, epoch_ms bigint, change bigint"


def release_changes(raw: DataFrame) -> DataFrame:
    """release, county, aqi, epoch_ms, change: by how much the number of equal readings differs from the release before.

    A release takes each record's latest version exported by the end of its year, if that version is valid.  A record
    only touches the releases of the years in which it was exported: there its new reading comes in
    and the old one goes out, so no two releases are compared as a whole.
    """
    exported = F.year(utc_date(F.unix_millis("exported_at")))
    reading = F.when(export_reason().isNull(), F.struct(F.col("gisjoin").alias("county"), "aqi", export_epoch_ms().alias("epoch_ms")))
    versions = raw.groupBy("oid", exported.alias("release")).agg(F.max(F.struct("exported_at", reading.alias("reading")))["reading"].alias("new"))
    compared = versions.withColumn("old", F.lag("new").over(Window.partitionBy("oid").orderBy("release"))).where(~F.col("new").eqNullSafe(F.col("old")))
    step = lambda column, sign: F.struct(F.col(column).alias("reading"), F.lit(sign).alias("sign"))
    return (
        compared.select("release", F.inline(F.array(step("new", 1), step("old", -1)))).where("reading is not null")
        .groupBy("release", "reading.county", "reading.aqi", "reading.epoch_ms").agg(F.sum("sign").alias("change")).where("change <> 0")
    )


def publish_releases(raw: DataFrame, path: str) -> DataFrame:
    """Write the changes of all releases to the new folder ``path``, one part for each release, and return them as written."""
    release_changes(raw).write.partitionBy("release").parquet(path)
    return _read_changes(raw.sparkSession, path)


def read_release(spark: SparkSession, path: str, release: int) -> DataFrame:
    """county, aqi, epoch_ms: the readings of one published release.  Later releases are not read."""
    held = _read_changes(spark, path).where(F.col("release") <= F.lit(release)).groupBy("county", "aqi", "epoch_ms").agg(F.sum("change").alias("n"))
    return held.where("n > 0").select("county", "aqi", "epoch_ms", F.explode(F.sequence(F.lit(1), "n"))).drop("col")


def _read_changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(CHANGES_SCHEMA).parquet(path).select("release", "county", "aqi", "epoch_ms", "change")


# --- the same result in SQL (DuckDB), release by release -----------------------------

RELEASE_CHANGES_SQL = f"""
WITH e AS (SELECT DISTINCT oid, exported_at, gisjoin AS county, aqi, epoch_ms, {EXPORT_REASON_SQL} AS reason FROM ({EXPORT_WITH_EPOCH_SQL})),
years AS (SELECT DISTINCT CAST(year(exported_at) AS INT) AS release FROM e),
held AS (SELECT release, county, aqi, epoch_ms, count(*) AS n FROM (
           SELECT * FROM years JOIN e ON year(exported_at) <= release
           QUALIFY row_number() OVER (PARTITION BY release, oid ORDER BY exported_at DESC) = 1)
         WHERE reason IS NULL GROUP BY ALL),
following AS (SELECT release, lead(release) OVER (ORDER BY release) AS next FROM years)
SELECT release, county, aqi, epoch_ms, CAST(sum(n) AS BIGINT) AS change
FROM (SELECT * FROM held UNION ALL SELECT next, county, aqi, epoch_ms, -n FROM held JOIN following USING (release) WHERE next IS NOT NULL)
GROUP BY ALL HAVING sum(n) <> 0
"""
