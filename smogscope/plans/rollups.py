"""Yearly summaries of the export records that add up from monitor sites to the whole country.

A summary holds an exact count and two mergeable sketches: one of the distinct records, one of
the AQI distribution.  Wider groups are made from stored summaries; the records are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.functions.calendar import utc_date
from smogscope.plans.ingest import export_epoch_ms, export_reason

#: How many of the columns in PLACE each level groups by.
PLACE = ["state", "county", "site_code"]
LEVELS = {"site": 3, "county": 2, "state": 1, "all": 0}


def site_summaries(raw: DataFrame, lg_registers: int = 12, width: int = 800) -> DataFrame:
    """state, county, site_code, year, n_rows, oids, aqis: one summary for each site and reading year, of the valid rows.

    ``oids`` is an HLL sketch with ``2 ** lg_registers`` registers (standard error 1.6 % for 12), ``aqis`` a KLL
    sketch (rank error about 0.4 % for a ``width`` of 800).
    """
    valid = raw.where(export_reason().isNull()).select(
        "state", F.col("gisjoin").alias("county"), "site_code", F.year(utc_date(export_epoch_ms())).alias("year"), "oid", F.col("aqi").cast("long").alias("aqi"))
    return valid.groupBy(*PLACE, "year").agg(
        F.count("*").alias("n_rows"), F.hll_sketch_agg("oid", lg_registers).alias("oids"), F.kll_sketch_agg_bigint("aqi", width).alias("aqis"))


def roll_up(summaries: DataFrame) -> DataFrame:
    """level, state, county, site_code, year, n_rows, records, p50, p90 at every level of ``LEVELS``, from site summaries alone.

    Columns that a level does not group by are null.  Each level merges the sketches of the one below it.
    """
    merged, parts = summaries, []
    for level, depth in LEVELS.items():
        if depth < len(PLACE):
            merged = merged.groupBy(*PLACE[:depth], "year").agg(
                F.sum("n_rows").alias("n_rows"), F.hll_union_agg("oids").alias("oids"), F.kll_merge_agg_bigint("aqis").alias("aqis"))
        quantile = lambda q: F.kll_sketch_get_quantile_bigint("aqis", F.lit(q)).cast("int")
        parts.append(merged.select(
            F.lit(level).alias("level"), *[F.col(c) if c in PLACE[:depth] else F.lit(None).cast("string").alias(c) for c in PLACE], "year",
            "n_rows", F.hll_sketch_estimate("oids").alias("records"), quantile(0.5).alias("p50"), quantile(0.9).alias("p90")))
    result = parts[0]
    for part in parts[1:]:
        result = result.union(part)
    return result
