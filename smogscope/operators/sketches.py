"""Mergeable frequency sketches, built with Spark's own aggregate functions."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.functions.text import token_array

BUCKETS = 64


def heavy_hitters(lines: DataFrame, text_col: str, support: float) -> DataFrame:
    """word, count: every token with count >= support*T and none below support*T/2.

    T is the number of token occurrences.  Lines are spread over buckets by hash; each
    bucket keeps one sketch of ``10 / support`` items, and the sketches are combined.  Their
    estimates err by far less than support*T/4, so the report threshold of
    three quarters of support*T meets both guarantees.
    """
    tracked = min(math.ceil(10 / support), 1_000_000)
    tokens = lines.select(
        F.pmod(F.xxhash64(text_col), F.lit(BUCKETS)).alias("bucket"), F.explode(token_array(text_col)).alias("word"))
    merged = (
        tokens.groupBy("bucket").agg(F.expr(f"approx_top_k_accumulate(word, {tracked})").alias("sketch"), F.count("*").alias("n"))
        .groupBy(F.lit(True).alias("all"))  # a plain total would combine no sketches where there are no tokens
        .agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("total"))
    )
    top = F.expr(f"approx_top_k_estimate(sketch, {math.ceil(2 / support)})")
    return (
        merged.select("total", F.explode(top).alias("top")).where(F.col("top.count") >= F.col("total") * F.lit(0.75 * support))
        .select(F.col("top.item").alias("word"), F.col("top.count").alias("count"))
    )
