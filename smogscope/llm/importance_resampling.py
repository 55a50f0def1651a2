"""Data selection by importance resampling.

Two bag-of-n-grams models are estimated over hashed words and word pairs: one of
the target text, one of the whole raw corpus.  The ratio of their probabilities is a
document's importance weight.  Adding Gumbel noise to the log weights and taking
the largest k draws k documents without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.llm.common import row_numbers
from smogscope.sources.storage import saved

TOKEN = r"[\p{L}\p{N}]+|[^\s\p{L}\p{N}]+"


def ngram_buckets(text: Column, buckets: int) -> Column:
    """The hash buckets of all lower-case tokens of a text and of all pairs of neighbours."""
    tokens = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(TOKEN), F.lit(0))
    pairs = lambda h: F.zip_with(h, F.slice(h, 2, F.size(h)), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    hashes = F.transform(F.array(F.transform(tokens, lambda t: F.xxhash64(t))), lambda h: F.concat(h, pairs(h)))
    return F.transform(F.filter(F.get(hashes, F.lit(0)), lambda h: h.isNotNull()),
                       lambda h: F.pmod(h, F.lit(buckets)).cast("int"))


def bucket_counts(docs: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams of column ``text`` fall into each bucket."""
    counts = docs.select(F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket")).groupBy("bucket").count().toArrow()
    full = np.zeros(buckets)
    full[counts.column("bucket").to_numpy()] = counts.column("count").to_numpy()
    return full


def log_ratios(raw: np.ndarray, target: np.ndarray, errors: float = 4.0) -> np.ndarray:
    """Log of each bucket's share in ``target`` over its share in ``raw``, from their counts.

    A bucket whose target count lies within ``errors`` standard errors of what the raw share
    predicts has the ratio 1: otherwise the noise of thousands of ordinary words would
    outweigh the few that tell target text apart.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1))
    differs = np.abs(target - expected) > errors * np.sqrt(expected + 1)
    return np.where(differs, np.log((target + 1) / (expected + 1)), 0.0)


def resample(docs: DataFrame, target: DataFrame, share: float, buckets: int = 1 << 18, seed: int = 17) -> DataFrame:
    """Draw ``share`` of the rows of ``docs`` (``doc_id``, ``text``), weighted towards ``target`` (``text``).

    Returns ``doc_id``, ``log_weight``, ``noisy_weight`` and ``place`` of the rows drawn, the
    largest noisy weight at place 0.  The noise depends on the id and ``seed`` alone,
    so a run can be repeated.  A null or empty text has weight 1; equal noisy weights
    (repeated rows) are ordered by id.  An empty ``target`` gives all rows weight 1.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(
        log_ratios(bucket_counts(docs, buckets), bucket_counts(target, buckets)))

    @F.arrow_udf("double")
    def log_weight(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            ends = np.append(0, np.cumsum(ratios.value[column.flatten().to_numpy()]))
            offsets = column.offsets.to_numpy() - column.offsets[0].as_py()
            yield pa.array(ends[offsets[1:]] - ends[offsets[:-1]])

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    weighted = saved(
        docs.select("doc_id", log_weight(ngram_buckets(F.col("text"), buckets)).alias("log_weight"))
        .withColumn("noisy_weight", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    wanted = round(share * weighted.count())
    return row_numbers(weighted, [F.desc("noisy_weight"), F.asc("doc_id")], "place").where(F.col("place") < wanted)
