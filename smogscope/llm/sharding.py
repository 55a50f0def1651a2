"""Reproducible shuffling of a corpus into shards.

Rows are numbered in a fixed order, and a keyed permutation of the numbers 0 to n - 1
gives each row its place in the shuffled corpus.  Place p lies in shard ``p mod shards`` at
slot ``p div shards``, so shards differ by one row at most, and where any row goes, or
which row lies in a slot, can be computed without the data.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.llm.common import row_numbers

ROUNDS = 6


def _round(half: np.ndarray, key: int, number: int) -> np.ndarray:
    """A pseudo-random 64-bit value of half a number, the key and the round."""
    mixed = half + np.uint64((key * 0x9E3779B97F4A7C15 + (number + 1) * 0xD1B54A32D192ED03) % (1 << 64))
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def permute(numbers: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """The keyed permutation of 0 to ``n - 1`` applied to ``numbers``, or its inverse.

    A Feistel network permutes the next power of four; results outside the range go through it
    again until they fall inside (cycle walking).
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = np.asarray(numbers).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for i in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ (_round(left, key, i) & mask), left
            else:
                left, right = right, left ^ (_round(right, key, i) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shard(docs: DataFrame, shards: int, key: int = 1) -> DataFrame:
    """Give every row of ``docs`` (``doc_id``, ``text``) a shard and a slot.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text, and 1), ``text_crc32``, ``shard`` and ``slot``.  Rows
    are numbered by id, then checksum and size, so the result does not depend on how the table
    is stored; rows equal in all three are interchangeable.  A null text has no bytes.
    """
    text = F.coalesce("text", F.lit(""))
    slim = docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    numbered = row_numbers(slim, [F.asc("doc_id"), F.asc("text_crc32"), F.asc("size")], "number")
    n = numbered.count()

    @F.pandas_udf("long")
    def place(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), n, key))

    return numbered.withColumn("place", place("number")).select(
        "doc_id", "size", "text_crc32", (F.col("place") % shards).cast("int").alias("shard"),
        F.floor(F.col("place") / shards).cast("long").alias("slot"))
