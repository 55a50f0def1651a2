"""Byte context trees for prediction by partial matching (PPM).

A tree holds, for every context of up to ``order`` preceding bytes, how often
each byte followed it in training text.  A byte is coded in the longest
context that the tree knows.  If it never followed that context, the coder
escapes to the context that is one byte shorter, and symbols of the longer
context are excluded there, since they can no longer occur (method C: a
context with ``n`` occurrences of ``d`` distinct symbols escapes with
probability ``d / (n + d)``).  Below the empty context all remaining bytes are
equally likely.

The statistics are frozen after training, so the probability of every symbol
in every known context is computed once.  Scoring a text then is a walk down
the tree for all its positions at once and one table look-up for each.

The byte 0xFF never occurs in UTF-8.  It stands before the first byte of a text
and ends it, so the code length of a text includes its end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smogscope.llm.common import cut, slices, texts

BOUNDARY = b"\xff"
BLOCK = 1 << 20


def stream(parts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """All texts in one array, each after ``order`` boundary bytes and before one; and where each begins."""
    pad = BOUNDARY * order
    data = np.frombuffer(b"".join(x for t in parts for x in (pad, t, BOUNDARY)), np.uint8)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + order + 1
    return data, np.cumsum(lengths) - lengths


def runs(data: np.ndarray, lo: int, hi: int, order: int) -> np.ndarray:
    """The ``order + 1`` bytes that end at each position from ``lo`` to ``hi``, packed with the last byte lowest."""
    gram = np.zeros(hi - lo, np.int64)
    for j in range(order, -1, -1):
        gram = (gram << 8) | data[lo - j:hi - j]
    return gram


def count_grams(parts: list[bytes], order: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of ``order + 1`` bytes, packed with the last byte lowest, and their counts."""
    data, begins = stream(parts, order)
    coded = np.ones(len(data), bool)
    for j in range(order):
        coded[begins + j] = False
    keys, counts = [], []
    for lo in range(order, len(data), BLOCK):
        hi = min(lo + BLOCK, len(data))
        found, n = np.unique(runs(data, lo, hi, order)[coded[lo:hi]], return_counts=True)
        keys.append(found)
        counts.append(n)
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    found, where = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(where, np.concatenate(counts), len(found)).astype(np.int64)


def context_counts(docs: DataFrame, order: int, share: float) -> DataFrame:
    """How often each byte follows each frequent context, over all rows of ``docs``.

    ``docs`` has the columns ``model`` (string; one tree is made for each value)
    and ``text``.  Returns ``model``, ``length`` (of the context), ``context``
    (its bytes, packed with the latest lowest), ``symbol`` and ``count``.  A
    context is kept if it precedes at least ``share`` of the model's bytes, so
    a model has at most ``1 / share`` contexts of each length, whatever the size
    of the input.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                models = part.column("model").to_pylist()
                rows = texts(part.column("text"))
                for model in sorted(set(models)):
                    keys, counts = count_grams([t for t, m in zip(rows, models) if m == model], order)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([model] * len(keys), pa.string()), pa.array(keys), pa.array(counts)],
                        names=["model", "gram", "count"])

    grams = (
        docs.select("model", "text").mapInArrow(count, "model string, gram long, count long")
        .groupBy("model", "gram").agg(F.sum("count").alias("count"))
    )
    masks = F.array(*[F.lit((1 << (8 * k)) - 1) for k in range(order + 1)])
    contexts = cut(
        grams.select("model", "gram", "count", F.posexplode(masks).alias("length", "mask"))
        .groupBy("model", "length", F.shiftright("gram", 8).bitwiseAND(F.col("mask")).alias("context"),
                 F.col("gram").bitwiseAND(F.lit(255)).cast("int").alias("symbol"))
        .agg(F.sum("count").alias("count"))
        .groupBy("model", "length", "context")
        .agg(F.sum("count").alias("total"), F.collect_list(F.struct("symbol", "count")).alias("symbols"))
    )
    sizes = contexts.where("length = 0").select("model", F.col("total").alias("size"))
    return (
        contexts.join(sizes, "model").where(F.col("total") >= F.col("size") * F.lit(share))
        .select("model", "length", "context", F.inline("symbols"))
    )


class ContextTree:
    """The frozen statistics of one model, ready to score texts.

    ``lengths``, ``contexts``, ``symbols`` and ``counts`` are the columns that
    :func:`context_counts` returns for one model.
    """

    def __init__(self, lengths: np.ndarray, contexts: np.ndarray, symbols: np.ndarray, counts: np.ndarray):
        self.order = int(lengths.max(initial=0))
        alphabet = np.unique(symbols)
        width = len(alphabet) + 1  # the last column stands for each byte that training never saw
        self.code = np.full(256, width - 1, np.int64)
        self.code[alphabet] = np.arange(width - 1)
        unseen = 256 - len(alphabet)

        # Row 0 is a dead end that nothing continues; row 1 is the empty context; longer ones follow.
        follow, scores, rows = [np.zeros((1, width), np.int64)], [np.zeros((1, width))], 1
        known = above = above_rest = None
        for length in range(self.order + 1):
            of = lengths == length
            here, row = np.unique(contexts[of], return_inverse=True) if length else (np.zeros(1, np.int64), 0)
            table = np.zeros((len(here), width))
            table[row, self.code[symbols[of]]] = counts[of]
            if length:
                oldest = 8 * (length - 1)
                parent = np.searchsorted(known, here & ((1 << oldest) - 1))
                follow[-1][parent, self.code[here >> oldest]] = (rows + np.arange(len(here))) * width
                rest = _share(np.where(table > 0, 0, above[parent]), above_rest[parent])
            else:
                rest = np.full((1, width), 1 / max(unseen, 1))
            follow.append(np.zeros((len(here), width), np.int64))
            scores.append(np.log10(np.maximum(_share(table, rest), 1e-300)))
            known, above, above_rest, rows = here, table, rest, rows + len(here)
        self.width = width
        self.follow = np.concatenate(follow).astype(np.int32).ravel()
        self.scores = np.concatenate(scores).astype(np.float32).ravel()

    def score(self, parts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text, with its end."""
        if not parts:
            return np.empty(0)
        data, begins = stream(parts, self.order)
        found = np.zeros(len(data), np.float32)
        for lo in range(self.order, len(data), BLOCK):
            hi = min(lo + BLOCK, len(data))
            codes = self.code[data[lo - self.order:hi]]
            row = np.full(hi - lo, self.width, np.int32)
            deepest = row
            for j in range(1, self.order + 1):
                row = self.follow[row + codes[self.order - j:len(codes) - j]]
                deepest = np.maximum(deepest, row)
            found[lo:hi] = self.scores[deepest + codes[self.order:]]
        for j in range(self.order):
            found[begins + j] = 0
        return np.add.reduceat(found, begins, dtype=np.float64)


def _share(counts: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Probability of each symbol: its share of ``counts``, or that of an escape times ``rest``.

    Where nothing is counted, ``rest`` holds unchanged.
    """
    total = counts.sum(axis=1, keepdims=True)
    distinct = (counts > 0).sum(axis=1, keepdims=True)
    below = np.maximum(total + distinct, 1)
    return np.where(counts > 0, counts / below, np.where(total > 0, distinct / below, 1) * rest)


def load_trees(counted: DataFrame) -> dict[str, ContextTree]:
    """The tree of each model in the result of :func:`context_counts`, whose size is bounded there."""
    table = counted.toArrow()
    models = np.array(table.column("model").to_pylist(), object)
    columns = [table.column(c).to_numpy() for c in ("length", "context", "symbol", "count")]
    return {m: ContextTree(*(c[models == m] for c in columns)) for m in sorted(set(models))}
