"""Language-model scores of documents.

The model predicts a text byte by byte, by partial matching (PPM): a byte is coded in the
longest context of up to ``order`` bytes that training texts hold.  If it never followed that
context, the coder escapes to the context that is one byte shorter, where the symbols
of the longer one are excluded (method C, as in :mod:`smogscope.llm.context_trees`).
Every context counts, however rare, so the model grows with the corpus.

The statistics are frozen after training, so the probability of a byte depends only on the
``order + 1`` bytes that end with it (a gram).  Spark computes it once for each distinct gram,
and a text is scored by looking its grams up.  A smoothed unigram model over words gives a
plain score to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from smogscope.llm.common import slices, texts
from smogscope.llm.context_trees import BLOCK, count_grams, runs, stream
from smogscope.sources.storage import saved

END = xxh3_64_intdigest(b"\n")  # no word holds white space, so this key is free for the end of a text


def _tokens(text: bytes) -> np.ndarray:
    """64-bit keys of the lower-case words of a text and of its end."""
    words = text.lower().split()  # on bytes, both know ASCII only
    keys = chain(map(xxh3_64_intdigest, words), (END,))
    return np.fromiter(keys, np.uint64, len(words) + 1).view(np.int64)


def token_counts(docs: DataFrame) -> DataFrame:
    """How often each word (and the end of a text) occurs in column ``text``: ``token``, ``count``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                keys, counts = np.unique(np.concatenate([_tokens(t) for t in texts(part.column(0))]), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["token", "count"])

    return docs.select("text").mapInArrow(count, "token long, count long").groupBy("token").agg(F.sum("count").alias("count"))


def gram_counts(docs: DataFrame, order: int) -> DataFrame:
    """The distinct grams of all texts: ``gram``, ``seen`` (occurrences) and ``count`` (those in rows with ``training``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 16 << 20):
                rows, learned = texts(part.column("text")), part.column("training").to_pylist()
                for training in (True, False):
                    keys, seen = count_grams([t for t, known in zip(rows, learned) if known == training], order)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(seen), pa.array(seen * training)], names=["gram", "seen", "count"])

    return (
        docs.select("text", "training").mapInArrow(count, "gram long, seen long, count long")
        .groupBy("gram").agg(F.sum("seen").alias("seen"), F.sum("count").alias("count"))
    )


def gram_scores(grams: DataFrame, order: int) -> DataFrame:
    """Log10 probability of the last byte of each gram after the others: ``gram``, ``seen``, ``value``.

    ``grams`` is a stored result of :func:`gram_counts`.  Contexts are taken from the empty one up.
    At each length, ``rest`` is the probability of a byte after an escape from its context; it
    follows from the counts of the next shorter context less the symbols known in this one.
    No group exceeds the 256 bytes that can follow a context.
    """
    context = Window.partitionBy(F.shiftright("gram", 8))
    known = F.col("count") > 0
    total, kinds = F.sum("count").over(context), F.count_if(known).over(context)
    level = None
    for length in range(order + 1):
        here = grams
        if length < order:
            ending = F.col("gram").bitwiseAND(F.lit((1 << 8 * (length + 1)) - 1))
            here = grams.groupBy(ending.alias("gram")).agg(F.sum("count").alias("count"))
        if level is None:
            here = here.withColumns({"total": total, "kinds": kinds})
            level = here.withColumn("rest", 1 / F.greatest(256 - F.col("kinds"), F.lit(1)))
            continue
        shorter = level.select(F.col("gram").alias("ending"), *[F.col(c).alias(f"{c}_above") for c in ("count", "total", "kinds", "rest")])
        here = here.join(shorter, F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)) == F.col("ending")).withColumns({
            "total": total, "kinds": kinds, "left": F.col("total_above") - F.sum(F.when(known, F.col("count_above")).otherwise(0)).over(context)})
        kinds_left = F.col("kinds_above") - F.col("kinds")
        level = here.withColumn("rest", F.when(F.col("left") == 0, F.col("rest_above")).otherwise(
            F.when(F.col("count_above") > 0, F.col("count_above")).otherwise(kinds_left * F.col("rest_above")) / (F.col("left") + kinds_left)))
    escape = F.when(F.col("total") == 0, F.col("rest")).otherwise(F.col("kinds") * F.col("rest") / (F.col("total") + F.col("kinds")))
    return level.select("gram", "seen", F.log10(F.when(known, F.col("count") / (F.col("total") + F.col("kinds"))).otherwise(escape)).alias("value"))


class Lookup:
    """Values of 64-bit keys, which must be sorted and end with a mark (see :func:`closed`).

    Most keys are found at a place computed from the key; the others by binary search.  The arrays are
    used as they are, so the tasks of an executor hold no second copy of a table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values
        size = len(keys) - 1
        self.shift = np.uint64(63 - size.bit_length())
        self.places = np.full(1 << (64 - int(self.shift)), size, np.int32)
        for lo in range(0, size, BLOCK):
            hi = min(lo + BLOCK, size)
            self.places[self._place(keys[lo:hi])] = np.arange(lo, hi, dtype=np.int32)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift  # Fibonacci hashing

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value of each key (0 if it has none) and whether it has one."""
        at = self.places[self._place(keys)]
        missed = np.flatnonzero(self.keys[at] != keys)
        at[missed] = np.searchsorted(self.keys[:-1], keys[missed])
        found = (self.keys[at] == keys) & (at < len(self.keys) - 1)
        return np.where(found, self.values[at], 0.0), found


def closed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys and their values with the end mark that :class:`Lookup` needs."""
    return np.append(keys, np.iinfo(np.int64).max), np.append(values, 0.0)


def _common(values: DataFrame, key: str, seen: str, table: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of the most frequent rows, at most ``table`` of them, for :class:`Lookup`."""
    octave = F.floor(F.log2(seen) * 8)
    least, kept = 1 << 10, 0
    for size, count in sorted(values.groupBy(octave).count().collect(), reverse=True):  # at most 8 groups for each doubling
        kept += count
        if kept > table:
            break
        least = size
    common = values.where(octave >= F.lit(least)).select(key, "value").toArrow().sort_by(key)
    return closed(common.column(key).to_numpy(), common.column("value").to_numpy())


def _score_grams(parts: list[bytes], order: int, known: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text the sum over its common grams and the number of other ones; and those, text by text."""
    data, begins = stream(parts, order)
    found, rare, others = np.zeros(len(data)), np.zeros(len(data), bool), [np.empty(0, np.int64)]
    coded = np.ones(len(data), bool)
    for j in range(order):
        coded[begins + j] = False
    for lo in range(order, len(data), BLOCK):
        hi = min(lo + BLOCK, len(data))
        grams = runs(data, lo, hi, order)
        values, hit = known.find(grams)
        found[lo:hi] = np.where(coded[lo:hi], values, 0)
        rare[lo:hi] = coded[lo:hi] & ~hit
        others.append(grams[rare[lo:hi]])
    return np.add.reduceat(found, begins), np.add.reduceat(rare, begins, dtype=np.int64), np.concatenate(others)


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def score_documents(docs: DataFrame, training: Column, order: int = 5, table: int = 1 << 22) -> DataFrame:
    """Score every row of ``docs`` (columns ``doc_id`` and ``text``), learning from those where ``training`` holds.

    Returns ``doc_id``, ``training``, ``n_tokens`` (words and one end), ``n_known``
    (those that occur in training texts), ``train_tokens``, ``base_score`` (log10
    probability under the unigram model with 0.1 added to each count) and
    ``score`` (log10 probability under the byte model, the end of the text included).  A null text is empty.
    Rows that share an id are scored separately.  Without training texts no word is
    known and all bytes are equally likely.

    The most frequent words and grams, at most ``table`` of each, are looked up in tables that every
    task holds (about 30 bytes an entry).  All others are joined with their values.  Each of them makes up a small
    part of all occurrences, so none can be a hot key there.
    """
    if not 0 < order < 7:
        raise ValueError("order must be from 1 to 6")
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    words = saved(token_counts(rows.where("training")).withColumn("value", F.log10(F.col("count") + 0.1)), "token-counts")
    total, distinct = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    grams = saved(gram_scores(saved(gram_counts(rows, order), "gram-counts"), order), "gram-scores")
    shared = spark.sparkContext.broadcast((_common(words, "token", "count", table), _common(grams, "gram", "seen", table)))
    below = float(np.log10(total + 0.1 * (distinct + 1)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_grams = (Lookup(*columns) for columns in shared.value)
        for batch in batches:
            for part in slices(batch, "text"):
                parts = texts(part.column("text"))
                tokens = [_tokens(t) for t in parts]
                sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
                keys = np.concatenate(tokens)
                values, hit = common_words.find(keys)
                begins = np.cumsum(sizes) - sizes
                hits = np.add.reduceat(hit, begins, dtype=np.int64)
                found, n_rare, rare = _score_grams(parts, order, common_grams)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), pa.array(sizes), pa.array(hits),
                     pa.array(np.add.reduceat(values, begins)), pa.array(found), _lists(sizes - hits, keys[~hit]), _lists(n_rare, rare)],
                    names=["doc_id", "training", "n_tokens", "n_common", "common", "score", "words", "grams"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(
        rows.mapInArrow(score, f"doc_id {kind}, training boolean, n_tokens long, n_common long, common double, score double, "
                               "words array<long>, grams array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored")
    is_word = F.col("is_word")
    asked = scored.select("row", F.lit(True).alias("is_word"), F.explode("words").alias("key")).union(
        scored.select("row", F.lit(False), F.explode("grams")))
    values = words.select(F.lit(True).alias("is_word"), F.col("token").alias("key"), "value").union(
        grams.select(F.lit(False), "gram", "value"))
    rare = asked.join(values, ["is_word", "key"]).groupBy("row").agg(
        F.count_if(is_word).alias("n_rare"), F.sum(F.when(is_word, F.col("value")).otherwise(0)).alias("log_words"),
        F.sum(F.when(is_word, 0).otherwise(F.col("value"))).alias("log_grams"))
    n_known = F.col("n_common") + F.coalesce("n_rare", F.lit(0))
    unseen = (F.col("n_tokens") - n_known) * F.lit(float(np.log10(0.1)))
    return scored.drop("words", "grams").join(rare, "row", "left").select(
        "doc_id", "training", "n_tokens", n_known.alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("common") + F.coalesce("log_words", F.lit(0.0)) + unseen - F.col("n_tokens") * F.lit(below)).alias("base_score"),
        (F.col("score") + F.coalesce("log_grams", F.lit(0.0))).alias("score"))
