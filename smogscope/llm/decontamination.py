"""Removal of benchmark passages from training text.

The benchmark's word windows are held by every task as a set of hashes.  Each
document's windows are looked up there and hits are verified word by word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.llm.common import texts
from smogscope.sources.storage import saved

#: Words are ASCII letters in lower case, digits and all characters beyond ASCII.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_FACTOR = 0x9E3779B97F4A7C15


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_PLAIN).split()


class WindowSet:
    """All windows of ``size`` words of the items; a shorter item is one window.

    The words of all items are kept as one array of numbers.  A window is its place there, and the places are sorted by
    the hash of the window.  That takes about 20 bytes for each word of the items, beside their distinct words.
    """

    def __init__(self, items: list[tuple[str, str | None]], size: int = 10):
        self.number: dict[bytes, int] = {}
        self.items = [item for item, _ in items]
        coded = [np.array([self.number.setdefault(w, len(self.number) + 1) for w in words_of((text or "").encode())], np.int32)
                 for _, text in items]
        self.ids = np.concatenate([np.empty(0, np.int32), *coded])
        counts = np.fromiter(map(len, coded), np.int64, len(coded))
        self.begins = np.cumsum(counts) - counts
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        lengths = np.minimum(counts, size)
        for length in np.unique(lengths[lengths > 0]).tolist():
            of = np.flatnonzero(lengths == length)
            places = np.concatenate([np.arange(b, b + n - length + 1, dtype=np.int32) for b, n in zip(self.begins[of], counts[of])])
            hashes = _hashes(self.ids, length, places)
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], places[order]

    def scan(self, text: bytes) -> tuple[int, np.ndarray, set[str]]:
        """The number of words, the places of those in any benchmark window, and the items hit."""
        words = words_of(text)
        ids = np.fromiter(map(self.number.get, words, repeat(0)), np.int32, len(words))
        known = np.append(0, np.cumsum(ids > 0))
        hit, items = np.zeros(len(ids), bool), set()
        for length, (hashes, places) in self.windows.items():
            begins = np.flatnonzero(known[length:] - known[:-length] == length)
            wanted = _hashes(ids, length, begins)
            first, after = np.searchsorted(hashes, wanted), np.searchsorted(hashes, wanted, "right")
            for i in np.flatnonzero(after > first).tolist():
                here = ids[begins[i]:begins[i] + length]
                found = places[first[i]:after[i]]
                found = found[(self.ids[found[:, None] + np.arange(length)] == here).all(axis=1)]  # equal word by word
                if len(found):
                    hit[begins[i]:begins[i] + length] = True
                    items.update(self.items[k] for k in np.unique(np.searchsorted(self.begins, found, "right") - 1).tolist())
        return len(words), np.flatnonzero(hit), items


def _hashes(ids: np.ndarray, length: int, begins: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the ``length`` ids from each begin on."""
    made = np.zeros(len(begins), np.uint64)
    for j in range(length):
        made = (made + ids[begins + j].astype(np.uint64)) * np.uint64(_FACTOR)
        made ^= made >> np.uint64(29)
    return made


def _matches(spark: SparkSession, items: list[tuple[str, str | None]], size: int) -> Callable[[Column], Column]:
    shared = spark.sparkContext.broadcast(WindowSet(items, size))

    @F.arrow_udf("struct<n_words long, hits array<int>, items array<string>>")
    def match(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            found = [shared.value.scan(t) for t in texts(column)]
            yield pa.StructArray.from_arrays(
                [pa.array([n for n, _, _ in found], pa.int64()), pa.array([h for _, h, _ in found], pa.list_(pa.int32())),
                 pa.array([sorted(i) for _, _, i in found], pa.list_(pa.string()))], names=["n_words", "hits", "items"])

    return match


def find_benchmark(docs: DataFrame, benchmark: DataFrame, size: int = 10, limit: int = 8 << 20) -> DataFrame:
    """Look for the windows of ``benchmark`` (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_words``, ``hits`` (places of the words that lie in a window, from
    0) and ``items`` (ids of the items hit, as strings) for every row.  A null text has no
    words; an item without words is never hit; a null item id counts as an empty one.

    Every task holds the windows of at most ``limit`` bytes of benchmark text (and one item).  A larger
    benchmark is divided and the documents are read once for each part, from a stored
    copy with numbered rows, so that the parts of a row's result find each other.
    """
    return _scanned(docs.select(F.struct("doc_id").alias("doc"), "text"), benchmark, size, limit).select("doc.doc_id", "found.*")


def _scanned(rows: DataFrame, benchmark: DataFrame, size: int, limit: int) -> DataFrame:
    """``rows`` (``doc``, ``text``) as ``doc`` and ``found``: the number of words, the places hit and the items hit."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text is not null")
    length = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + length // limit
    if parts > 1:
        rows = saved(rows.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    found = None
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        match = _matches(rows.sparkSession, [(r.item, r.text) for r in own], size)
        if parts == 1:
            return rows.select("doc", match(F.col("text")).alias("found"))
        hits = saved(rows.select("row", match(F.col("text")).alias("found")).select("row", "found.*"), "benchmark-hits")
        found = hits if found is None else found.union(hits)
    merged = lambda c: F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c)
    found = found.groupBy("row", "n_words").agg(merged("hits"), merged("items"))
    return rows.select("row", "doc").join(found.select("row", F.struct("n_words", "hits", "items").alias("found")), "row")


def cut_words(text: bytes, places: list[int]) -> bytes:
    """``text`` without the words at ``places`` and what stands between neighbours of them."""
    gone, kept, at = set(places), [], 0
    spans = [m.span() for m in _WORD.finditer(text)]
    for i in sorted(gone):
        begin, end = spans[i]
        kept.append(b"" if i - 1 in gone else text[at:begin])
        at = end
    return b"".join(kept) + text[at:]


def decontaminate(docs: DataFrame, benchmark: DataFrame, max_hit: float = 0.0, size: int = 10, limit: int = 8 << 20) -> DataFrame:
    """``docs`` without benchmark passages; returns the columns of ``docs``.

    A document is dropped if more than ``max_hit`` of its words are hit; from the others the
    hit words are cut out of ``text`` (``n_chars`` follows).  With the default every
    document with a hit goes.  Each row is judged by itself, also if it shares its id with others or has none.
    """
    @F.arrow_udf("string")
    def without(text: pa.Array, places: pa.Array) -> pa.Array:
        cut = [cut_words(t, p or []) for t, p in zip(texts(text), places.to_pylist())]
        return pa.array(cut, pa.binary()).cast(pa.string())

    scanned = _scanned(docs.select(F.struct("*").alias("doc"), "text"), benchmark, size, limit)
    hits = F.size("found.hits")
    kept = scanned.where(hits <= F.col("found.n_words") * F.lit(max_hit))
    if max_hit == 0:
        return kept.select("doc.*")
    text = F.when(hits == 0, F.col("doc.text")).otherwise(without(F.col("doc.text"), F.col("found.hits")))
    columns = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return kept.withColumn("clean", text).select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
