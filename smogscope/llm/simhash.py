"""Near-duplicate detection with SimHash fingerprints.

Texts with similar shingles have fingerprints that differ in few bits.  Fingerprints
are cut into blocks: if two differ in at most ``distance`` bits, all but ``distance``
of their blocks are equal.  They are therefore grouped by every choice of
remaining blocks, and the distance is verified within each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from smogscope.llm.common import cut, texts
from smogscope.sources.storage import saved

_SEED = 42
_PART = 1 << 18


def fingerprint_of(text: bytes, shingle: int = 3) -> int:
    """The signed 64-bit SimHash of a text: a bit is set if it is in over half of the shingles' hashes.

    Words are split at ASCII white space, in ASCII lower case.  A shorter text is one shingle;
    one without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else iter([b" ".join(words)])
    total = max(len(words) - shingle + 1, 1)
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, total)
    ones = sum(np.unpackbits(hashes[i:i + _PART].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
               .sum(axis=0, dtype=np.int64) for i in range(0, total, _PART))
    return int(np.packbits(ones * 2 > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """:func:`fingerprint_of` for a text column; null counts as empty."""
    @F.arrow_udf("long")
    def made(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([fingerprint_of(t, shingle) for t in texts(column)], pa.int64())

    return made(text)


def links(prints: DataFrame, distance: int = 2, blocks: int = 8) -> DataFrame:
    """Links between distinct fingerprints (column ``print``) at most ``distance`` bits apart: ``a``, ``b``.

    Links may be left out where others already connect the same fingerprints.  A group
    shares ``64 - 64 / blocks * distance`` bits, so it has at most ``2 ** (64 / blocks * distance)``
    members, however many documents or near copies there are.
    """
    width = 64 // blocks
    full = (1 << 64) - 1
    masks = [full ^ sum(((1 << width) - 1) << (width * b) for b in free) for free in combinations(range(blocks), distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    groups = (
        prints.select("print", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"))
        .groupBy("choice", F.col("print").bitwiseAND(F.col("mask")).alias("shared"))
        .agg(F.collect_list("print").alias("prints")).where(F.size("prints") > 1)
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [close_pairs(np.sort(np.array(p, np.int64)), distance) for p in batch.column("prints").to_pylist()]
            a, b = np.concatenate([np.empty((2, 0), np.int64), *found], axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return groups.select("prints").mapInArrow(verify, "a long, b long").distinct()


def close_pairs(prints: np.ndarray, distance: int) -> np.ndarray:
    """Two rows of sorted ``prints`` that link all of them which ``distance`` bits or fewer connect.

    Each fingerprint not reached yet is compared with all others; those within reach are
    linked to it, and their own neighbours are looked for next.
    """
    linked, left = [], prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        frontier = [root]
        while frontier and len(left):
            of = frontier.pop()
            near = np.bitwise_count((left ^ of).view(np.uint64)) <= distance
            reached = left[near]
            linked.append(np.stack([np.full(len(reached), of), reached]))
            frontier.extend(reached)
            left = left[~near]
    return np.concatenate([np.empty((2, 0), np.int64), *linked], axis=1)


def components(edges: DataFrame) -> DataFrame:
    """The connected components of ``edges`` (``a``, ``b``): ``node`` and ``root``, its smallest reachable node.

    Alternates two steps until nothing changes: every node's larger neighbours are linked to
    its smallest one, then its smaller neighbours are.  The number of links never grows, and
    the rounds grow with the logarithm of a component's width.
    """
    def star(pairs: DataFrame, larger: bool) -> DataFrame:
        both = pairs.select(F.col("a").alias("u"), F.col("b").alias("v"))
        both = both.union(both.select("v", "u")) if larger else both.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        joined = both.join(least, "u")
        kept = joined.where("v > u").select("v", "m") if larger else joined.select("v", "m").union(least.select("u", "m"))
        return kept.toDF("a", "b").where("a <> b").distinct()

    def state(pairs: DataFrame) -> tuple:
        return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    pairs = cut(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    before = None
    while (now := state(pairs)) != before:
        before, pairs = now, cut(star(star(pairs, True), False))
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root"))


def near_duplicates(docs: DataFrame, distance: int = 2, shingle: int = 3) -> DataFrame:
    """The group of near copies of each row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``print`` (the fingerprint) and ``component_id``, the smallest id that links of at
    most ``distance`` bits reach from it, its own included.  Texts without words have
    fingerprint 0 and are linked like others; rows that share an id are rows of their own.
    """
    marked = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("print")), "fingerprints")
    prints = cut(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    roots = components(links(prints.select("print"), distance))
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(groups, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", "print", "component_id")


def deduplicate(docs: DataFrame, distance: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id; same columns.

    Rows with a null id are kept.  Repeated rows with the same id stay together.
    """
    copies = near_duplicates(docs, distance).where("doc_id <> component_id").select(F.col("doc_id").alias("copy_id"))
    rows = docs.select(F.struct("*").alias("doc"))
    return rows.join(copies, F.col("doc.doc_id") == F.col("copy_id"), "left_anti").select("doc.*")
