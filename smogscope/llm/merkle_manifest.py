"""A Merkle tree over the rows of a dataset, kept as an append-only log of its nodes.

Rows that share a group (say, a language) form a tree in a fixed order, and the roots of these
trees form the tree of the whole dataset.  Two neighbours become the hash of their
digests; the last node of a level may stand alone and is then hashed alone.

Nodes are logged in postorder: as soon as a node's last leaf is there, the node is complete and is
written.  So a node's place in the log follows from the sizes of the subtrees before it,
and the siblings that prove a leaf are read without any index.  Builders work on
aligned blocks of leaves, whose logs do not depend on each other.  The roots of the blocks are the
leaves of the next tier, which is built in the same way until each tree has one root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.llm.common import row_numbers
from smogscope.sources.storage import saved

PATH = "array<struct<left string, right string>>"
_STEPS = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def record_digest(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each as its UTF-8 length, a colon and its text; ``-`` for null."""
    text = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in text]), 256)


def _joined(digests: str) -> str:
    return sha256(digests.encode()).hexdigest()


def completed_nodes(leaves: Sequence[str], levels: int) -> list[str]:
    """All nodes over ``leaves`` up to ``levels`` above them, in the order in which they are complete."""
    log, waiting = [], [""] * levels
    for place, digest in enumerate(leaves, 1):
        log.append(digest)
        for level in range(levels):
            if not waiting[level] and place < len(leaves):
                waiting[level] = digest
                break
            digest, waiting[level] = _joined(waiting[level] + digest), ""
            log.append(digest)
    return log


def log_position(level: int, index: int, size: int) -> int:
    """Where node ``index`` of ``level`` stands in the log of a tree with ``size`` leaves.

    It follows its last leaf and the nodes between them.  Before leaf ``m`` stand ``m`` leaves and
    the inner nodes they complete: ``2 * m`` nodes, less one for each bit that is set in ``m``.
    """
    last = min((index + 1) << level, size) - 1
    return 2 * last - last.bit_count() + level


def path_of(log: str, place: int, size: int, levels: int) -> list[tuple[str, str]]:
    """What stands left and right of leaf ``place`` and of each node above it; ``log`` holds 64 characters a node."""
    path = []
    for level in range(levels):
        other = (place >> level) ^ 1
        at = 64 * log_position(level, other, size) if other << level < size else len(log)
        path.append((log[at:at + 64], "") if place >> level & 1 else ("", log[at:at + 64]))
    return path


@dataclass
class Manifest:
    """The numbered rows of a dataset and the logs of the trees over them.

    ``leaves``: ``row`` (a struct of the row's columns), ``leaf`` (its digest), ``tree`` (the number of its group),
    ``place`` (in the tree) and ``size`` (of the tree).  ``tiers`` and ``top`` hold the logs of the groups' trees
    and of the tree over their roots: one row for each block with ``tree``, ``block``, ``size`` (leaves of the tree
    in that tier), ``nodes`` (32 bytes each) and ``root``.  A block has ``2 ** height`` leaves.
    """

    leaves: DataFrame
    tiers: list[DataFrame]
    top: list[DataFrame]
    height: int

    def root(self) -> DataFrame:
        """``root``, the digest of the whole dataset: one row, or none for an empty dataset."""
        return self.top[-1].select("root")

    def subroots(self) -> DataFrame:
        """``tree`` and ``subroot``, the root of each group."""
        return self.tiers[-1].select("tree", F.col("root").alias("subroot"))


def build_manifest(rows: DataFrame, leaf: str, group: str, order: str, height: int = 12) -> Manifest:
    """The Merkle tree of ``rows``, whose column ``leaf`` holds their digests (see :func:`record_digest`).

    Rows of equal ``group`` form a tree in ascending ``order``; rows that are equal there stand in the order of
    their digests.  The trees follow each other by ``group``.  Null is a group of its own, and nulls come
    first; strings are ordered by their UTF-8 bytes.  Keep ``rows`` narrow: they are sorted and stored.
    """
    row = F.struct(*[F.col(c) for c in rows.columns if c != leaf])
    keys = [F.col("leaf").asc() if c is None else F.col(f"row.{c}").asc_nulls_first() for c in (group, order, None)]
    ranked = row_numbers(rows.select(row.alias("row"), F.col(leaf).alias("leaf")), keys, "number")
    trees = ranked.groupBy(F.col(f"row.{group}").alias("group")).agg(F.min("number").alias("begin"), F.count("*").alias("size"))
    trees = saved(row_numbers(trees, [F.col("begin")], "tree"), "merkle-trees")
    leaves = ranked.join(trees, F.col(f"row.{group}").eqNullSafe(F.col("group"))).select(
        "row", "leaf", "tree", (F.col("number") - F.col("begin")).alias("place"), "size")
    tiers = _write_logs(leaves, height)
    roots = tiers[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                             F.lit(trees.count()).cast("long").alias("size"), F.col("root").alias("leaf"))
    return Manifest(leaves, tiers, _write_logs(roots, height), height)


def _levels(size: int, height: int) -> int:
    """How many levels a block holds above its leaves, in a tree of ``size`` leaves."""
    return min(height, (size - 1).bit_length())


def _write_logs(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The logs of all trees in ``leaves`` (``tree``, ``place``, ``size``, ``leaf``), tier by tier."""
    def build(key: tuple, block: pa.Table) -> pa.Table:
        size = block.column("size")[0].as_py()
        log = completed_nodes(block.sort_by("place").column("leaf").to_pylist(), _levels(size, height))
        return pa.table({"tree": [key[0].as_py()], "block": [key[1].as_py()], "size": [size],
                         "nodes": [bytes.fromhex("".join(log))], "root": [log[-1]]})

    tiers = []
    while not tiers or not leaves.where("size > 1").isEmpty():
        blocks = leaves.select("tree", F.shiftright("place", height).alias("block"), "place", "size", "leaf").groupBy("tree", "block")
        tiers.append(saved(blocks.applyInArrow(build, "tree long, block long, size long, nodes binary, root string"), "merkle-log"))
        leaves = tiers[-1].select(
            "tree", F.col("block").alias("place"), F.shiftright(F.col("size") + ((1 << height) - 1), height).alias("size"),
            F.col("root").alias("leaf"))
    return tiers


def _block_paths(log: dict, places: list[int], height: int) -> pa.Array:
    """The paths of the leaves at ``places`` of a block up to the root of the dataset."""
    begin, nodes, levels = log["block"] << height, log["nodes"].hex(), _levels(log["size"], height)
    size = min(log["size"] - begin, 1 << height)
    above = [(step["left"], step["right"]) for step in log["above"]]
    return pa.array([path_of(nodes, place - begin, size, levels) + above for place in places], _STEPS)


def _descend(blocks: DataFrame, height: int) -> DataFrame:
    """``tree``, ``place`` and ``path`` of every leaf of ``blocks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for log in batch.to_pylist():
                places = list(range(log["block"] << height, min(log["size"], (log["block"] + 1) << height)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([log["tree"]] * len(places), pa.int64()), pa.array(places, pa.int64()), _block_paths(log, places, height)],
                    names=["tree", "place", "path"])

    return blocks.mapInArrow(run, f"tree long, place long, path {PATH}")


def _with_paths(tiers: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The blocks of the lowest tier with ``above``, the path from each block's root upwards.

    ``above`` holds, as ``path``, that of the root of each ``tree``.
    """
    blocks, above = None, above.withColumn("place", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        above = _descend(blocks, height) if blocks else above
        blocks = tier.join(above.select("tree", F.col("place").alias("block"), F.col("path").alias("above")), ["tree", "block"])
    return blocks


def prove(manifest: Manifest) -> DataFrame:
    """``row``, ``leaf``, ``tree`` and ``path``: what stands left and right of the leaf and of each node above it.

    Every step up to the root of the dataset has one entry; a side without a neighbour is empty.
    The siblings are read from the logs at their computed places.
    """
    height = manifest.height

    def prove_block(leaves: pa.Table, logs: pa.Table) -> pa.Table:
        log = logs.select(["block", "size", "nodes", "above"]).to_pylist()[0]
        return leaves.select(["row", "leaf", "tree"]).append_column("path", _block_paths(log, leaves.column("place").to_pylist(), height))

    root = manifest.top[-1].select("tree", F.array().cast(PATH).alias("path"))
    groups = _descend(_with_paths(manifest.top, root, height), height)
    blocks = _with_paths(manifest.tiers, groups.select(F.col("place").alias("tree"), "path"), height)
    leaves = manifest.leaves.withColumn("block", F.shiftright("place", height)).groupBy("tree", "block")
    schema = manifest.leaves.select("row", "leaf", "tree", F.array().cast(PATH).alias("path")).schema
    return leaves.cogroup(blocks.groupBy("tree", "block")).applyInArrow(prove_block, schema)


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
