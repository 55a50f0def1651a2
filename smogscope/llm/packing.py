"""Packing of tokenized documents into training windows of a fixed length.

Each task packs its own documents as they come (online), by the sum-of-squares rule: a
document goes into the partly filled window whose fill level, once changed, leaves
the smallest sum of squared counts of windows over all levels.  That keeps windows of
every level in stock, so a fitting one is usually there.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from smogscope.llm.common import slices, texts

PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"


@lru_cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE whose ranks are in the file ``path``; the id after them is that of ``<|endoftext|>``."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte-bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The ids of a text and a closing 0, as little-endian unsigned 32-bit integers."""
    return np.append(encoding.encode_to_numpy(text, allowed_special="all"), 0).astype("<u4")


class LevelPacker:
    """Places pieces of up to ``size`` tokens into windows; ``counts[h]`` is the number of windows filled to ``h``.

    ``add`` and ``finish`` return full windows as lists of pieces, where a piece is
    ``(length, anything)``.
    """

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: dict[int, list[list]] = {}

    def add(self, length: int, piece: object) -> list | None:
        """Put a piece into a window; returns the window if it is full now."""
        levels = np.append(0, np.flatnonzero(self.counts[:self.size - length + 1]))  # 0: a new window
        growth = (np.where(levels + length < self.size, 2 * self.counts[levels + length] + 1, 0)
                  - np.where(levels > 0, 2 * self.counts[levels] - 1, 0))
        level = int(levels[len(levels) - 1 - np.argmin(growth[::-1])])  # of equals, the fullest
        window = self._take(level) if level else []
        window.append((length, piece))
        if level + length == self.size:
            return window
        self.counts[level + length] += 1
        self.windows.setdefault(level + length, []).append(window)
        return None

    def complete_fullest(self, cut: Callable[[object, int], tuple[object, object]]) -> list:
        """Fill the fullest open window with pieces of the emptiest ones and return it.

        ``cut`` divides a piece after a number of tokens.
        """
        level = int(np.flatnonzero(self.counts)[-1])
        window = self._take(level)
        while level < self.size:
            lowest = int(np.flatnonzero(self.counts)[0])
            donor = self._take(lowest)
            length, piece = donor.pop()
            if (room := self.size - level) < length:
                piece, rest = cut(piece, room)
                donor.append((length - room, rest))
                length = room
            window.append((length, piece))
            level += length
            if donor:
                self.counts[lowest - length] += 1
                self.windows.setdefault(lowest - length, []).append(donor)
        return window

    def _take(self, level: int) -> list:
        self.counts[level] -= 1
        return self.windows[level].pop()

    def finish(self) -> list:
        """The pieces of all windows that are still open, fullest first."""
        left = [piece for level in sorted(self.windows, reverse=True) for window in self.windows[level] for piece in window]
        self.__init__(self.size)
        return left


def pack(docs: DataFrame, encoding_path: str, size: int = 1024, max_open: int = 4096) -> DataFrame:
    """Tokenize and pack every row of ``docs`` (``doc_id``, ``text``); returns one row for each piece.

    ``doc_id``; ``start`` and ``length``, the piece's place in its document's ids; ``ids``, little-endian
    unsigned 32-bit integers; ``doc_tokens``, the ids of the whole document; ``sequence_id``, the window;
    ``offset``, the piece's place there.  A document ends with id 0; a null text is empty.

    Whole windows are cut from long documents and the rest is placed by :class:`LevelPacker`.
    Beyond ``max_open`` open windows, the fullest is filled up with pieces cut from the emptiest, so memory is
    bounded.  Windows still open at the end of a task are taken apart and their pieces
    cut to fill windows, so at most one window of a task is not full.  Repeated rows
    are packed like others.  A task that is run again numbers its windows alike.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, packer = load_encoding(encoding_path), LevelPacker(size)
        number = TaskContext.get().partitionId() << 40
        rows: list[tuple] = []

        def close(window: list) -> None:
            nonlocal number
            offset = 0
            for length, (doc, start, ids, total) in window:
                rows.append((doc, start, length, ids.tobytes(), total, number, offset))
                offset += length
            number += 1

        def cut(piece: tuple, length: int) -> tuple[tuple, tuple]:
            doc, start, ids, total = piece
            return (doc, start, ids[:length], total), (doc, start + length, ids[length:], total)

        def refill() -> None:
            window, room = [], size
            for length, (doc, start, ids, total) in packer.finish():
                while length:
                    part = min(length, room)
                    window.append((part, (doc, start, ids[:part], total)))
                    start, ids, length, room = start + part, ids[part:], length - part, room - part
                    if not room:
                        close(window)
                        window, room = [], size
            if window:
                close(window)

        def made() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, names=names)

        names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
        types = [None, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        for batch in batches:
            types[0] = batch.column("doc_id").type
            for part in slices(batch, "text", 4 << 20):
                for doc, text in zip(part.column("doc_id").to_pylist(), texts(part.column("text"))):
                    ids = token_ids(encoding, text.decode())
                    whole = len(ids) // size * size
                    for start in range(0, whole, size):
                        close([(size, (doc, start, ids[start:start + size], len(ids)))])
                    if whole < len(ids):
                        rest = (doc, whole, ids[whole:], len(ids))
                        if full := packer.add(len(ids) - whole, rest):
                            close(full)
                        elif packer.counts.sum() > max_open:
                            close(packer.complete_fullest(cut))
                if rows:
                    yield made()
        refill()
        if rows:
            yield made()

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def default_encoding() -> str:
    """The rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
