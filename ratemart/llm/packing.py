"""Packing documents into training sequences of a fixed length.

Each task packs the documents of its own partition, so nothing is shuffled. A
document longer than a window is first cut into full windows; what is left of
every document is placed by best-fit decreasing: a segment tree over the room
that open windows still have finds the tightest one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from ratemart.llm.common import slices
from ratemart.llm.tokenization import text_encoder

PACKED_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"
)
#: Leftovers placed together. More of them fill windows no better.
GROUP = 200_000


class OpenWindows:
    """Windows by the room they have left, under a segment tree of counts."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def add(self, room: int, window: int) -> None:
        self.by_room[room].append(window)
        self._count(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Room and number of the tightest window with room for ``need``, no longer open; None if there is none."""
        node = self.leaves + need
        if not self.counts[node]:
            while node > 1 and (node & 1 or not self.counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.counts[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._count(room, -1)
        return room, self.by_room[room].pop()

    def _count(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.counts[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Window and offset of each length, none above ``size``, and the number of windows."""
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    windows, n = OpenWindows(size), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        room, w = windows.take(length) or (size, n)
        n += w == n
        window[i], offset[i] = w, size - room
        if room > length:
            windows.add(room - length, w)
    return window, offset, n


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048) -> DataFrame:
    """Pieces of all documents with their place in a sequence of at most ``size`` ids.

    Every document is its ids and ``end_id``; a null or empty text is the end id
    alone. ``start`` counts the document's ids before the piece, ``offset`` those
    before it in its sequence. Repeated ids are packed as separate documents.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer_path), np.uint32(end_id).tobytes()
        sequence = TaskContext.get().partitionId() << 40
        left: list[tuple] = []

        def rows(pieces: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*pieces, strict=True)], PACKED_NAMES)

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            window, offset, n = best_fit_decreasing(np.array([x[2] for x in left]), size)
            out = rows([(*x, sequence + w, o) for x, w, o in zip(left, window.tolist(), offset.tolist(), strict=True)])
            sequence += n
            left.clear()
            return out

        for part in slices(batches, "text", 1 << 20):
            full = []
            for doc_id, data in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text")), strict=True):
                data += end
                n = len(data) // 4
                for start in range(0, n, size):
                    piece = data[4 * start : 4 * (start + size)]
                    row = doc_id, start, len(piece) // 4, zlib.crc32(piece), n
                    if row[2] == size:
                        full.append((*row, sequence, 0))
                        sequence += 1
                    else:
                        left.append(row)
            if full:
                yield rows(full)
            if len(left) >= GROUP:
                yield placed()
        if left:
            yield placed()

    return docs.selectExpr("cast(doc_id as bigint) as doc_id", "text").mapInArrow(pack, PACKED_SCHEMA)


PACKED_NAMES = [x.split()[0] for x in PACKED_SCHEMA.split(", ")]
