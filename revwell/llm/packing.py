"""Packing documents into fixed-size training sequences by best-fit decreasing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwell.llm.byte_bpe import byte_bpe, read_spec

PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary"

#: Tokens held back by a task before it places them; open windows carry over to its next batch.
BATCH_TOKENS = 8_000_000


class OpenWindows:
    """Windows by remaining capacity, under a segment tree that counts them.

    ``place(length)`` puts a piece into the window it fills best, or opens a new
    one, and returns (window, offset).
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.opened = 0

    def _count(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.counts[node] += change
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        """The smallest remaining capacity of at least ``length`` that some window has."""
        counts, node = self.counts, length + self.leaves
        if counts[node]:
            return length
        while node > 1:
            if not node & 1 and counts[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if counts[2 * node] else 2 * node + 1
                return node - self.leaves
            node >>= 1
        return None

    def place(self, length: int) -> tuple[int, int]:
        room = self._tightest(length)
        if room is None:
            room, window = self.capacity, self.opened
            self.opened += 1
        else:
            window = self.windows[room].pop()
            self._count(room, -1)
        if room > length:
            self.windows[room - length].append(window)
            self._count(room - length, 1)
        return window, self.capacity - room


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all documents, each placed in a sequence of at most ``window`` tokens.

    A document is its text's ids and ``end_id``. Overlong documents are first cut
    into full windows; what remains goes, longest first, to the tightest open
    window. Each task packs the rows it reads, so nothing is shuffled, and holds
    ``BATCH_TOKENS`` tokens at most besides the document at hand.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, token_ids``
    (little-endian unsigned 32-bit integers). Null and empty texts are a lone
    ``end_id``; repeated rows and repeated or null ids are packed as they come;
    other columns are ignored; no rows give no pieces.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe, open_windows = byte_bpe(spec.value), OpenWindows(window)
        first_sequence = TaskContext.get().partitionId() << 32
        held: list[tuple[int, int | None, int, int, bytes]] = []
        tokens = 0

        def placed() -> Iterator[pa.RecordBatch]:
            held.sort(key=lambda piece: -piece[0])
            for at in range(0, len(held), 4096):
                rows = held[at : at + 4096]
                places = [open_windows.place(piece[0]) for piece in rows]
                length, doc, start, total, ids = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc, pa.int64()),
                        pa.array(start, pa.int64()),
                        pa.array(length, pa.int64()),
                        pa.array(total, pa.int64()),
                        pa.array([first_sequence + w for w, _ in places], pa.int64()),
                        pa.array([offset for _, offset in places], pa.int64()),
                        pa.array([np.frombuffer(x, bpe.dtype).astype("<u4").tobytes() for x in ids], pa.binary()),
                    ],
                    ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"],
                )

        end = np.array([end_id], bpe.dtype).tobytes()
        step = window * bpe.dtype.itemsize
        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = bpe.encode(text.as_py()) + end
                total = len(ids) // bpe.dtype.itemsize
                for at in range(0, len(ids), step):
                    piece = ids[at : at + step]
                    held.append((len(piece) // bpe.dtype.itemsize, doc, at // bpe.dtype.itemsize, total, piece))
                tokens += total
                if tokens >= BATCH_TOKENS:
                    yield from placed()
                    held.clear()
                    tokens = 0
        if held:
            yield from placed()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)
