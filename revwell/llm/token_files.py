"""Token files: the ids of a corpus in document order, under one canonical Huffman code.

A token folder holds ``code`` (bits per id) and ``docs`` (one row per document,
in ascending ``doc_id`` order over the numbered files). A document's bits start
on a fresh 32-bit word; the bit offset of every ``STRIDE``-th id is kept, so a
document decodes from many places at once, or from the middle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.llm.byte_bpe import byte_bpe, read_spec
from revwell.llm.storage import stored

#: Ids between two bit offsets.
STRIDE = 256
#: Longest code in bits: a decoding table of a quarter of a million entries.
MAX_BITS = 18

DOCS = "part int, start_in_part long, doc_id long, n_tokens long, offsets binary, bits binary"
#: Rows coded or decoded at a time.
ROWS = 1024


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits per symbol of an optimal prefix code of at most ``max_bits`` (package-merge); unseen symbols get 0."""
    seen = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(seen) < 2:
        lengths[seen] = 1
        return lengths
    if len(seen) > 1 << max_bits:
        raise ValueError(f"{len(seen)} symbols need codes of more than {max_bits} bits")
    seen = seen[np.argsort(counts[seen], kind="stable")]
    weights = counts[seen].astype(float)
    packages, levels = np.empty(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    take = 2 * len(seen) - 2
    for single in reversed(levels):
        singles = int(single[:take].sum())
        lengths[seen[:singles]] += 1
        take = 2 * (take - singles)
    return lengths


class Code:
    """The canonical code with the given bits per id: shorter codes first, then smaller ids."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.max_bits, self.lengths = max_bits, lengths.astype(np.uint64)
        ids = np.flatnonzero(lengths)
        self.ids = ids[np.lexsort((ids, lengths[ids]))]
        self.spans = 1 << (max_bits - lengths[self.ids])
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[self.ids] = (np.cumsum(self.spans) - self.spans) >> (max_bits - lengths[self.ids])
        self._table: np.ndarray | None = None

    @property
    def table(self) -> np.ndarray:
        """For the next ``max_bits`` bits, the id they begin with (times 32) and its number of bits."""
        if self._table is None:
            entries = self.ids.astype(np.uint64) << np.uint64(5) | self.lengths[self.ids]
            self._table = np.zeros(1 << self.max_bits, np.uint64)
            self._table[: int(self.spans.sum())] = np.repeat(entries, self.spans)
        return self._table

    def encode(self, docs: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
        """(bit offsets, bits) of each document."""
        n = np.array([len(d) for d in docs])
        ids = np.concatenate(docs)
        lengths = self.lengths[ids]
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        first = np.cumsum(n) - n
        size = ends[first + n] - ends[first]
        words = (size + 31) >> 5
        word0 = np.cumsum(words) - words
        at = ends[:-1] + np.repeat((word0 << 5) - ends[first], n)
        value = self.codes[ids] << (np.uint64(64) - lengths - (at & 31).astype(np.uint64))
        total, word = int(words.sum()) + 1, at >> 5
        out = np.bincount(word, (value >> np.uint64(32)).astype(float), total)
        out += np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(float), total + 1)[:total]
        stream = out.astype(">u4").tobytes()
        return [
            ((at[f : f + k : STRIDE] - (w << 5)).astype("<u8").tobytes(), stream[4 * w : 4 * (w + s)])
            for f, k, w, s in zip(first.tolist(), n.tolist(), word0.tolist(), words.tolist(), strict=True)
        ]

    def decode(self, docs: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
        """The ids of documents given as (number of ids, bit offsets, bits).

        All stretches between two bit offsets are decoded side by side, one id of each at a time.
        """
        n = np.array([d[0] for d in docs])
        words = np.frombuffer(b"".join(d[2] for d in docs) + bytes(8), ">u4").astype(np.uint64)
        pairs = words[:-1] << np.uint64(32) | words[1:]
        size = np.array([len(d[2]) // 4 for d in docs])
        blocks = -(-n // STRIDE)
        begin = np.frombuffer(b"".join(d[1] for d in docs), "<u8").astype(np.int64)
        begin = begin + np.repeat((np.cumsum(size) - size) << 5, blocks)
        number = np.arange(len(begin)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        left = np.minimum(STRIDE, np.repeat(n, blocks) - number * STRIDE)
        put = np.repeat(np.cumsum(n) - n, blocks) + number * STRIDE
        order = np.argsort(-left, kind="stable")
        at, put = begin[order].astype(np.uint64), put[order]
        active = np.searchsorted(-left[order], -np.arange(STRIDE), side="left")
        out, table, shift = np.zeros(int(n.sum()), "<u4"), self.table, np.uint64(64 - self.max_bits)
        for step, k in enumerate(active.tolist()):
            if not k:
                break
            now = at[:k]
            entry = table[(pairs[now >> np.uint64(5)] << (now & np.uint64(31))) >> shift]
            out[put[:k] + step] = entry >> np.uint64(5)
            now += entry & np.uint64(31)
        return np.split(out, np.cumsum(n)[:-1])


def tokenized(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, token_ids`` of each document, closed by ``end_id``; ids in 16 bits where the vocabulary fits them."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(spec.value)
        end = np.array([end_id], bpe.dtype).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = pa.array([bpe.encode(text.as_py()) + end for text in rows.column(1)], pa.binary())
                yield pa.RecordBatch.from_arrays([rows.column(0), ids], ["doc_id", "token_ids"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, token_ids binary")


def token_counts(ids: DataFrame, dtype: np.dtype) -> DataFrame:
    """``token_id, n`` over the whole table; tasks count first, so what is shuffled is bounded by the vocabulary."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                joined = b"".join(batch.column(0).slice(at, ROWS).to_pylist())
                part = np.bincount(np.frombuffer(joined, dtype), minlength=len(total))
                part[: len(total)] += total
                total = part
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen])], ["token_id", "n"])

    return ids.select("token_ids").mapInArrow(count, "token_id long, n long").groupBy("token_id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encodes all documents and writes them to the new folder ``path`` in ascending ``doc_id`` order.

    Null and empty texts are a lone ``end_id``. Rows with equal or null ids all
    stay, nulls first; other columns are ignored; no rows give an empty folder's tables.
    """
    spark = docs.sparkSession
    dtype = byte_bpe(read_spec(tokenizer_path)).dtype
    ids = stored(tokenized(docs, tokenizer_path, end_id))
    counted = token_counts(ids, dtype).toPandas()  # at most one row per id of the vocabulary
    counts = np.zeros(int(counted["token_id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["token_id"]] = counted["n"]
    lengths = code_lengths(counts)
    code = spark.createDataFrame(list(enumerate(lengths.tolist())), "token_id long, bits int")
    code.where("bits > 0").coalesce(1).write.parquet(f"{path}/code")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, code = TaskContext.get().partitionId(), 0, Code(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                ids = [np.frombuffer(x.as_buffer(), dtype) for x in rows.column(1)]
                n = np.array([len(x) for x in ids])
                offsets, bits = zip(*code.encode(ids), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(n), part, np.int32)),
                        pa.array(start + np.cumsum(n) - n),
                        rows.column(0),
                        pa.array(n),
                        pa.array(offsets, pa.binary()),
                        pa.array(bits, pa.binary()),
                    ],
                    ["part", "start_in_part", "doc_id", "n_tokens", "offsets", "bits"],
                )
                start += int(n.sum())

    order = [F.col("doc_id"), F.xxhash64("token_ids")]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = ids.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, DOCS).write.option("compression", "none").parquet(f"{path}/docs")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, token_ids`` from a token folder.

    ``start`` counts the ids of all documents before; ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    code = spark.read.parquet(f"{path}/code").toPandas()  # bounded by the vocabulary
    lengths = np.zeros(int(code["token_id"].max()) + 1 if len(code) else 1, np.int64)
    lengths[code["token_id"]] = code["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                rows = batch.slice(at, ROWS)
                docs = list(zip(*(rows.column(c).to_pylist() for c in ("n_tokens", "offsets", "bits")), strict=True))
                ids = pa.array([x.tobytes() for x in code.decode(docs)], pa.binary())
                start = pa.array([before[p] + s for p, s in zip(*(rows.column(c).to_pylist() for c in ("part", "start_in_part")), strict=True)], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), start, rows.column("n_tokens"), ids], ["doc_id", "start", "n_tokens", "token_ids"]
                )

    docs = spark.read.schema(DOCS).parquet(f"{path}/docs")
    sizes = docs.groupBy("part").agg(F.sum("n_tokens").alias("size")).toPandas().sort_values("part")  # one row per file
    before = dict(zip(sizes["part"], sizes["size"].cumsum() - sizes["size"], strict=True))
    return docs.mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary")
