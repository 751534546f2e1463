"""Ranked lexical search turned round: documents stream through an index of all search items' terms."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revwell.llm.terms import numbered, portions, words

#: Texts whose terms are counted at a time, and scores held at a time.
TEXTS, SCORES = 256, 1 << 21


class Index(NamedTuple):
    """The terms of some items, numbered from 1, and for each the items that hold it."""

    items: list[int | str | None]
    numbers: dict[bytes, int]
    starts: np.ndarray
    postings: np.ndarray

    def holders(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place in ``terms``, item) for every item that holds one of them."""
        counts = self.starts[terms + 1] - self.starts[terms]
        skipped = self.starts[terms] - np.cumsum(counts) + counts
        return np.repeat(np.arange(len(terms)), counts), self.postings[np.repeat(skipped, counts) + np.arange(counts.sum())]


def item_index(rows: list[tuple[int | str | None, str]]) -> Index:
    """The inverted index of the items; rows that share an id are one item."""
    items: dict[int | str | None, int] = {}
    numbers: dict[bytes, int] = {}
    pairs = set()
    for item, text in rows:
        number = items.setdefault(item, len(items))
        pairs |= {(numbers.setdefault(w, len(numbers) + 1), number) for w in words(text)}
    term, item = np.array(sorted(pairs), np.int64).reshape(-1, 2).T
    return Index(list(items), numbers, np.searchsorted(term, np.arange(len(numbers) + 2)), item)


class Counts(NamedTuple):
    """Of some texts: how many terms each has, and (text, term, occurrences) of those in the index."""

    lengths: list[int]
    text: np.ndarray
    term: np.ndarray
    times: np.ndarray


def term_counts(texts: list[str | None], index: Index) -> Counts:
    found = [numbered(words(text), index.numbers) for text in texts]
    lengths = [len(f) for f in found]
    terms = np.concatenate([np.empty(0, np.int32), *found]).astype(np.int64)
    key = (np.repeat(np.arange(len(texts)), lengths) * len(index.starts) + terms)[terms > 0]
    key, times = np.unique(key, return_counts=True)
    return Counts(lengths, key // len(index.starts), key % len(index.starts), times.astype(np.int64))


def holding_documents(docs: DataFrame, index) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and per term of the broadcast ``index`` the documents that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_terms, terms, holding = 0, 0, np.zeros(len(index.value.starts), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, TEXTS):
                counts = term_counts(batch.column("text").slice(at, TEXTS).to_pylist(), index.value)
                with_terms += sum(n > 0 for n in counts.lengths)
                terms += sum(counts.lengths)
                holding += np.bincount(counts.term, minlength=len(holding))
        seen = np.flatnonzero(holding)
        columns = [np.append([-2, -1], seen), np.append([with_terms, terms], holding[seen])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "n"])

    rows = docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = dict(map(tuple, rows.collect()))  # no more than the index has terms
    holding = np.array([found.get(t, 0) for t in range(len(index.value.starts))])
    return found.get(-2, 0), found.get(-1, 0), holding


class Best:
    """For each item the ``k`` best documents so far, in a heap whose top is the first to go."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.heaps: list[list[tuple[int, float, int | None]]] = [[] for _ in range(items)]
        self.bars = np.ones(items, np.int64)

    def add(self, scores: np.ndarray, ids: list[int | None]) -> None:
        """Takes in a table of scores, one row per document."""
        for row, item in np.argwhere(scores >= self.bars).tolist():
            heap, doc_id = self.heaps[item], ids[row]
            entry = (int(scores[row, item]), -math.inf if doc_id is None else -doc_id, doc_id)
            if len(heap) < self.k:
                heapq.heappush(heap, entry)
            elif entry[:2] > heap[0][:2]:
                heapq.heapreplace(heap, entry)
            if len(heap) == self.k:
                self.bars[item] = heap[0][0]


def search(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for each item, best first, ties by ``doc_id``.

    Terms are runs of letters and digits (and anything beyond ASCII), A-Z
    lower-cased. Rare terms count more, and further occurrences of a term less,
    the more so the longer the document; all in whole numbers, so the ranking
    doesn't depend on how documents are dealt out.

    Only documents with a term of the item are ranked. Null texts have no terms;
    repeated documents are ranked one after the other, null ids last. Items
    without terms get no rows; those that share an id count as one. No documents
    or items give none. Other columns of both tables are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    context = docs.sparkSession.sparkContext
    item_type = items.schema["item_id"].dataType
    best = [
        ranked(rows, context.broadcast(item_index(own)), k).select(F.col("item").cast(item_type).alias("item_id"), "rank", "doc_id", "score")
        for own in portions(items)
    ]
    none = docs.sparkSession.createDataFrame([], "rank int, doc_id long, score long")
    return reduce(DataFrame.unionAll, best) if best else none.select(F.lit(None).cast(item_type).alias("item_id"), "*")


def ranked(docs: DataFrame, index, k: int) -> DataFrame:
    """``item`` (as string), ``rank, doc_id, score`` for the items of one broadcast index."""
    with_terms, total, holding = holding_documents(docs, index)
    weights = np.array([math.floor(1000 * math.log((2 * with_terms + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = index.value
        best = Best(len(own.items), k)
        texts = max(1, min(TEXTS, SCORES // max(1, len(own.items))))
        for batch in batches:
            for at in range(0, batch.num_rows, texts):
                some = batch.slice(at, texts)
                counts = term_counts(some.column("text").to_pylist(), own)
                spread = np.array([10 + 90 * n * with_terms // max(1, total) for n in counts.lengths], np.int64)
                gain = weights[counts.term] * (1_000_000_000 * counts.times // (1000 * counts.times + 8 * spread[counts.text]))
                place, item = own.holders(counts.term)
                scores = np.zeros(some.num_rows * len(own.items), np.int64)
                np.add.at(scores, counts.text[place] * len(own.items) + item, gain[place])
                best.add(scores.reshape(some.num_rows, -1), some.column("doc_id").to_pylist())
        found = [(own.items[item], doc_id, score) for item, heap in enumerate(best.heaps) for score, _, doc_id in heap]
        items, ids, scores = zip(*found, strict=True) if found else ((), (), ())
        names = [None if i is None else str(i) for i in items]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(ids, pa.int64()), pa.array(scores, pa.int64())], ["item", "doc_id", "score"])

    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    merged = docs.mapInArrow(score, "item string, doc_id long, score long").withColumn("rank", F.row_number().over(order))
    return merged.where(F.col("rank") <= k)
