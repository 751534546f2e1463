"""Removal of test items from training texts: phrases of the items are looked up in an index of each shard."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revwell.llm.phrase_index import PhraseIndex
from revwell.llm.storage import stored
from revwell.llm.terms import folded, numbered, portions, words

#: Characters of distinct texts that are indexed together.
SHARD = 1 << 24

SPANS = "array<struct<start: int, end: int>>"


class Phrases(NamedTuple):
    """Phrases of some items: numbers of their words, tables of equally long phrases, and whose each phrase is."""

    numbers: dict[bytes, int]
    tables: list[np.ndarray]
    items: list[list[tuple[str, ...]]]


def item_phrases(items: list[tuple[int | str | None, str]], window: int) -> Phrases:
    """All runs of ``window`` words of each item; one with fewer words is a phrase as a whole."""
    numbers: dict[bytes, int] = {}
    owners: dict[tuple[int, ...], set[str]] = {}
    for item, text in items:
        found = [numbers.setdefault(w, len(numbers) + 1) for w in words(text)]
        for at in range(max(1, len(found) - window + 1) if found else 0):
            owners.setdefault(tuple(found[at : at + window]), set()).add(str(item))
    tables, owned = [], []
    for _, group in groupby(sorted(owners, key=lambda p: (len(p), p)), len):
        phrases = list(group)
        tables.append(np.array(phrases, np.int32))
        owned.append([tuple(owners[p]) for p in phrases])
    return Phrases(numbers, tables, owned)


def occurrences(shard: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Which words of a shard lie in a phrase, and for each phrase table (phrase, position) of what was found.

    ``shard`` holds word numbers, 0 for words of no item and after each text.
    Only runs of the items' words that can hold a phrase are indexed.
    """
    known = np.concatenate([[0], shard > 0, [0]]).astype(np.int8)
    edges = np.flatnonzero(np.diff(known))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= min(table.shape[1] for table in phrases.tables)
    kept = np.zeros(len(shard) + 2, np.int8)
    kept[starts[long]] += 1
    kept[ends[long] + 1] -= 1
    places = np.flatnonzero(np.cumsum(kept))  # each run with the 0 after it
    change, found = np.zeros(len(shard) + 1, np.int64), []
    if len(places):
        index = PhraseIndex(shard[places])
        for table in phrases.tables:
            which, at = index.find(table)
            at = places[at]
            found.append((which, at))
            change += np.bincount(at, minlength=len(change)) - np.bincount(at + table.shape[1], minlength=len(change))
    return np.cumsum(change)[:-1] > 0, found


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` less the given spans of words, whatever stands between these words included."""
    places = [m.span() for m in re.finditer(rb"\S+", folded(text))]
    whole, kept, at = text.encode("utf-8", "surrogatepass"), [], 0
    for start, end in spans:
        kept.append(whole[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, whole[at:]]).decode("utf-8", "surrogatepass")


def search_shard(found: list[np.ndarray], phrases: Phrases) -> list[tuple[list[tuple[int, int]], list[str]]]:
    """For each text, given by its words' numbers: merged spans of words in phrases, and the items that these are from."""
    shard = np.concatenate([x for own in found for x in (own, np.zeros(1, np.int32))])
    ends = np.cumsum([len(own) + 1 for own in found])
    hit, occurring = occurrences(shard, phrases)
    results: list[tuple[list[tuple[int, int]], list[str]]] = [([], []) for _ in found]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
    for start, end in edges.reshape(-1, 2).tolist():  # the 0 after each text is never hit
        text = int(np.searchsorted(ends, start, "right"))
        first = int(ends[text]) - len(found[text]) - 1
        results[text][0].append((start - first, end - first))
    items: dict[int, set[str]] = {}
    for owned, (which, at) in zip(phrases.items, occurring, strict=False):
        pairs = np.unique(np.stack([np.searchsorted(ends, at, "right"), which]), axis=1)
        for text, phrase in pairs.T.tolist():
            items.setdefault(text, set()).update(owned[phrase])
    for text, own in items.items():
        results[text][1].extend(sorted(own))
    return results


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words in as few spans as possible, in order."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


OVERLAPS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("n_words", pa.int64()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)


def search_shards(batches: Iterator[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """Adds what ``phrases`` match to the ``spans`` and ``items`` of each row."""
    rows: list[dict] = []
    texts: dict[str | None, int] = {}
    size = 0

    def close() -> pa.RecordBatch:
        found = [numbered(words(t), phrases.numbers) for t in texts]
        results = search_shard(found, phrases) if phrases.tables else [([], [])] * len(found)
        for row in rows:
            text = texts[row["text"]]
            spans, items = results[text]
            row["n_words"] = len(found[text])
            if spans:
                spans = joined_spans([*spans, *((s["start"], s["end"]) for s in row["spans"])])
                row["spans"] = [{"start": a, "end": b} for a, b in spans]
                row["items"] = sorted({*items, *row["items"]})
        return pa.RecordBatch.from_pylist(rows, OVERLAPS)

    for batch in batches:
        for row in batch.to_pylist():
            rows.append(row)
            if row["text"] not in texts:
                texts[row["text"]] = len(texts)
                size += len(row["text"] or "")
            if size >= SHARD or len(rows) >= SHARD // 64:
                yield close()
                rows, texts, size = [], {}, 0
    if rows:
        yield close()


def overlaps(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``doc_id, text, n_words, spans, items``: what each text of ``docs`` shares with the texts of ``items``.

    Words are runs of letters and digits (and anything beyond ASCII), A-Z
    lower-cased. A phrase is ``window`` consecutive words of an item, or all words
    of a shorter one. ``spans`` are the merged runs of words, as [start, end), in
    any occurrence of a phrase; ``items`` are the ids, as sorted strings, of the
    items whose phrases occur.

    Every task indexes its texts shard by shard and looks up all phrases there;
    equal texts of a shard are searched once. Null and wordless texts have no
    words and no spans; repeated rows come out as they went in. Items without
    words, or no items, match nothing. Other columns of both tables are ignored.
    """
    context = docs.sparkSession.sparkContext
    none = F.array()
    result = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        none.cast(SPANS).alias("spans"),
        none.cast("array<string>").alias("items"),
    )

    def searched(rows: DataFrame, own: list[tuple[int | str | None, str]]) -> DataFrame:
        phrases = context.broadcast(item_phrases(own, window))  # of one portion
        return rows.mapInArrow(lambda batches: search_shards(batches, phrases.value), result.schema)

    several = False
    for own in portions(items):
        result, several = searched(stored(result) if several else result, own), True
    return result if several else searched(result, [])


def drop_overlaps(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """``overlaps`` with the spans cut out of ``text``, and all between their words too; ids and counts stay."""

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        pairs = zip(texts, spans, strict=True)
        return pd.Series([without(t, [(s["start"], s["end"]) for s in own]) if len(own) else t for t, own in pairs], dtype=object)

    found = overlaps(docs, items, window)
    return found.withColumn("text", cut("text", "spans"))
