"""Toxicity scores of disguised text: a noisy channel restores the words, learnt terms judge them.

Letters written as digits or signs, drawn out or spaced apart are a lattice of
what may have been meant. The likeliest path under a character model of the
whole corpus is the restored text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revwell.llm.storage import stored

#: Letters that a digit or sign may stand for.
LOOKALIKES = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g"} | {
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "(": "c",
}
#: Costs (negative log probabilities) of the channel: a lookalike, a letter drawn out, a space put in, a stray sign.
LOOKALIKE, DRAWN_OUT, SPACED, STRAY = 1.0, 0.5, 0.5, 6.0

BREAK, OTHER, SYMBOLS = 0, 27, 28
#: Lengths of word beginnings that count as terms beside the whole word: inflected forms share them.
STEMS = (4, 5, 6)
CACHED_WORDS = 300_000

_EDGES = "\"'.,;:?!*&%#$()[]{}<>-_/\\~^`=«»“”¿¡"
_DISGUISED = re.compile(r"(?=.*[^\W\d_])(?:.*[0-9@$!|+(]|.*([^\W\d_])\1\1|(?:[^\W\d_][.*_-]){2,}[^\W\d_])")
_SPELLED = re.compile(r"(?<!\S)(?:\S[ .*_-]){3,}\S(?!\S)")


def symbol(character: str) -> int:
    if "a" <= character <= "z":
        return ord(character) - 96
    return OTHER if character.isalpha() else BREAK


def character_counts(texts: DataFrame) -> np.ndarray:
    """How often each three symbols follow each other in all texts; tasks count first."""
    classes = np.zeros(256, np.int64)
    classes[128:] = OTHER
    classes[97:123] = classes[65:91] = np.arange(1, 27)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                joined = " ".join(x or "" for x in batch.column(0).slice(at, 256).to_pylist())
                s = classes[np.frombuffer(f"  {joined}  ".encode(), np.uint8)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["key", "n"])

    rows = texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(SYMBOLS**3)
    for key, n in rows:  # at most SYMBOLS ** 3
        counts[key] = n
    return counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


class Restorer:
    """Viterbi decoding of disguised words under a character trigram model."""

    def __init__(self, counts: np.ndarray):
        shorter = counts.sum(0) + 0.5
        backed = shorter / shorter.sum(1, keepdims=True)
        smooth = counts + 5 * backed
        self.cost = (-np.log(smooth / smooth.sum(2, keepdims=True))).tolist()

    @staticmethod
    def readings(text: str) -> Iterator[list[tuple[str, float]]]:
        """For each character, what it may stand for and at what cost."""
        previous = ""
        for c in text:
            if c.isalpha():
                found = [(c, 0.0)]
            elif c in " .*_-":
                found = [("", SPACED), (" ", SPACED)]
            else:
                found = [(x, LOOKALIKE) for x in LOOKALIKES.get(c, "")] + [(" ", STRAY)]
            if c == previous:
                found.append(("", DRAWN_OUT))
            previous = c
            yield found

    def restore(self, text: str) -> str:
        """The likeliest reading of lower-case ``text``; a space stands for anything but letters."""
        cost = self.cost
        paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(BREAK, BREAK): (0.0, None)}
        for found in self.readings(text):
            after: dict[tuple[int, int], tuple[float, tuple | None]] = {}
            for (a, b), (spent, path) in paths.items():
                for out, price in found:
                    if out:
                        s = symbol(out)
                        state, total, way = (b, s), spent + price + cost[a][b][s], (out, path)
                    else:
                        state, total, way = (a, b), spent + price, path
                    if state not in after or total < after[state][0]:
                        after[state] = (total, way)
            paths = after
        _, path = min(((spent + cost[a][b][BREAK], path) for (a, b), (spent, path) in paths.items()), key=lambda x: x[0])
        letters = []
        while path:
            letters.append(path[0])
            path = path[1]
        return "".join(reversed(letters))


class Terms:
    """The terms of restored texts; remembers those of the words it has seen."""

    def __init__(self, restorer: Restorer):
        self.restorer, self._seen = restorer, {}

    def of_word(self, word: str) -> tuple[str, ...]:
        """The words meant by one token, each with its beginnings (marked by a hyphen)."""
        text = word.lower()
        core = text.rstrip(_EDGES).lstrip("\"'.,;:?*&%#[]{}<>-_/\\~^`=«»“”¿¡")
        restored = self.restorer.restore(core) if _DISGUISED.match(core) else core
        meant = [w for w in re.split(r"[\W\d_]+", restored) if len(w) > 2]
        return tuple(t for w in meant for t in (w, *(w[:n] + "-" for n in STEMS if len(w) > n)))

    def of_seen(self, word: str) -> tuple[str, ...]:
        terms = self._seen.get(word)
        if terms is None:
            terms = self._seen[word] = self.of_word(word)
        return terms

    def words(self, text: str | None) -> set[str]:
        """The distinct tokens of a text, and the words that spaced letters spell."""
        words = set((text or "").split())
        for spelled in _SPELLED.findall(text or ""):
            words |= set(self.restorer.restore(spelled.lower()).split())
        return words

    def of_words(self, text: str | None) -> Iterator[tuple[str, ...]]:
        """The terms of each distinct token of a text."""
        if len(self._seen) > CACHED_WORDS:
            self._seen.clear()
        yield from map(self.of_seen, self.words(text))


def surprise(n: int, toxic: int, usual: float) -> float:
    """How far a share of ``toxic`` in ``n`` lies above the usual one, as a log likelihood ratio."""
    share = toxic / n
    if share <= usual:
        return 0.0
    return toxic * math.log(share / usual) + ((n - toxic) * math.log((1 - share) / (1 - usual)) if toxic < n else 0.0)


def toxic_terms(
    docs: DataFrame, labels: DataFrame, counts: np.ndarray, sample_rows: int, evidence: float = 20.0, pure: float = 0.9
) -> dict[str, float]:
    """The toxic share of the places where a term stands, for terms of toxic texts alone or nearly so (``pure``).

    Fitted on ``sample_rows`` rows of ``labels`` (``doc_id, toxic``). Copies of
    one toxic text would make all its words suspect, so what counts is how many
    different words a term follows, not how many texts it is in.
    """
    sample = labels.where("toxic is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(sample_rows)
    texts = stored(
        docs.select("doc_id", "text")
        .join(F.broadcast(sample.select("doc_id", "toxic")), "doc_id")  # at most `sample_rows` rows
        .groupBy(F.sha2("text", 256))
        .agg(F.first("text").alias("text"), F.max("toxic").alias("toxic"))
        .select("text", "toxic")
    )
    usual = texts.agg(F.avg((F.col("toxic") > 0).cast("int"))).first()[0]
    if not usual or usual == 1:
        return {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, found, toxic = Terms(Restorer(counts)), Counter(), Counter()
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                own = {t for word in terms.of_words(text) for t in word}
                found.update(own)
                if label:
                    toxic.update(own)
        columns = [list(found), list(found.values()), [toxic[t] for t in found]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])], ["term", "n", "toxic"]
        )

    likely = (
        texts.mapInArrow(count, "term string, n long, toxic long")
        .groupBy("term")
        .agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
        .where("toxic >= 4 and 2 * toxic > n")
    )
    candidates = {row["term"] for row in likely.collect()}  # of `sample_rows` texts

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms(Restorer(counts))
        for batch in batches:
            seen: dict[tuple[str, str], int] = {}
            for text, label in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = (text or "").split()
                for before, word in zip(["", *words], words, strict=False):
                    for term in candidates.intersection(terms.of_seen(word)):
                        seen[term, before] = max(label, seen.get((term, before), 0))
            keys = list(seen)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[i] for k in keys], pa.string()) for i in (0, 1)] + [pa.array(seen.values(), pa.int64())],
                ["term", "before", "toxic"],
            )

    followed = texts.mapInArrow(follow, "term string, before string, toxic long").groupBy("term", "before")
    rows = followed.agg(F.min("toxic").alias("toxic")).groupBy("term").agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic"))
    return {
        term: (toxic + usual) / (n + 1)
        for term, n, toxic in rows.collect()  # of `sample_rows` texts
        if toxic >= pure * n and surprise(n, toxic, usual) >= evidence
    }


def score_toxicity(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_rows: int = 20_000
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    ``labels`` holds ``doc_id, toxic`` of the rows to learn from. The score is the
    chance that at least one word of the restored text makes it toxic. The
    character model counts all of ``docs``; the terms are learnt from at most
    ``sample_rows`` labels.

    Null, empty and wordless texts score 0, as everything does without both
    kinds of label. Repeated rows score alike; no rows give none. Columns named
    ``score`` or ``predicted`` are replaced.
    """
    counts = character_counts(docs.select(F.col("text").cast("string")))
    terms = toxic_terms(docs, labels, counts, sample_rows)
    model = docs.sparkSession.sparkContext.broadcast((counts, terms))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts, shares = model.value
        terms, harmless, weights = Terms(Restorer(counts)), set(), {}

        def one(text: str | None) -> float:
            judged: dict[str, float] = {}
            for word in terms.words(text) - harmless:
                if word not in weights:
                    meant = terms.of_word(word)
                    weight = max((shares.get(t, 0.0) for t in meant), default=0.0)
                    if not weight:
                        harmless.add(word)
                        continue
                    weights[word] = meant[0], weight
                first, weight = weights[word]
                judged[first] = max(weight, judged.get(first, 0.0))
            for cache in (harmless, weights):
                if len(cache) > CACHED_WORDS:
                    cache.clear()
            return 1 - math.prod(1 - weight for weight in sorted(judged.values()))

        for texts in batches:
            yield texts.map(one, na_action=None).astype(float)

    return docs.withColumn("score", score(F.col("text").cast("string"))).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def held_out(doc_id: Column) -> Column:
    """Whether a row is kept from learning: a quarter of the ids, by their checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))
