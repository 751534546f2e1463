"""Word-level BPE with end-of-word tokens: encoding over a prefix-sharing trie, and decoding.

The encoding of a prefix is fixed by its last token: what stands before that
token is itself an encoded prefix. Distinct words in sorted order are a trie
walked depth first, so each worker carries one last token per depth and works
out every shared prefix once.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revwell.llm.byte_bpe import byte_alphabet, read_spec
from revwell.llm.terms import text_slices

END = "</w>"

#: How many parts of texts, words and pairs of tokens a worker remembers each, and the longest such part or word:
#: some 120 MB a cache at most.
CACHED = 450_000
LONGEST = 50
#: Texts decoded at a time.
TEXTS = 256

#: Words of a part once normalised: contractions, letters, single digits, other signs.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

_SPACES = re.compile("[\t-\r \x85\xa0  -     　]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_LATIN = re.compile("[!-~¡-ɏ]+")


class WordTrie:
    """Encodes words, given in the byte alphabet, by the merges of a BPE model with end-of-word tokens."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        self.vocabulary = vocabulary
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        #: How a token is made: (rank, left part, right part). Single characters aren't.
        self.made = {left + right: (rank, left, right) for (left, right), rank in reversed(self.ranks.items())}
        known = [t for t in vocabulary if t in self.made or len(t.removesuffix(END)) == 1]
        self.inner = {t for t in known if not t.endswith(END)}
        self.final = {t.removesuffix(END) for t in known if t.endswith(END)}
        self.longest = max(map(len, self.inner | self.final), default=1)
        self._follows: dict[tuple[str, str], bool] = {}

    def follows(self, left: str, right: str) -> bool:
        """Whether ``left`` and ``right`` stay apart side by side.

        Undoes the merges that made them, latest first. They would have joined if
        the parts that met at the seam merge earlier than either grew; of equal
        merges the leftmost comes first.
        """
        pair, ranks, made, before = (left, right), self.ranks, self.made, len(self.ranks)
        self._follows[pair] = False
        while ranks.get((left, right), before) >= before:
            grew_left, grew_right = made.get(left), made.get(right)
            if grew_right and (not grew_left or grew_right[0] >= grew_left[0]):
                right, before = grew_right[1], grew_right[0] + 1
            elif grew_left:
                left, before = grew_left[2], grew_left[0]
            else:
                self._follows[pair] = True
                break
        return self._follows[pair]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """(word, ids as little-endian 32-bit integers) of distinct non-empty words, in sorted order."""
        if len(self._follows) > CACHED:
            self._follows.clear()
        vocabulary, follows, seen = self.vocabulary, self.follows, self._follows
        previous, lasts = "", [""]
        for word in sorted(words):
            size, shared = len(word), 0
            for a, b in zip(previous, word, strict=False):
                if a != b:
                    break
                shared += 1
            del lasts[min(shared, len(lasts) - 1) + 1 :]
            for end in range(len(lasts), size + 1):
                tokens = self.inner if end < size else self.final
                for begin in range(max(0, end - self.longest), end):
                    if (token := word[begin:end]) in tokens:
                        if end == size:
                            token += END
                        if not begin or seen.get(pair := (lasts[begin], token)) or pair not in seen and follows(*pair):
                            break
                else:
                    raise ValueError(f"no encoding of {word!r}")
                lasts.append(token)
            token = lasts.pop()
            ids, at = [vocabulary[token]], size - len(token) + len(END)
            while at:
                token = lasts[at]
                ids.append(vocabulary[token])
                at -= len(token)
            ids.reverse()
            yield word, array("i", ids).tobytes()
            previous = word


class WordBpe:
    """Encodes texts as the ``tokenizers`` file with the JSON text ``spec`` does, without adding special tokens."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        library = Tokenizer.from_str(spec)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["model"]["merges"]]
        self.trie = WordTrie(model["model"]["vocab"], merges)
        self.special = {x["content"]: np.array([x["id"]], "<i4").tobytes() for x in model["added_tokens"]}
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._words = regex.compile(WORDS)
        self._bytes = {b: c for c, b in byte_alphabet().items()}
        self._ids: dict[str, bytes] = {}
        self._word_ids: dict[str, bytes] = {}

    def words(self, part: str) -> list[str]:
        """The words of a text without spaces, in the byte alphabet."""
        if not _LATIN.fullmatch(part):
            return [word for word, _ in self.split(self.normalize(part))]
        words = self._words.findall(unicodedata.normalize("NFC", part).lower())
        return words if part.isascii() else [w.encode().decode("latin-1").translate(self._bytes) for w in words]

    def _parts(self, text: str) -> list[str]:
        """What spaces and special tokens separate; the latter stay."""
        if self._special and self._special.search(text):
            pieces = self._special.split(text)
            return [p for n, piece in enumerate(pieces) for p in ([piece] if n % 2 else self._spaced(piece))]
        return self._spaced(text)

    @staticmethod
    def _spaced(text: str) -> list[str]:
        return [p for p in _SPACES.split(text) if p] if _SEPARATORS.search(text) else text.split()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text (null: none) as little-endian 32-bit integers."""
        parts = [self._parts(text or "") for text in texts]
        for cache in (self._ids, self._word_ids):
            if len(cache) > CACHED:
                cache.clear()
        known, word_ids = self._ids, self._word_ids
        words = {p: self.words(p) for p in {p for own in parts for p in own if p not in known} - self.special.keys()}
        new = dict(self.trie.encode({w for own in words.values() for w in own if w not in word_ids}))
        word_ids.update((w, ids) for w, ids in new.items() if len(w) <= LONGEST)
        new_parts = {p: b"".join([new[w] if w in new else word_ids[w] for w in own]) for p, own in words.items()}
        known.update((p, ids) for p, ids in new_parts.items() if len(p) <= LONGEST)
        rare = self.special | {p: ids for p, ids in new_parts.items() if len(p) > LONGEST}
        return [b"".join([known[p] if p in known else rare[p] for p in own]) for own in parts]


@lru_cache(maxsize=2)
def word_bpe(spec: str) -> WordBpe:
    """One encoder per worker process and tokenizer."""
    return WordBpe(spec)


def encoded_rows(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """``doc_id, token_ids`` of rows of ``doc_id, text``."""
    bpe = word_bpe(spec)
    for batch in (part for b in batches for part in text_slices(b, 1)):
        ids = bpe.encode(batch.column(1).to_pylist())
        ends = np.cumsum([0, *(len(x) // 4 for x in ids)], dtype=np.int32)
        values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends), values)], ["doc_id", "token_ids"])


@lru_cache(maxsize=2)
def token_table(spec: str) -> np.ndarray:
    """The token of each id."""
    model = json.loads(spec)
    ids = model["model"]["vocab"] | {x["content"]: x["id"] for x in model["added_tokens"]}
    tokens = np.full(max(ids.values()) + 1, "", object)
    tokens[list(ids.values())] = list(ids)
    return tokens


def decoded_rows(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Rows of ``doc_id, token_ids`` with ``decoded``."""
    tokens = token_table(spec)
    for batch in (b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS)):
        lists = batch.column("token_ids")
        ends, values = lists.offsets.to_numpy(), lists.values.to_numpy()  # a slice keeps its place in the values
        texts = [" ".join(tokens[values[a:b]].tolist()) for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(texts, pa.string())], ["doc_id", "token_ids", "decoded"])


def encode_words(docs: DataFrame, tokenizer_path: str, decode: bool = False) -> DataFrame:
    """``doc_id, token_ids`` (array of int) of every whole text; with ``decode`` also ``decoded``, see ``decode_words``.

    Null, empty and blank texts have no ids. Repeated rows and repeated or null
    ``doc_id`` come out as they went in; other columns are ignored. Both steps
    share one Python worker per task.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = encoded_rows(batches, spec.value)
        return decoded_rows(encoded, spec.value) if decode else encoded

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, token_ids array<int>" + (", decoded string" if decode else ""))


def decode_words(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``encoded`` with ``decoded``: the tokens of ``token_ids``, special ones too, joined by spaces."""
    spec = encoded.sparkSession.sparkContext.broadcast(read_spec(tokenizer_path))
    rows = encoded.select("doc_id", "token_ids")
    return rows.mapInArrow(lambda batches: decoded_rows(batches, spec.value), "doc_id long, token_ids array<int>, decoded string")
