"""Hashed word shingles of whole texts, worked out for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit numbers, after which all bits depend on all."""
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per byte: a random number for it (A-Z as a-z), whether it separates words; and the powers of an odd base."""
    codes = mixed(np.arange(1, 257, dtype=_U))
    codes[65:91] = codes[97:123]
    space = np.zeros(256, bool)
    space[[32, *range(9, 14)]] = True
    codes[space] = 0
    powers = np.full(1 << 20, 0x9E3779B97F4A7C15, _U)
    powers[0] = 1
    return codes, space, np.multiply.accumulate(powers)


def _word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word: the polynomial of its bytes, whatever stands before it."""
    codes, space, powers = _letters()
    blank = space[data]
    edges = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, _U), starts
    within = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.append(np.append(0, starts), len(data))))
    total = np.add.reduceat(codes[data] * powers[within & (len(powers) - 1)], starts)
    return mixed(total + (ends - starts).astype(_U)), starts


def shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``words`` words.

    Words are what blanks separate, A-Z lower-cased. A text with fewer words is
    one shingle as a whole; one without words has none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") + b" " for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    hashes, starts = _word_hashes(data)
    text_ends = np.cumsum([len(e) for e in encoded])
    last = np.searchsorted(starts, text_ends)
    sets, first = [], 0
    rolled = np.zeros(max(0, len(hashes) - words + 1), _U)
    for k in range(words):
        rolled = mixed(rolled + hashes[k : k + len(rolled)]) if len(rolled) else rolled
    for end in last.tolist():
        if end - first >= words:
            sets.append(np.unique(rolled[first : end - words + 1]))
        else:
            whole = np.zeros(min(1, end - first), _U)
            for h in hashes[first:end]:
                whole = mixed(whole + h)
            sets.append(whole)
        first = end
    return sets
