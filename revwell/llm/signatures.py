"""Index keys that any two sufficiently similar sets have in common.

Sets are cut by hash value into segments, more of them than two similar sets can
have differences, so at least one segment is equal in both. A key stands for one
segment's whole content, which makes it far rarer than any single element.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np

from revwell.llm.shingles import mixed

_U = np.uint64
#: Sizes of one class span this factor.
SPAN = 1.3


class SizeClass(NamedTuple):
    """Sets of ``low`` to ``high`` elements: how far similar ones can differ, and into how many segments they are cut."""

    number: int
    low: int
    high: int
    differences: int
    segments: int


@lru_cache(maxsize=8)
def size_classes(percent: int, largest: int) -> list[SizeClass]:
    """The classes up to ``largest`` elements for a Jaccard similarity of at least ``percent`` / 100."""
    classes, low = [], 1
    while low <= largest:
        high = max(low, int(low * SPAN) - 1)
        differences = 2 * high * (100 - percent) // (100 + percent)
        smallest, spare = max(1, -(-low * percent // 100)), 0
        while True:  # as many more segments as sets of this size usually leave empty
            segments = differences + 1 + spare
            empty = segments * (1 - 1 / segments) ** smallest
            if empty + empty**0.5 <= spare + 0.5 or spare > differences:
                break
            spare += 1 + spare // 8
        classes.append(SizeClass(len(classes), low, high, differences, segments))
        low = high + 1
    return classes


def index_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """The keys of one set, given as sorted distinct 64-bit hashes.

    Two sets as similar as ``percent`` share a key: a set is filed in its own size
    class and in the next one if sets there can still be similar. Where more
    segments are empty than the spare ones, equal segments might all be empty;
    then single elements are keys too, the smallest ones, of which one must agree.
    """
    n = len(elements)
    if not n:
        return np.empty(0, _U)
    keys = []
    for own in size_classes(percent, 2 * n + 2):
        if own.high < n or n * 100 < percent * own.low:
            continue
        cells = (elements >> _U(32)) * _U(own.segments) >> _U(32)
        starts = np.flatnonzero(np.diff(cells, prepend=_U(own.segments)))
        content = np.add.reduceat(mixed(elements + _U(1)), starts)
        keys.append(mixed(content + cells[starts] * _U(1000003) + _U(own.number)))
        if own.segments - len(starts) > own.segments - own.differences - 1:
            keys.append(mixed(elements[: own.differences + 1] ^ _U(own.number + 1)))
    return np.concatenate(keys)


def profile(elements: np.ndarray, cells: int) -> np.ndarray:
    """How many elements lie in each of ``cells`` equal ranges of hashes.

    The profiles of two sets differ, summed over the ranges, by no more than the
    sets do, so a larger sum rules a pair out without a look at its elements.
    """
    cell = (elements >> _U(32)) * _U(cells) >> _U(32)
    return np.minimum(np.bincount(cell.astype(np.int64), minlength=cells), 255).astype(np.uint8)


def profile_cells(n: int) -> int:
    """Ranges for a set of ``n`` elements: a power of two, one or two elements to a range."""
    return max(32, 1 << (n // 2).bit_length())
