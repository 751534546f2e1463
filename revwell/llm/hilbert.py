"""Order along a Hilbert curve: points near on the curve are near in all dimensions."""

from __future__ import annotations

import numpy as np


def curve_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the curve of each row of ``cells`` (whole numbers below 2 ** ``bits``), as equally long byte strings.

    Unwinds the curve's turns level by level: where a coordinate lies in the
    upper half, lower levels of the first one are mirrored, elsewhere the two
    are swapped. What is left is a Gray code over all bits.
    """
    x = cells.T.astype(np.int64)
    for level in reversed(range(1, bits)):
        below = (1 << level) - 1
        for axis in x:
            upper = (axis >> level & 1).astype(bool)
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    for before, axis in zip(x, x[1:], strict=False):
        axis ^= before
    turns = np.zeros(x.shape[1], np.int64)
    for level in range(1, bits):
        turns ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= turns
    planes = np.stack([x >> level & 1 for level in reversed(range(bits))])  # highest bits of all dimensions first
    return np.packbits(planes.reshape(bits * len(x), -1).astype(np.uint8), axis=0).T
