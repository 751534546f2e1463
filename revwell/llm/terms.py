"""Words of letters and digits, and tables of test items sent to every task in bounded portions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of item texts that are sent to every task at once.
PORTION = 16 << 20

# A-Z lower-cased; of the rest, 0-9, a-z and all beyond ASCII stay, anything else separates words.
_FOLDED = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def folded(text: str | None) -> bytes:
    """The text in UTF-8, lower-cased, with blanks for all that isn't part of a word; offsets stay."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED)


def words(text: str | None) -> list[bytes]:
    return folded(text).split()


def numbered(found: list[bytes], numbers: dict[bytes, int]) -> np.ndarray:
    """The number of each word, 0 for unknown ones."""
    return np.fromiter(map(numbers.get, found, repeat(0)), np.int32, len(found))


def text_slices(batch: pa.RecordBatch, column: int, most: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """The batch in slices with about ``most`` bytes of text, or one row if that has more."""
    read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(read // most, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=False):
        yield batch.slice(start, end - start)


def portions(items: DataFrame, most: int = PORTION) -> Iterator[list[tuple[int | str | None, str]]]:
    """``item_id, text`` of all items with text, in portions of about ``most`` bytes (or one text, if longer).

    Callers broadcast one portion after the other, so what is sent stays bounded however many items there are.
    """
    rows = items.select("item_id", F.col("text").cast("string")).where("text is not null").distinct()
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-total // most)
    for portion in range(count):
        own = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == portion) if count > 1 else rows
        yield [(row[0], row[1]) for row in own.collect()]
