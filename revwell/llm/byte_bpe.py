"""Byte-level BPE ids of whole texts, equal to the ``tokenizers`` library's, at about ten times its speed.

The usual split pattern looks ahead to leave the last space of a run to the word
behind it. Cutting a text in front of such spaces first gives the same pieces
without looking ahead, which a plain regular-expression automaton does quickly.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Pieces of a text in which no run of two or more spaces stands before a non-space.
SPLIT_PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"

_SPACES = re.compile(r"\s\s")
_LAST_SPACE = re.compile(r"(?<=\s)(?=\s\S)")
#: Python takes these for spaces, Unicode doesn't; texts with them are left to the library.
_SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, to that byte.

    Printable Latin-1 characters stand for themselves; the other bytes take the code points from 256 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteBpe:
    """Encodes texts with a byte-level BPE given as the JSON text of a ``tokenizers`` file."""

    def __init__(self, spec: str):
        alphabet = byte_alphabet()
        model = json.loads(spec)
        special = {x["content"] for x in model["added_tokens"]}
        vocabulary = model["model"]["vocab"]
        self.dtype = np.dtype("<u2" if max(vocabulary.values()) < 1 << 16 else "<u4")
        self._library = Tokenizer.from_str(spec)
        self._library.no_truncation()
        self._library.no_padding()
        self._special = re.compile("|".join(map(re.escape, sorted(special))) or r"(?!)")
        self._fast = tiktoken.Encoding(
            "byte-bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks={
                bytes(map(alphabet.__getitem__, token)): rank
                for token, rank in vocabulary.items()
                if token not in special
            },
            special_tokens={},
        )

    def encode(self, text: str | None) -> bytes:
        """The ids of ``text`` (null: none) as little-endian integers of ``self.dtype``."""
        if not text:
            return b""
        if self._special.search(text) or _SEPARATORS.search(text):
            ids = self._library.encode(text, add_special_tokens=False).ids
        elif _SPACES.search(text):
            ids = [i for part in _LAST_SPACE.split(text) for i in self._fast.encode_ordinary(part)]
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, self.dtype).tobytes()


@lru_cache(maxsize=2)
def byte_bpe(spec: str) -> ByteBpe:
    """One encoder per worker process and tokenizer."""
    return ByteBpe(spec)


def read_spec(path: str) -> str:
    """The JSON text of a tokenizer file, read where the job is planned and sent along with the tasks."""
    with open(path, encoding="utf-8") as f:
        return f.read()
