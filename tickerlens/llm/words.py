"""Words of whole text columns as numpy arrays.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. All of these are single bytes in UTF-8, so a
column of texts is split without decoding it. Each word gets a 64-bit hash of
its bytes, equal for equal words in every task, which stands for the word in
counts, shingles and joins.

A null text counts as empty and has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
SPACES = [9, 10, 11, 12, 13, 32]


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[SPACES] = False
_IS_LETTER = np.zeros(256, bool)
_IS_LETTER[48:58] = _IS_LETTER[65:91] = _IS_LETTER[97:123] = True
_IS_LETTER[128:] = True
_BYTE_VALUE = mix64(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_FOLDED_VALUE = _BYTE_VALUE.copy()
_FOLDED_VALUE[65:91] = _BYTE_VALUE[97:123]
_BASE = np.uint64(0xD6E8FEB86659FD93)
_powers = np.cumprod(np.r_[np.uint64(1), np.full(4095, _BASE, np.uint64)])


def _base_powers(n: int) -> np.ndarray:
    global _powers
    if n > len(_powers):
        _powers = np.cumprod(np.r_[np.uint64(1), np.full(2 * n, _BASE, np.uint64)])
    return _powers


@dataclass
class Chunk:
    """Some consecutive rows of a text column and their words."""

    first: int          # row of the column that row 0 here is
    offsets: np.ndarray  # byte offset of each row, and the end
    data: np.ndarray    # the rows' bytes
    row: np.ndarray     # row of each word
    start: np.ndarray   # first byte of each word
    end: np.ndarray     # byte after each word
    hash: np.ndarray    # 64-bit hash of each word

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def words_per_row(self) -> np.ndarray:
        return np.bincount(self.row, minlength=self.rows)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the first word and hash of every window of ``n`` words within one row."""
        count = len(self.row) - n + 1
        if count <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        first = np.flatnonzero(self.row[:count] == self.row[n - 1:])
        total = np.zeros(len(first), np.uint64)
        for k in range(n):
            total = total * _BASE + self.hash[first + k]
        return first, mix64(total)


def byte_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and bytes of a string or binary column; nulls are empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    return offsets, np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)


def chunks(texts: pa.Array, fold: bool = True, limit: int = CHUNK_BYTES, marks: bool = True) -> Iterator[Chunk]:
    """The column in runs of about ``limit`` bytes (a longer text alone).

    ``fold`` ignores the case of A-Z; without ``marks``, words are as in ``bare_words``.
    """
    offsets, data = byte_rows(texts)
    low, rows = 0, len(offsets) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield _split(low, offsets[low:high + 1] - offsets[low], data[offsets[low]:offsets[high]], fold, _IS_WORD if marks else _IS_LETTER)
        low = high


def bare_words(chunk: Chunk) -> Chunk:
    """The same rows cut into runs of letters and digits of ASCII and all other characters, marks left out."""
    return _split(chunk.first, chunk.offsets, chunk.data, True, _IS_LETTER)


def _split(first: int, offsets: np.ndarray, data: np.ndarray, fold: bool, kept: np.ndarray) -> Chunk:
    word = np.zeros(len(data) + 2, bool)
    word[1:-1] = kept[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    inside = word[1:-1]
    start = np.flatnonzero(inside & (edge[:-1] | ~word[:-2]))
    end = np.flatnonzero(inside & (edge[1:] | ~word[2:])) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    if not len(start):
        return Chunk(first, offsets, data, row, start, end, np.empty(0, np.uint64))
    at = start[0]
    place = np.arange(at, len(data)) - np.repeat(start, np.diff(np.r_[start, len(data)]))
    value = (_FOLDED_VALUE if fold else _BYTE_VALUE)[data[at:]] * _base_powers(int(place.max()) + 1)[place]
    value[~inside[at:]] = 0
    total = np.add.reduceat(value, start - at)
    return Chunk(first, offsets, data, row, start, end, mix64(total + (end - start).astype(np.uint64)))


def distinct(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, value) pairs in order, with how often each occurs."""
    order = np.lexsort((values, groups))
    groups, values = groups[order], values[order]
    new = np.ones(len(groups), bool)
    new[1:] = (groups[1:] != groups[:-1]) | (values[1:] != values[:-1])
    first = np.flatnonzero(new)
    return groups[first], values[first], np.diff(np.r_[first, len(groups)])
