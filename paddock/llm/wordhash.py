"""Word hashes for whole Arrow columns of text, computed with numpy.

A word is a run of bytes other than space and the ASCII controls 9 to 13.
The hash of a word is a polynomial over its UTF-8 bytes modulo 2**64; it is
read off running sums over the column's byte buffer, so no Python string is
made.  Equal words have equal hashes in every task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
BASE_INVERSE = pow(BASE, -1, 1 << 64)
_POWERS = {BASE: np.ones(1, np.uint64), BASE_INVERSE: np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[ord("A"):ord("Z") + 1] = _BYTE_CODES[ord("a"):ord("z") + 1]
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[32, 9, 10, 11, 12, 13]] = True


def powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``BASE`` or ``BASE_INVERSE``, modulo 2**64."""
    if len(_POWERS[base]) < count:
        steps = np.full(max(count, 1 << 20), base, np.uint64)
        steps[0] = 1
        _POWERS[base] = np.cumprod(steps)
    return _POWERS[base][:count]


@dataclass
class Words:
    """The words of some documents, in order."""

    hashes: np.ndarray      # one per word
    starts: np.ndarray      # first byte of each word in ``data``
    ends: np.ndarray        # byte after each word
    first: np.ndarray       # index of each document's first word, and the total at the end
    data: np.ndarray        # UTF-8 bytes of the documents, one after the other

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """For each word, the position of its document."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and where each row starts; nulls are empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def blocks(batch: pa.RecordBatch, text_column: str, max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows of about ``max_bytes`` of text (one row at least)."""
    _, offsets = text_bytes(batch.column(text_column))
    row = 0
    while row < batch.num_rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        yield batch.slice(row, end - row)
        row = end


def words(column: pa.Array, fold_case: bool = False) -> Words:
    """Hash every word of a string column; ``fold_case`` treats A-Z as a-z."""
    data, offsets = text_bytes(column)
    space = np.ones(len(data) + 1, bool)
    space[:-1] = _IS_SPACE[data]
    begins = ~space[:-1]
    if len(data):
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        begins[1:] &= space[:-2] | cut[1:-1]
        finishes = ~space[:-1] & (space[1:] | cut[1:])
    else:
        finishes = begins
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = (_FOLDED_CODES if fold_case else _BYTE_CODES)[data]
    np.cumsum(codes * powers(BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * powers(BASE_INVERSE, len(data) + 1)[starts])
    return Words(hashes, starts, ends, np.searchsorted(starts, offsets), data)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash every run of ``size`` neighbouring words (empty when there are fewer)."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for step in range(size):
        total *= np.uint64(0xD1342543DE82EF95)
        total += hashes[step:step + count]
    return mix(total)


def window_fits(found: Words, size: int) -> np.ndarray:
    """For each run of ``size`` words, whether it lies within one document."""
    owner = found.owner
    return owner[:len(owner) - size + 1] == owner[size - 1:] if len(owner) >= size else np.zeros(0, bool)
