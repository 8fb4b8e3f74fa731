"""Words, word hashes and shingles of whole Arrow text columns, in numpy.

A word is a run of bytes outside a set of separator bytes. Texts are taken
in slices of bounded size, so temporaries stay small however many rows a
batch has; one text is never cut. Hashes are 64-bit polynomial hashes over
random byte values and are equal on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2_000_000
WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]
_powers: dict[int, np.ndarray] = {}


def separators(chars: bytes) -> np.ndarray:
    """Table of the 256 bytes, true for separators."""
    table = np.zeros(256, dtype=bool)
    table[list(chars)] = True
    return table


SPACES = separators(WHITE_SPACE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any bits of the result can be used."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES), base, dtype=np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


@dataclass
class Texts:
    """A slice of texts: rows ``first`` to ``first + len(starts)`` of a batch."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of true bytes in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.ends] - total[self.starts]


@dataclass
class Words:
    """Words of a slice: byte range, text index and, per text, the first word."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def slices(column: pa.Array) -> Iterator[Texts]:
    """The texts of a string column, NULL as empty, in slices of bounded size."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + n + 1]
    body = column.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None and body.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1)
        last = min(last, n)
        base = offsets[first]
        yield Texts(first, data[base : offsets[last]], offsets[first:last] - base, offsets[first + 1 : last + 1] - base)
        first = last


def split_words(texts: Texts, table: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are not separators, within each text."""
    apart = table[texts.data]
    filled = texts.ends > texts.starts
    before = np.concatenate(([True], apart[:-1])) if len(apart) else apart
    before[texts.starts[filled]] = True
    after = np.concatenate((apart[1:], [True])) if len(apart) else apart.copy()
    after[texts.ends[filled] - 1] = True
    start = np.flatnonzero(before & ~apart)
    end = np.flatnonzero(after & ~apart) + 1
    bounds = np.concatenate((np.searchsorted(start, texts.starts), [len(start)]))
    return Words(start, end, np.repeat(np.arange(len(texts)), np.diff(bounds)), bounds)


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each byte range; with ``fold_case`` A-Z count as a-z."""
    values = (_FOLDED_VALUES if fold_case else _BYTE_VALUES)[data] * _power(_BASE, len(data))
    total = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)))
    return mix((total[end] - total[start]) * _power(_BASE_INVERSE, len(data) + 1)[start])


def shingles(hashes: np.ndarray, words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each run of ``size`` words of a text, and the run's first word."""
    if len(hashes) < size:
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    n = len(hashes) - size + 1
    joined = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        joined = joined * np.uint64(0xD6E8FEB86659FD93) + hashes[k : k + n]
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    return mix(joined[first]), first
