"""Vectorised word splitting over Arrow text columns.

Texts of an Arrow batch are handled as one byte array with document borders,
so that finding and hashing words costs a few NumPy passes and no Python work
per word. Word classes are sets of UTF-8 bytes; a byte of a multi-byte
character is always 0x80 or more and therefore never a separator here.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0xD6E8FEB86659FD93
_STEP_INVERSE = pow(_STEP, -1, 1 << 64)


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table, true for the bytes in the given inclusive ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


#: Separators of the white-space word class: tab to carriage return, and space.
WHITE = byte_class((0x09, 0x0D), (0x20, 0x20))
#: Separators of the letter-and-digit word class, on lower-cased text.
PUNCTUATION = byte_class((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Order-dependent combination of two arrays of 64-bit ids."""
    x = a * _ODD
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(_STEP)
    x ^= x >> np.uint64(29)
    return x


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, 1 << 16)
            for name, base in (("up", _STEP), ("down", _STEP_INVERSE)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


_BYTE_IDS = mix(np.arange(1, 257, dtype=np.uint64) * _ODD, np.arange(256, dtype=np.uint64))


@dataclass
class Texts:
    """Texts of one slice of a batch: bytes, and where each document begins (plus the end)."""

    data: np.ndarray
    borders: np.ndarray
    first_row: int

    def __len__(self) -> int:
        return len(self.borders) - 1


@dataclass
class Words:
    """Words of a slice: byte positions, 64-bit ids, and each document's first word (plus the end)."""

    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    borders: np.ndarray


def text_slices(texts: pa.Array, target_bytes: int = 1 << 20) -> Iterator[Texts]:
    """Cut a text column into runs of whole documents of about ``target_bytes`` (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], dtype=np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = int(np.searchsorted(offsets, offsets[row] + target_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(texts))
        yield Texts(data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row], row)
        row = stop


def lower(data: np.ndarray) -> np.ndarray:
    """A-Z lower-cased; every other byte unchanged."""
    return _LOWER[data]


def split_words(data: np.ndarray, borders: np.ndarray, separators: np.ndarray) -> Words:
    """Words are maximal runs of bytes outside ``separators`` within one document."""
    if not len(data):
        empty = np.zeros(0, dtype=np.int64)
        return Words(empty, empty, np.zeros(0, dtype=np.uint64), np.zeros(len(borders), dtype=np.int64))
    inside = ~separators[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    heads = borders[:-1][borders[:-1] < borders[1:]]
    first[heads] = inside[heads]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    last[heads[1:] - 1] = inside[heads[1:] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return Words(starts, ends, span_ids(data, starts, ends), np.searchsorted(starts, borders))


class Spans:
    """Gives 64-bit ids to byte ranges of an array, by content alone, from one pass over the array."""

    def __init__(self, data: np.ndarray):
        up, self._down = _Powers.get(len(data) + 1)
        self._total = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_IDS[data] * up[:-1], out=self._total[1:])

    def ids(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._total[ends] - self._total[starts]) * self._down[starts], (ends - starts).astype(np.uint64))


def span_ids(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit ids of byte ranges, by content alone."""
    return Spans(data).ids(starts, ends)
