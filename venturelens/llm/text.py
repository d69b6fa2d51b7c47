"""Words and lines of whole Arrow text columns, as arrays of 64-bit keys.

The functions work on the UTF-8 bytes of many documents at once, so no Python
object is made for a word. A key is a polynomial hash of the bytes (modulo
2^64), which makes the key of any run of words the difference of two running
sums. Keys are equal for equal content and the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
LENGTH = np.uint64(0xD6E8FEB86659FD93)
SLICE_BYTES = 1 << 18
NEWLINE = 10

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """Words in reading order: key, document number, first byte, byte after the last."""

    key: np.ndarray
    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of whole documents of about `limit` bytes.

    Yields (first row, row after the last, bytes, offsets of the documents).
    Null texts count as empty. A longer document is a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, at, data = column.buffers()
    offsets = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield (first, last, data[offsets[first]:offsets[last]],
               offsets[first:last + 1] - offsets[first])
        first = last


def mix(key: np.ndarray) -> np.ndarray:
    """Scramble 64-bit keys (the finaliser of SplitMix64)."""
    key = key.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        key ^= key >> np.uint64(shift)
        key *= np.uint64(factor)
    return key ^ key >> np.uint64(31)


@lru_cache(1)
def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    size = max(size, SLICE_BYTES + 1)
    return _power_table(1 << (size - 1).bit_length())


def running(values: np.ndarray) -> np.ndarray:
    """Running sums from which `span` reads the key of any run of values."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(len(values) + 1)[0][:len(values)], out=sums[1:])
    return sums


def span(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Keys of the runs from start to before end, equal for equal content."""
    raw = (sums[end] - sums[start]) * _powers(len(sums))[1][start]
    return mix(raw + (end - start).astype(np.uint64) * LENGTH)


def byte_sums(data: np.ndarray, lower: bool = False) -> np.ndarray:
    return running((_LOWER[data] if lower else data).astype(np.uint64) + np.uint64(1))


def is_space(data: np.ndarray) -> np.ndarray:
    return _SPACE[data]


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False,
          sums: np.ndarray | None = None) -> Words:
    """The words, runs of characters other than space and tab to carriage return.

    With `lower`, A to Z count as a to z.
    """
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    starts, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cut = offsets[1:-1]
    cut = cut[(cut > 0) & (cut < len(data))]
    starts[cut] = inside[cut + 1]
    ends[cut - 1] = inside[cut]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    sums = byte_sums(data, lower) if sums is None else sums
    doc = np.searchsorted(offsets, start, "right") - 1
    return Words(span(sums, start, end), doc, start, end)


def lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines cut at newlines: first byte, byte after the last, document number."""
    breaks = np.flatnonzero(data == NEWLINE)
    doc = np.concatenate([np.arange(len(offsets) - 1), np.searchsorted(offsets, breaks, "right") - 1])
    start = np.concatenate([offsets[:-1], breaks + 1])
    order = np.lexsort((start, doc))
    end = np.concatenate([offsets[1:], breaks])
    return start[order], end[np.lexsort((end, doc))], doc[order]


def windows(keys: np.ndarray, doc: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of every `size` words in a row within one document, and their first words."""
    if len(keys) < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(doc[:len(doc) - size + 1] == doc[size - 1:])
    return span(running(keys), first, first + size), first


def without(sums: np.ndarray, start: np.ndarray, end: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Keys of the runs from start to before end with the value at `at` left out, as `span` has them."""
    power, inverse = _powers(len(sums))
    before = (sums[at] - sums[start]) * inverse[start]
    after = (sums[end] - sums[at + 1]) * inverse[at + 1] * power[at - start]
    return mix(before + after + (end - start - 1).astype(np.uint64) * LENGTH)
