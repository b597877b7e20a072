"""Words of many documents as flat NumPy arrays of 64-bit hashes.

Operators that compare or count words work on whole Arrow batches: the UTF-8
buffer of a text column is split at ASCII white space and every word becomes one
hash, without a Python object per word.  A to Z count as a to z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer document is a chunk of its own.
CHUNK_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
#: Bytes between words: ASCII white space, or everything in ASCII but letters and digits.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)[_LOWER]


@dataclass
class Words:
    """Words of consecutive documents.

    ``doc_start[i]:doc_start[i + 1]`` are the words of document ``first + i``;
    ``start`` and ``end`` are byte offsets into ``data``, in which document ``i``
    takes ``bounds[i]:bounds[i + 1]``.
    """

    first: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    doc_start: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.doc_start) - 1


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _MULTIPLIER, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _split(first: int, data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> Words:
    """``data``: bytes of some documents, ``bounds``: their offsets in it."""
    inside = ~between[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = bounds[:-1][bounds[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    if not len(start):
        none = np.zeros(0, dtype=np.int64)
        return Words(first, data, none, none, none.astype(np.uint64), np.zeros(len(bounds), dtype=np.int64), bounds)
    letters = np.flatnonzero(inside)
    at = np.searchsorted(letters, start)
    length = np.diff(np.append(at, len(letters)))
    place = np.arange(len(letters)) - np.repeat(at, length)
    values = _BYTE_VALUES[data[letters]] * _powers(int(length.max()))[place]
    hashes = mix(np.add.reduceat(values, at) + length.astype(np.uint64))
    return Words(first, data, start, start + length, hashes, np.searchsorted(start, bounds), bounds)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and document offsets of a string column; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data, bounds


def words_of(column: pa.Array, between: np.ndarray = SPACE, chunk_bytes: int = CHUNK_BYTES) -> Iterator[Words]:
    """Words of a text column, some megabytes of whole documents at a time."""
    data, bounds = text_buffer(column)
    first, n = 0, len(bounds) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + chunk_bytes, side="right")) - 1)
        yield _split(first, data[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first], between)
        first = last


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct runs of ``size`` words of each document, sorted, and their offsets.

    A document with fewer words has its whole sequence as its one run; one
    without words has none.
    """
    counts = np.diff(words.doc_start)
    total = len(words.hashes)
    doc = np.repeat(np.arange(len(words)), counts)
    left = words.doc_start[1:][doc] - np.arange(total)
    run = np.zeros(total, dtype=np.uint64)
    for k in range(size):
        part = np.zeros(total, dtype=np.uint64)
        part[: total - k] = words.hashes[k:]
        run = np.where(left > k, mix(run * _MULTIPLIER + part + np.uint64(k + 1)), run)
    whole = (left >= size) | ((counts[doc] < size) & (left == counts[doc]))
    run, doc = run[whole], doc[whole]
    at = np.searchsorted(doc, np.arange(len(words) + 1))
    for a, b in zip(at[:-1], at[1:]):
        run[a:b].sort()
    new = np.ones(len(run), dtype=bool)
    new[1:] = (run[1:] != run[:-1]) | (doc[1:] != doc[:-1])
    return run[new], np.searchsorted(doc[new], np.arange(len(words) + 1))
