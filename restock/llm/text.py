"""Whole columns of text as byte arrays: words, n-grams and their hashes in numpy.

Python tasks receive documents as Arrow batches.  These helpers look at the
UTF-8 bytes of many documents at once, so no document is cut and no Python
loop runs per word.  A null text counts as empty.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return.  Hashes fold A-Z to a-z and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of text that one numpy pass works on; longer single documents get a pass of their own.
PASS_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240115)
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]
_RAW_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash base's powers 0..n-1 and their inverses, modulo 2**64."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            values = np.full(max(n, PASS_BYTES + 1), base)
            values[0] = 1
            _powers[i] = np.multiply.accumulate(values)
    return _powers[0][:n], _powers[1][:n]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


@dataclass
class Pass:
    """The bytes of documents ``first`` to ``last`` (exclusive) of a batch; ``offsets`` has one more entry than documents."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def documents(self) -> int:
        return self.last - self.first


def passes(texts: pa.Array, limit: int = PASS_BYTES) -> Iterator[Pass]:
    """Split a column of texts into passes of about ``limit`` bytes, each of whole documents."""
    column = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(column))
        yield Pass(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


@dataclass
class Words:
    """Words of a pass: where each starts and ends, its hash, and each document's first word (one more entry than documents)."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def word_bounds(part: Pass) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word; a word never crosses documents."""
    inside = ~SPACE[part.data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    edges = part.offsets[1:-1]
    starts[edges[edges < len(starts)]] = inside[edges[edges < len(starts)]]
    edges = edges[edges > 0] - 1
    ends[edges] = inside[edges]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def words(part: Pass) -> Words:
    starts, ends = word_bounds(part)
    up, down = powers(len(part.data) + 1)
    total = np.zeros(len(part.data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[part.data] * up[:-1], out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * down[starts])
    return Words(starts, ends, hashes, np.searchsorted(starts, part.offsets))


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which ``window_hashes`` reads the hash of any stretch of bytes, case kept."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RAW_VALUE[data] * powers(len(data) + 1)[0][:-1], out=total[1:])
    return total


def window_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes from each start to its end; equal stretches have equal hashes wherever they stand."""
    return mixed((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def every_window(sums: np.ndarray, length: int) -> np.ndarray:
    """The hash of every stretch of ``length`` bytes, as ``window_hashes`` gives it."""
    return mixed((sums[length:] - sums[:-length]) * powers(len(sums))[1][: len(sums) - length])


def document_of(offsets: np.ndarray) -> np.ndarray:
    """For items counted by ``offsets``, the number of the document that holds each."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def shingles(found: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed ``length``-word shingles of each document, sorted, and each document's first entry.

    A document with fewer words has its whole sequence as its one shingle; a
    document without words has none.
    """
    counts = np.diff(found.offsets)
    held = np.minimum(counts, length)
    n = np.where(counts > 0, np.maximum(counts - length + 1, 1), 0)
    doc = np.repeat(np.arange(len(counts)), n)
    place = np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n) + found.offsets[:-1][doc]
    h = np.zeros(len(doc), np.uint64)
    for i in range(length):
        there = i < held[doc]
        step = found.hashes[np.minimum(place + i, max(len(found.hashes) - 1, 0))] if len(found.hashes) else h
        h = np.where(there, (h ^ step) * _BASE + np.uint64(i + 1), h)
    h = mixed(h)
    order = np.lexsort((h, doc))
    h, doc = h[order], doc[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
    return h[new], np.searchsorted(doc[new], np.arange(len(counts) + 1))
