"""Vectorised word hashes of whole Arrow text columns.

Words are the maximal runs of bytes other than space and ``\\t \\n \\v \\f \\r``.
Each gets a 64-bit hash that depends only on its bytes, so equal words hash
alike in every task.  A text column is worked through in pieces of about a
megabyte; a text is never cut.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BYTES = np.random.default_rng(20240101).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = _BYTES.copy()
_LOWER[65:91] = _BYTES[97:123]
_PLACES = np.random.default_rng(7).integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


@dataclass
class Words:
    """Hashes of the words of some texts; text ``i`` owns ``[bounds[i], bounds[i + 1])``."""

    ids: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.ids)), np.diff(self.bounds))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> _WORD(30))
    x = x * _WORD(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _WORD(27))
    x = x * _WORD(0x94D049BB133111EB)
    return x ^ (x >> _WORD(31))


def _power(direction: str, size: int) -> np.ndarray:
    known = _powers[direction]
    if len(known) < size:
        base = _BASE if direction == "up" else pow(_BASE, -1, 2**64)
        steps = np.full(max(size, PIECE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = np.cumprod(steps, dtype=np.uint64)
        if size <= 4 * PIECE_BYTES:
            _powers[direction] = known
    return known[:size]


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and the offsets of its texts; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data, offsets


def return_memory() -> None:
    """Give freed memory back to the system, as Spark keeps a worker for later tasks of any kind."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def runs_of_rows(batch: pa.RecordBatch, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts have about ``most_bytes`` together, one row at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def hash_words(data: np.ndarray, offsets: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of texts that lie end to end in ``data``, and each text's first word."""
    start, end = int(offsets[0]), int(offsets[-1])
    piece = data[start:end]
    edges = offsets - start
    if not len(piece):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    solid = ~_SPACE[piece]
    first = np.ones(len(piece) + 1, bool)
    first[1:-1] = ~solid[:-1]
    first[edges] = True
    begins = np.flatnonzero(solid & first[:-1])
    last = np.ones(len(piece), bool)
    last[:-1] = ~solid[1:]
    inner = edges[(edges > 0)] - 1
    last[inner] = True
    ends = np.flatnonzero(solid & last) + 1
    sums = np.zeros(len(piece) + 1, np.uint64)
    table = _LOWER if lower else _BYTES
    np.cumsum(table[piece] * _power("up", len(piece)), out=sums[1:])
    hashes = mix((sums[ends] - sums[begins]) * _power("down", len(piece) + 1)[begins])
    return hashes, np.searchsorted(begins, edges)


def words_of(ids: np.ndarray, column: pa.Array, lower: bool = False,
             most_bytes: int = 2 * PIECE_BYTES) -> Iterator[Words]:
    """Word hashes of a text column, in runs of texts of about ``most_bytes`` bytes."""
    data, offsets = text_bytes(column)
    begin = 0
    while begin < len(ids):
        until = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most_bytes)) - 1)
        until = min(until, len(ids))
        hashes, bounds, at, total = [], [np.zeros(1, np.int64)], begin, 0
        while at < until:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + PIECE_BYTES)) - 1)
            to = min(to, until)
            got, places = hash_words(data, offsets[at:to + 1], lower)
            hashes.append(got)
            bounds.append(places[1:] + total)
            total += len(got)
            at = to
        yield Words(ids[begin:until], np.concatenate(hashes), np.concatenate(bounds))
        begin = until


def sequence_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each position, and which positions have that many left."""
    h = words.hashes
    out = np.zeros(len(h), np.uint64)
    for j in range(min(size, len(h))):
        out[:len(h) - j] += h[j:] * _PLACES[j]
    left = np.repeat(words.bounds[1:], np.diff(words.bounds)) - np.arange(len(h))
    return mix(out), left >= size


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``size``-word shingles of each text, sorted, end to end, with their bounds.

    A text of fewer words has its whole sequence as its one shingle; a text
    without words has none.
    """
    hashes, whole = sequence_hashes(words, size)
    counts = np.diff(words.bounds)
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.bounds[i], words.bounds[i + 1]
        value = (words.hashes[a:b] * _PLACES[:b - a]).sum(dtype=np.uint64) + _WORD(b - a)
        hashes[a] = mix(np.array([value], np.uint64))[0]
        whole[a] = True
    kept = hashes[whole]
    bounds = np.concatenate([[0], np.cumsum(whole)])[words.bounds]
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        kept[a:b].sort()
    new = np.ones(len(kept), bool)
    new[1:] = kept[1:] != kept[:-1]
    new[bounds[:-1][bounds[:-1] < len(kept)]] = True
    return kept[new], np.concatenate([[0], np.cumsum(new)])[bounds]
