"""Words of many texts as numpy arrays, for tasks that read Arrow batches.

Texts are handled in chunks of about a megabyte, so the arrays stay small however
many rows a batch has; one longer text makes a chunk of its own. A word is a run of
bytes other than ASCII white space. Words are compared by 64-bit hashes that depend on
their bytes alone, so equal words match across tasks and machines.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C1B
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = np.asarray(x, np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers = np.ones((2, 1), np.uint64)


def _power_table(n: int) -> np.ndarray:
    global _powers
    if _powers.shape[1] < n:
        steps = np.ones((2, max(n, CHUNK_BYTES) + 1), np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.cumprod(steps, axis=1, dtype=np.uint64)
    return _powers


class Texts(NamedTuple):
    """Consecutive texts: their bytes, and where each begins (with the end of the last)."""

    row: int
    data: np.ndarray
    bounds: np.ndarray


class Words(NamedTuple):
    """Words in order: byte ranges, hashes, and the first word of each text (with the count)."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Split a string column into runs of whole texts; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield Texts(row, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row])
        row = stop


def runs(gap: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of consecutive bytes outside ``gap``, never across the end of a text."""
    before, after = np.ones(len(gap), bool), np.ones(len(gap), bool)
    before[1:], after[:-1] = gap[:-1], gap[1:]
    before[bounds[:-1][bounds[:-1] < len(gap)]] = True
    after[bounds[1:][bounds[1:] > 0] - 1] = True
    return np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1


def hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool = False) -> np.ndarray:
    """Hash byte ranges of ``data``; ``fold`` takes A-Z as a-z."""
    powers = _power_table(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _CODES)[data] * powers[0, :len(data)], out=total[1:])
    return mix((total[end] - total[start]) * powers[1][start])


def words(texts: Texts, fold: bool = False) -> Words:
    start, end = runs(_SPACE[texts.data], texts.bounds)
    return Words(start, end, hashes(texts.data, start, end, fold), np.searchsorted(start, texts.bounds))


def shingles(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each run of ``size`` words; a shorter text gives its whole sequence as one."""
    if not len(word_hashes):
        return word_hashes
    size = min(size, len(word_hashes))
    n = len(word_hashes) - size + 1
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = mix(out + word_hashes[k:k + n])
    return out


class HashTable:
    """Looks up many 64-bit keys at once; gives the position of each key, or -1."""

    def __init__(self, keys: np.ndarray):
        keys = np.asarray(keys, np.uint64)
        self.mask = np.uint64((1 << max(4, int(len(keys) * 6).bit_length())) - 1)
        self.key = np.zeros(int(self.mask) + 1, np.uint64)
        self.row = np.full(int(self.mask) + 1, -1, np.int32)
        left, slot = np.arange(len(keys)), mix(keys) & self.mask
        while len(left):
            free = self.row[slot] < 0
            placed = np.zeros(len(left), bool)
            placed[np.flatnonzero(free)[np.unique(slot[free], return_index=True)[1]]] = True
            self.key[slot[placed]], self.row[slot[placed]] = keys[left[placed]], left[placed]
            left, slot = left[~placed], (slot[~placed] + np.uint64(1)) & self.mask

    def find(self, keys: np.ndarray) -> np.ndarray:
        slot = mix(keys) & self.mask
        found = self.row[slot]
        other = np.flatnonzero((found >= 0) & (self.key[slot] != keys))
        while len(other):
            slot[other] = (slot[other] + np.uint64(1)) & self.mask
            found[other] = self.row[slot[other]]
            other = other[(found[other] >= 0) & (self.key[slot[other]] != keys[other])]
        return found


class WordRows:
    """Remembers which row of a growing table belongs to each word seen.

    ``add(words)`` is called with the bytes of new words and appends a row for each;
    ``clear()`` empties the table once ``limit`` words are held, which only costs
    computing them again.
    """

    def __init__(self, add: Callable[[list[bytes]], None], clear: Callable[[], None], limit: int = 600_000):
        self.add, self.clear, self.limit, self.known = add, clear, limit, {}

    def rows(self, texts: Texts, found: Words) -> np.ndarray:
        """The table's row for every word of ``found``."""
        if len(self.known) > self.limit:
            self.known.clear()
            self.clear()
        distinct, at, back = np.unique(found.hash, return_index=True, return_inverse=True)
        listed, get = distinct.tolist(), self.known.get
        rows = np.fromiter((get(h, -1) for h in listed), np.int64, len(listed))
        new = np.flatnonzero(rows < 0)
        if len(new):
            whole = texts.data.tobytes()
            self.add([whole[a:b] for a, b in zip(found.start[at[new]].tolist(), found.end[at[new]].tolist())])
            rows[new] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(distinct[new].tolist(), rows[new].tolist()))
        return rows[back]
