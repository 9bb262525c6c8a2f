"""Vectorized word handling inside Spark tasks.

Arrow hands a task its texts as one byte buffer with offsets.  The functions
here find and hash the words of a whole buffer with a few numpy passes, so no
Python object is made per word.  Words are maximal runs of bytes other than
ASCII white space (space and 0x09-0x0D).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes handled at once. A longer text forms a block of its own.
BLOCK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_EXACT = np.random.default_rng(20240501).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
State = TypeVar("State")
_worker_state: dict[str, object] = {}
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 .. n - 1, modulo 2**64; kept for the next block."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def worker_state(key: str, make: Callable[[], State]) -> State:
    """What ``make`` returns, kept for later tasks of the same Python worker until another key is asked for.

    It may only hold what any task could compute again.
    """
    if key not in _worker_state:
        _worker_state.clear()
        _worker_state[key] = make()
    return _worker_state[key]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: bool) -> np.ndarray:
    """64-bit hashes of ``data[start:end]`` for many spans; ``fold`` ignores the case of A-Z."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _EXACT)[data] * _power(_BASE, n), out=total[1:])
    raw = (total[end] - total[start]) * _power(_INVERSE, n + 1)[start]
    return mix(raw ^ (end - start).astype(np.uint64))


@dataclass
class Block:
    """Some whole texts: rows ``first .. first + len(offsets) - 1`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end of every word in ``data``, and the position of each row's first word (one more entry than rows)."""
        start, end = self.runs(~_SPACE[self.data])
        return start, end, np.searchsorted(start, self.offsets)

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of the maximal runs of ``inside`` bytes; no run crosses a row."""
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        before[self.offsets] = False
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        after[self.offsets] = False
        return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1


def text_blocks(column: pa.Array | pa.ChunkedArray, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The texts of an Arrow column (NULL counts as empty) in blocks of about ``limit`` bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Block(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


def padded(data: np.ndarray, start: np.ndarray, length: np.ndarray, width: int) -> np.ndarray:
    """One row of ``width`` bytes for each span, filled up with zeros."""
    at = start[:, None] + np.arange(width)
    return np.where(np.arange(width) < length[:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


def by_width(length: np.ndarray, widths: tuple[int, ...] = (8, 12, 16, 24, 40, 64)) -> Iterator[tuple[int, np.ndarray]]:
    """Group spans of similar length: pairs of a padded width and the spans' positions.

    Spans longer than the last width are grouped by powers of two.
    """
    limits = [0, *widths]
    while length.size and limits[-1] < length.max():
        limits.append(2 * limits[-1])
    for low, high in zip(limits, limits[1:]):
        at = np.flatnonzero((length > low) & (length <= high))
        if at.size:
            yield high, at


class WordCache:
    """Remembers a row of numbers for each word hash in a table of fixed size.

    A word whose slot was taken by another word is computed again, so results
    never depend on the cache.
    """

    def __init__(self, width: int, slots: int = 1 << 20, kind: type = np.float32):
        self._keys = np.zeros(slots, np.uint64)
        self._values = np.zeros((slots, width), kind)
        self._mask = np.uint64(slots - 1)

    def rows(self, hashes: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The row of each hash; ``compute`` gets positions in ``hashes`` and returns their rows."""
        slot = (hashes & self._mask).astype(np.int64)
        found = self._values[slot]
        missing = np.flatnonzero((self._keys[slot] != hashes) | (hashes == 0))
        if missing.size:
            _, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            new = compute(missing[first])
            found[missing] = new[inverse]
            slot = slot[missing[first]]
            self._keys[slot] = hashes[missing[first]]
            self._values[slot] = new
        return found


class HashTable:
    """A fixed map from 64-bit keys to small integers that looks up whole arrays.

    Every key sits in one of its two slots (cuckoo hashing), so a lookup is two
    gathers; a key that is not in the table gives -1.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self._bits = max(4, int(4 * len(keys)).bit_length())
        size = 1 << self._bits
        self._keys, self._values = np.zeros((2, size), np.uint64), np.full((2, size), -1, np.int32)
        left_keys, left_values, side = keys.astype(np.uint64), values.astype(np.int32), 0
        for _ in range(200):
            if not len(left_keys):
                return
            slot = self._slots(left_keys, side)
            out_keys, out_values = self._keys[side][slot], self._values[side][slot]
            self._keys[side][slot], self._values[side][slot] = left_keys, left_values
            lost = self._keys[side][slot] != left_keys
            _, once = np.unique(slot, return_index=True)
            pushed = once[out_values[once] >= 0]
            left_keys = np.concatenate((left_keys[lost], out_keys[pushed]))
            left_values = np.concatenate((left_values[lost], out_values[pushed]))
            side = 1 - side
        raise ValueError("the keys are not distinct")

    def _slots(self, keys: np.ndarray, side: int) -> np.ndarray:
        spread = keys * np.uint64((0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)[side])
        return (spread >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        one, two = self._slots(keys, 0), self._slots(keys, 1)
        second = np.where(self._keys[1][two] == keys, self._values[1][two], -1)
        return np.where((self._keys[0][one] == keys) & (self._values[0][one] >= 0), self._values[0][one], second)


def spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The bytes of many spans as an Arrow string array; spans must not cut a character."""
    length = end - start
    offsets = np.concatenate(([0], np.cumsum(length)))
    at = np.repeat(start - offsets[:-1], length) + np.arange(offsets[-1])
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data[at]))).cast(pa.string())


def ranges(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions ``begin, begin + 1, ...`` of many ranges, one range after another."""
    before = np.cumsum(length) - length
    return np.repeat(begin - before, length) + np.arange(length.sum())


class IdCache:
    """Remembers the token ids of each text piece by its hash, in tables of bounded size."""

    def __init__(self, slots: int = 1 << 21, most_ids: int = 1 << 24):
        self._keys, self._begin, self._length = (np.zeros(slots, k) for k in (np.uint64, np.int32, np.int32))
        self._mask, self._most = np.uint64(slots - 1), most_ids
        self._pool, self._used = np.zeros(1 << 16, np.uint32), 0

    def ids(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        """All ids, piece after piece, and how many each piece has.

        ``encode`` gets positions in ``hashes`` and returns the same for them.
        """
        if self._used > self._most:
            self._keys[:], self._used = 0, 0
        slot = (hashes & self._mask).astype(np.int64)
        begin, length = self._begin[slot].astype(np.int64), self._length[slot].astype(np.int64)
        missing = np.flatnonzero((self._keys[slot] != hashes) | (hashes == 0))
        if missing.size:
            _, first, inverse = np.unique(hashes[missing], return_index=True, return_inverse=True)
            flat, lengths = encode(missing[first])
            while self._used + len(flat) > len(self._pool):
                self._pool = np.concatenate((self._pool, np.zeros_like(self._pool)))
            self._pool[self._used : self._used + len(flat)] = flat
            begins = self._used + np.cumsum(lengths) - lengths
            self._used += len(flat)
            begin[missing], length[missing] = begins[inverse], lengths[inverse]
            at = slot[missing[first]]
            self._keys[at], self._begin[at], self._length[at] = hashes[missing[first]], begins, lengths
        return self._pool[ranges(begin, length)], length
