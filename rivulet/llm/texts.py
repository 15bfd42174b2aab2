"""Vectorised access to the words of Arrow string columns.

Words are runs of bytes other than space and tab to carriage return
(U+0020, U+0009 to U+000D); A-Z count as a-z in word hashes. Everything works
on the UTF-8 bytes of many texts at once, without a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BREAKS = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)
# Bytes of text handled at once; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20

_GAP = np.zeros(256, bool)
_GAP[list(BREAKS)] = True
_SEED = np.random.default_rng(20250602)
_BYTE = _SEED.integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2^64."""
    global _powers
    if len(_powers[0]) < n:
        tables = []
        for base in (_BASE, _BASE_INVERSE):
            factors = np.full(n, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers = tuple(tables)
    return _powers[0][:n], _powers[1][:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``limit`` bytes.

    Yields the first and last row, the block's bytes, and the byte offsets of
    its texts. A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, last, data[offsets[row] : offsets[last]], offsets[row : last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = _GAP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and where each text's words begin.

    ``gaps`` tells for each byte value whether it separates words.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    inside = ~gaps[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(offsets))
    first[offsets[filled]] = inside[offsets[filled]]
    last[offsets[filled + 1] - 1] = inside[offsets[filled + 1] - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hasher(data: np.ndarray, fold: bool = True) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that hashes stretches of the data, given their starts and ends.

    The 64-bit hash depends on a stretch's bytes alone; with ``fold``, A-Z
    count as a-z.
    """
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * up[:-1], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * down[starts])


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """A 64-bit hash of each word; with ``fold``, A-Z count as a-z."""
    return span_hasher(data, fold)(starts, ends)


def hash_word(word: str) -> int:
    """The hash that ``word_hashes`` gives one word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(word_hashes(data, np.array([0]), np.array([len(data)]))[0])


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words within each text, and each text's first.

    A text with fewer words has one shingle of all of them; one without words
    has none.
    """
    counts = np.diff(bounds)
    n = len(hashes)
    joined = hashes.copy()
    for step in range(1, min(size, n)):
        joined[: n - step] = mix(joined[: n - step] + np.uint64(step)) + hashes[step:]
    keep = np.zeros(n + 1, np.int32)
    full = counts >= size
    np.add.at(keep, bounds[:-1][full], 1)
    np.add.at(keep, bounds[1:][full] - size + 1, -1)
    keep = np.cumsum(keep[:n]) > 0
    for text in np.flatnonzero((counts > 0) & ~full):
        own = hashes[bounds[text] : bounds[text + 1]]
        value = np.array([len(own)], np.uint64)
        for word in own:
            value = mix(value + word)
        joined[bounds[text]] = value[0]
        keep[bounds[text]] = True
    places = np.flatnonzero(keep)
    return joined[places], np.searchsorted(places, bounds)


class LongTable:
    """A hash table from 64-bit keys to small numbers, read and filled many at once."""

    def __init__(self, capacity: int):
        bits = (4 * capacity - 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys = np.zeros((1 << bits) + 1024, np.uint64)
        self.values = np.full(len(self.keys), -1, np.int32)  # -1: a free slot

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(_BASE)) >> self.shift).astype(np.intp)

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Add distinct keys that the table doesn't hold yet."""
        slots = self._slots(keys)
        while len(keys):  # each free slot takes one key, the others move on
            free = np.flatnonzero(self.values[slots] < 0)
            _, chosen = np.unique(slots[free], return_index=True)
            chosen = free[chosen]
            self.keys[slots[chosen]], self.values[slots[chosen]] = keys[chosen], values[chosen]
            left = np.ones(len(keys), bool)
            left[chosen] = False
            keys, values, slots = keys[left], values[left], slots[left] + 1

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key, -1 where there is none."""
        slots = self._slots(keys)
        out = self.values[slots]
        wrong = np.flatnonzero((self.keys[slots] != keys) & (out >= 0))
        while len(wrong):
            slots[wrong] += 1
            out[wrong] = self.values[slots[wrong]]
            wrong = wrong[(self.keys[slots[wrong]] != keys[wrong]) & (out[wrong] >= 0)]
        return out
