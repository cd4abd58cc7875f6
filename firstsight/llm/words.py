"""Words, lines and their hashes for whole Arrow batches of texts.

A batch's texts are one UTF-8 buffer plus offsets, so cutting words and hashing
them are array operations over bytes; no Python object is made per word. Every
word class used here is decided by single ASCII bytes, and all bytes of other
characters belong to words, so working on bytes gives the same words as working
on characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at once; bounds the 8-byte-per-byte work arrays.
BLOCK = 1 << 18
_ODD = 0x9E3779B97F4A7C15


def bytes_in(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Words between ASCII whitespace: [^\x20\x09-\x0D]+
SPACED = ~bytes_in((0x20, 0x20), (0x09, 0x0D))
#: Words of ASCII letters, digits and all non-ASCII characters.
ALNUM = bytes_in((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
SAME = np.arange(256, dtype=np.uint8)
LOWER = np.where(bytes_in((0x41, 0x5A)), SAME + 32, SAME).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_ODD))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_P = _ODD
_P_INVERSE = pow(_P, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if "up" not in _tables or len(_tables["up"]) < n:
        size = max(n, BLOCK + 1)
        _tables["up"], _tables["down"] = _powers(_P, size), _powers(_P_INVERSE, size)
    return _tables["up"], _tables["down"]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hash of each byte span (ascending, not overlapping), after mapping
    each byte through ``fold``. Equal spans hash equally in every batch."""
    out = np.empty(len(starts), np.uint64)
    values = _BYTE_VALUES[fold]
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + BLOCK, "right")))
        high = int(ends[j - 1])
        up, down = _power_tables(high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[data[low:high]] * up[:high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)
        i = j
    return mix(out)


class Texts:
    """The texts of one batch: ``data`` holds their bytes, text i is
    ``data[bounds[i]:bounds[i + 1]]``. A null text is empty."""

    def __init__(self, column: pa.Array):
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_string()).fill_null("").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        self.bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
        self.data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        first = int(self.bounds[0])
        self.data, self.bounds = self.data[first:int(self.bounds[-1])], self.bounds - first

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Number of set byte flags in each text."""
        total = np.zeros(len(flags) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return np.diff(total[self.bounds])

    def words(self, kind: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words in bytes, and the bounds of each text's
        words among them."""
        inside = kind[self.data]
        edges = self.bounds[:-1][np.diff(self.bounds) > 0]
        before = np.empty_like(inside)
        before[:1], before[1:] = False, inside[:-1]
        before[edges] = False
        starts = np.flatnonzero(inside & ~before)
        after = np.empty_like(inside)
        after[-1:], after[:-1] = False, inside[1:]
        after[edges[1:] - 1] = False
        ends = np.flatnonzero(inside & ~after) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def within(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all bytes of the spans, span by span."""
    return np.arange(int(lengths.sum())) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def spelled(texts: Texts, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in lower case (A-Z) with one space after each: their bytes,
    their starts and ends there, and the bounds of each text's words."""
    starts, ends, bounds = texts.words(kind)
    lengths = ends - starts
    new = np.cumsum(lengths + 1) - lengths - 1
    data = np.full(int(lengths.sum()) + len(starts), 0x20, np.uint8)
    data[within(new, lengths)] = LOWER[texts.data[within(starts, lengths)]]
    return data, new, new + lengths, bounds


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` word hashes (also of those across texts)."""
    if len(words) < size:
        return np.zeros(0, np.uint64)
    n = len(words) - size + 1
    out = words[:n].copy()
    for k in range(1, size):
        out *= np.uint64(_ODD)
        out += words[k:n + k]
    return mix(out)


def shingle_starts(bounds: np.ndarray, size: int) -> np.ndarray:
    """For every position that a run of ``size`` words could start at: whether the
    run stays within one text."""
    n = int(bounds[-1]) - size + 1
    good = np.ones(max(n, 0), bool)
    for k in range(1, size):
        at = bounds[1:-1] - k
        good[at[(at >= 0) & (at < len(good))]] = False
    return good


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``size`` bytes of text, or one row."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        total = np.cumsum(lengths)
        i = 0
        while i < len(lengths):
            done = int(total[i - 1]) if i else 0
            j = max(i + 1, int(np.searchsorted(total, done + size, "right")))
            yield batch.slice(i, j - i)
            i = j
