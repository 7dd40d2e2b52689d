"""Vectorised word splitting and hashing of Arrow text batches.

A word is a maximal run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return. Those bytes never occur inside a UTF-8
sequence, so the split on bytes equals the split on characters. All functions
work on whole batches of texts with numpy; a batch may hold a single very long
text, because the per-byte arrays are built for about a megabyte at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    have = _powers.get(0)
    if have is None or len(have[0]) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
        tables = []
        for base in (_BASE, inverse):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            tables.append(np.multiply.accumulate(steps))
        have = (tables[0], tables[1])
        if size <= 8 * CHUNK_BYTES:
            _powers[0] = have
    return have[0][:n], have[1][:n]


def byte_table(seed: int) -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93) + np.uint64(seed))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans are in order and do not overlap."""
    table = byte_table(seed)
    out = np.empty(len(start), dtype=np.uint64)
    i = 0
    while i < len(out):
        base = start[i]
        j = max(i + 1, int(np.searchsorted(end, base + CHUNK_BYTES, side="right")))
        begin, stop = start[i:j] - base, end[i:j] - base
        size = int(stop[-1])
        up, down = powers(size + 1)
        total = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(table[data[base:base + size]] * up[:size], out=total[1:])
        out[i:j] = (total[stop] - total[begin]) * down[begin] + (stop - begin).astype(np.uint64)
        i = j
    return mix(out)


@dataclass
class Words:
    """The words of a batch: byte positions in ``data``, and for text ``i`` the
    words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self) -> np.ndarray:
        """For each word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return span_hashes(self.data, self.start, self.end, seed)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and the n + 1 offsets; a null is empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if len(texts) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array) -> Words:
    """The words of every text; a null text has none."""
    data, offsets = text_bytes(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    np.logical_not(_SPACE[data], out=inside[:-1])
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[:-1][inside[offsets[:-1]]]
    begins[edges] = True  # a text's first byte starts a word even if the text before ends in one
    ends = np.zeros(len(data) + 1, dtype=bool)
    ends[1:] = inside[:-1] & ~inside[1:]
    closing = offsets[1:][offsets[1:] > offsets[:-1]]
    ends[closing[inside[closing - 1]]] = True
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    return Words(data, start, end, np.searchsorted(start, offsets))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive word hashes of the batch; runs
    that cross into the next text are for the caller to leave out."""
    n = len(words)
    if n < size:
        return np.zeros(0, dtype=np.uint64)
    up, down = powers(n + 1)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(words * up[:n], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:n - size + 1])


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Marks the window starts whose ``size`` words lie in one text."""
    n = len(words.start)
    if n < size:
        return np.zeros(0, dtype=bool)
    last = np.repeat(words.first[1:], words.counts)
    return np.arange(n - size + 1) + size <= last[:n - size + 1]


def slices(texts: pa.Array, limit: int = 4 << 20):
    """Cuts texts into runs of about ``limit`` bytes, given as (first, stop); a
    longer text is a run of its own."""
    offsets = text_bytes(texts)[1]
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
        yield row, min(stop, len(texts))
        row = stop
