"""Token ids of texts by way of their distinct units.

A tokenizer that never merges across some boundaries gives each unit between
them the same ids wherever it stands. Units are looked up by a 64-bit hash of
their bytes in a sorted table that a Python worker keeps between batches and
tasks; only units the table lacks are encoded.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from eventlens.llm.words import span_hashes

# Places of a worker's table, a power of two (12 bytes each). It starts afresh when
# half full, which costs time but changes no result.
PLACES = 1 << 22


def gather(flat: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + length]``, end to end."""
    stops = np.cumsum(length)
    if not len(stops) or not stops[-1]:
        return flat[:0]
    return flat[np.arange(stops[-1]) + np.repeat(start - stops + length, length)]


class UnitTable:
    """Remembers the ids of units. ``encode`` takes a list of byte strings and
    returns their ids end to end and the number of ids of each."""

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(PLACES, dtype=np.uint64)  # 0: free
        self.unit = np.zeros(PLACES, dtype=np.int32)
        self.start = np.zeros(0, dtype=np.int64)
        self.length = np.zeros(0, dtype=np.int64)
        self.flat = np.zeros(0, dtype=np.int32)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The unit of each key, or -1."""
        place = (keys & np.uint64(PLACES - 1)).astype(np.int64)
        seen = self.keys[place]
        units = np.where(seen == keys, self.unit[place], -1).astype(np.int64)
        left = np.flatnonzero((seen != keys) & (seen != 0))
        while len(left):
            place[left] = (place[left] + 1) & (PLACES - 1)
            seen = self.keys[place[left]]
            same = seen == keys[left]
            units[left[same]] = self.unit[place[left[same]]]
            left = left[~same & (seen != 0)]
        return units

    def _add(self, keys: np.ndarray, units: np.ndarray) -> None:
        """Stores distinct keys that the table lacks."""
        place = (keys & np.uint64(PLACES - 1)).astype(np.int64)
        while len(keys):
            free = np.flatnonzero(self.keys[place] == 0)
            self.keys[place[free]] = keys[free]
            stored = self.keys[place] == keys  # of keys that want one place, the last gets it
            self.unit[place[stored]] = units[stored]
            keys, units, place = keys[~stored], units[~stored], (place[~stored] + 1) & (PLACES - 1)

    def ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all units of ``data``, end to end, and the number of ids of each unit."""
        keys = np.maximum(span_hashes(data, start, end), np.uint64(1))
        units = self._find(keys)
        if (units < 0).any():
            missing = np.flatnonzero(units < 0)
            new, first = np.unique(keys[missing], return_index=True)
            if len(self.start) + len(new) > PLACES // 2:
                self.clear()
                new, missing = np.unique(keys, return_index=True)
                first = slice(None)
            missing = missing[first]
            ids, lengths = self.encode([data[a:b].tobytes() for a, b in zip(start[missing], end[missing])])
            self._add(new, len(self.start) + np.arange(len(new)))
            self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(lengths) - lengths])
            self.length = np.concatenate([self.length, lengths])
            self.flat = np.concatenate([self.flat, ids.astype(np.int32)])
            units = self._find(keys)
        lengths = self.length[units]
        return gather(self.flat, self.start[units], lengths), lengths
