"""Token ids of texts, put together from segments that a worker encodes only once.

Tokenizers that never join characters across a boundary give a text the ids of its segments in
order. Natural text repeats its segments, so most of them are looked up by their hash.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from rangewise.llm.words import hash_runs

KEPT_SEGMENTS = 3_000_000


def flatten(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and the length of each."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for x in lists for i in x), np.int32, int(sizes.sum())), sizes


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``starts[i] ... starts[i] + sizes[i] - 1`` of every ``i``, in order."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)


class SegmentIds:
    """Ids of the segments seen so far. ``encode`` gives the ids of new ones as a flat array and sizes.

    The table is emptied when it holds ``KEPT_SEGMENTS``, so its memory is bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)  # in order, with the row of each in the other arrays
        self.rows = np.zeros(0, np.int32)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0
        self.starts = np.zeros(1 << 16, np.int64)
        self.sizes = np.zeros(1 << 16, np.int32)

    def _add(self, hashes: np.ndarray, segments: list[str]) -> None:
        ids, sizes = self.encode(segments)
        n, m = len(self.rows), len(segments)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while n + m > len(self.sizes):
            self.starts, self.sizes = (np.concatenate([x, np.zeros_like(x)]) for x in (self.starts, self.sizes))
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts[n : n + m] = self.used + np.cumsum(sizes) - sizes
        self.sizes[n : n + m] = sizes
        self.used += len(ids)
        at = np.searchsorted(self.hashes, hashes)
        self.hashes = np.insert(self.hashes, at, hashes)
        self.rows = np.insert(self.rows, at, np.arange(n, n + m))

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the segments ``data[starts[i]:ends[i]]`` in order, and the number of ids of each."""
        if len(self.rows) > KEPT_SEGMENTS:
            self.clear()
        found, first, which = np.unique(hash_runs(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.hashes):
            at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
            rows = np.where(self.hashes[at] == found, self.rows[at], -1)
        else:
            rows = np.full(len(found), -1)
        if len(new := np.flatnonzero(rows < 0)):
            text = data.tobytes()
            begin, end = starts[first[new]].tolist(), ends[first[new]].tolist()
            at = len(self.rows)
            self._add(found[new], [text[a:b].decode() for a, b in zip(begin, end)])
            rows[new] = np.arange(at, at + len(new))
        rows = rows[which]
        sizes = self.sizes[rows].astype(np.int64)
        return self.ids[ranges(self.starts[rows], sizes)], sizes
