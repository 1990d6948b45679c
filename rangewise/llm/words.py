"""Words of whole text columns as arrays of 64-bit hashes.

A word is a run of characters other than ASCII white space (space and code points 9 to 13). White
space is a single byte in UTF-8, so words are found on the raw Arrow buffer without decoding it.
The hash is polynomial over the word's bytes; equal words have equal hashes in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

WINDOW_BYTES = 1 << 20
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C1B  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of several texts: text ``i`` owns ``hashes[offsets[i]:offsets[i + 1]]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of the 64-bit integers that spreads every input bit (splitmix finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``n``."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, WINDOW_BYTES + 1), base, np.uint64)
        have[0] = 1
        np.multiply.accumulate(have, out=have)
        if n <= 2 * WINDOW_BYTES:  # longer ones serve a single oversized word
            _powers[base] = have
    return have


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the offset of each text in them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], text: str) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most about ``SLICE_BYTES`` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8(batch.column(text))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SLICE_BYTES, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash the runs of bytes ``data[starts[i]:ends[i]]``, which are in order and don't overlap."""
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + WINDOW_BYTES, "right")))
        high = ends[last - 1]
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high] + np.uint64(1)) * _power(_BASE, high - low)[: high - low], out=sums[1:])
        a, b = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (sums[b] - sums[a]) * _power(_INVERSE, high - low + 1)[a]
        first = last
    return mix(hashes)


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text. ``lower`` folds the letters A-Z first."""
    data, text_at = utf8(texts)
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    # A word begins where the character before it is white space or belongs to another text.
    breaks = np.ones(len(data) + 1, bool)
    breaks[1:] = space[:] if len(data) else True
    breaks[text_at] = True
    starts = np.flatnonzero(breaks[:-1] & ~space)
    ends_here = np.ones(len(data) + 1, bool)
    ends_here[:-1] = space
    ends_here[text_at] = True
    ends = np.flatnonzero(ends_here[1:] & ~space) + 1
    return Words(hash_runs(data, starts, ends), np.searchsorted(starts, text_at), starts, ends)


def owners(offsets: np.ndarray) -> np.ndarray:
    """The text that each word belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def windows(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the position of each one's first word."""
    n = len(words.hashes)
    if n < size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    rolled = np.zeros(n - size + 1, np.uint64)
    for i in range(size):
        rolled = mix(rolled + words.hashes[i : n - size + 1 + i])
    left = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(n)
    at = np.flatnonzero(left >= size)
    return rolled[at], at
