"""Stretches of words that repeat with a period, found exactly in texts of any length.

A run of at least four periods has the same word at four neighbouring multiples of its period,
so comparing every word with those one period on, on the grids of all periods, finds a candidate in
each run (n log n comparisons). How far a candidate extends is a question of longest common
extensions, which a grammar answers: rounds of block compression (a repeated symbol becomes one)
and pair compression shorten the text, equal stretches shrink alike, and a comparison climbs the
rounds while both sides agree and comes down where they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rangewise.llm.storage import with_key
from rangewise.llm.words import mix, slices, utf8

PERIODS = 4  # that a run holds at least
SHORTEST = 6  # words of a run
SPACE_BYTES = np.isin(np.arange(256), [*b"\t\n\v\f\r "])


class Round:
    """One round of compression: the symbols before it and the place of each new symbol's first one."""

    def __init__(self, symbols: np.ndarray, number: int):
        self.symbols, self.blocks = symbols, number % 2 == 0
        n = len(symbols)
        starts = np.ones(n, bool)
        if self.blocks:
            starts[1:] = symbols[1:] != symbols[:-1]
        else:  # a random half of the symbols pairs up with a following one of the other half
            left = (mix(symbols.astype(np.uint64) + np.uint64(number << 40)) & np.uint64(1)).astype(bool)
            starts[1:] = ~(left[:-1] & ~left[1:])
        self.starts = starts
        self.first = np.flatnonzero(starts)
        self.owner = np.cumsum(starts) - 1
        sizes = np.diff(self.first, append=n)
        second = sizes if self.blocks else np.where(sizes == 2, symbols[np.minimum(self.first + 1, n - 1)] + 1, 0)
        names = symbols[self.first] * (int(second.max()) + 1) + second
        self.result = np.unique(names, return_inverse=True)[1]

    def left_in_block(self, at: np.ndarray) -> np.ndarray:
        after = self.owner[at] + 1
        return np.append(self.first, len(self.symbols))[after] - at


class Grammar:
    """Rounds over a sequence whose last symbol occurs once, so that no comparison runs past its end."""

    def __init__(self, symbols: np.ndarray):
        self.rounds: list[Round] = []
        while len(symbols) > 1:
            self.rounds.append(Round(symbols, len(self.rounds)))
            symbols = self.rounds[-1].result

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols from ``a[i]`` on equal those from ``b[i]`` on, where ``a[i] < b[i]``."""
        if not len(a):
            return np.zeros(0, np.int64)
        x, y = a.copy(), b.copy()
        height = np.zeros(len(a), np.int64)  # the round in which each comparison stopped
        going = np.arange(len(a))
        for level, step in enumerate(self.rounds):
            height[going] = level
            going = going[step.symbols[x[going]] == step.symbols[y[going]]]
            # Within a block or pair, the two sides can be out of step until it ends.
            within = going[~(step.starts[x[going]] & step.starts[y[going]])]
            if step.blocks:
                p, q = step.left_in_block(x[within]), step.left_in_block(y[within])
                ahead = np.minimum(p, q)
                stopped = within[p != q]
            else:
                ahead, stopped = 1, within[:0]
            x[within] += ahead
            y[within] += ahead
            going = np.setdiff1d(going, stopped, assume_unique=True)
            if not len(going):
                break
            x[going], y[going] = step.owner[x[going]], step.owner[y[going]]
        # Come down from the first difference of each round to that of the round below.
        for level in range(int(height.max()), 0, -1):
            step = self.rounds[level - 1]
            here = np.flatnonzero(height >= level)
            x[here], y[here] = step.first[x[here]], step.first[y[here]]
            here = here[step.symbols[x[here]] == step.symbols[y[here]]]
            ahead = np.minimum(step.left_in_block(x[here]), step.left_in_block(y[here])) if step.blocks else 1
            x[here] += ahead
            y[here] += ahead
        return x - a


def grid_candidates(symbols: np.ndarray, period: int, end: int) -> np.ndarray:
    """Multiples of ``period`` whose word is also that of the next ``PERIODS - 1`` multiples."""
    grid = symbols[:end:period]
    equal = grid[1:] == grid[:-1]
    found = equal[: len(equal) - PERIODS + 2]
    for i in range(1, PERIODS - 1):
        found = found & equal[i : len(equal) - PERIODS + 2 + i]
    return np.flatnonzero(found) * period


def find_runs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) of several texts, ordered by start and period.

    Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``; its last symbol occurs once. Texts come
    from the longest to the shortest.
    """
    lengths = np.diff(offsets) - 1
    longest = int(lengths.max(initial=0)) // PERIODS
    grammars: tuple[Grammar, Grammar] | None = None
    reach, known = np.zeros(len(symbols), np.int64), np.ones(len(symbols), np.int64)
    runs: set[tuple[int, int]] = set()
    found: list[tuple[int, int, int]] = []
    low = 1
    while low <= longest:  # periods of one octave have no multiples among themselves
        at, period = [], []
        for p in range(low, min(2 * low, longest + 1)):
            texts = int(np.searchsorted(-lengths, -PERIODS * p, "right"))
            if len(hits := grid_candidates(symbols, p, int(offsets[texts]))):
                at.append(hits)
                period.append(np.full(len(hits), p))
        low *= 2
        if not at:
            continue
        at, period = np.concatenate(at), np.concatenate(period)
        first = np.ones(len(at), bool)
        first[1:] = (period[1:] != period[:-1]) | (at[1:] != at[:-1] + period[1:])
        for chosen in (first, ~first):  # the first candidates mostly settle those that follow them
            i, p = at[chosen], period[chosen]
            # A candidate inside a run of a divisor of its period belongs to that run.
            new = (reach[i] <= i + (PERIODS - 1) * p) | (p % known[i] != 0)
            i, p = i[new], p[new]
            if not len(i):
                continue
            if grammars is None:
                grammars = Grammar(symbols), Grammar(np.append(symbols[::-1], symbols.max() + 1))
            end = i + p + grammars[0].extension(i, i + p)
            n = len(symbols)
            start = i - grammars[1].extension(n - i - p, n - i)
            long = end - start >= np.maximum(SHORTEST, PERIODS * p)
            for s, e, q in sorted(set(zip(start[long].tolist(), end[long].tolist(), p[long].tolist())), key=lambda r: (r[2], r[0])):
                if (s, e) not in runs:  # the smallest period comes first
                    runs.add((s, e))
                    found.append((s, e, q))
                    reach[s:e], known[s:e] = e, q
    return np.array(sorted(found, key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)


def word_array(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the offset of each text's words."""
    data, text_at = utf8(texts)
    letters = ~SPACE_BYTES[data]
    begins = letters.copy()
    begins[1:] &= ~letters[:-1]
    inner = text_at[:-1][np.diff(text_at) > 0]
    begins[inner] = letters[inner]
    starts = np.flatnonzero(begins)
    kept = np.concatenate([[0], np.cumsum(letters)])  # bytes of words before each byte
    ends = np.append(kept[starts], kept[-1])
    packed = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[letters]))
    return packed, np.searchsorted(starts, text_at)


def runs_of_texts(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and its words without the repeats, joined by a space."""
    words, at = word_array(texts)
    ids = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= SHORTEST]
    # Every text ends in a symbol of its own, so that nothing extends into the next one.
    ends = np.cumsum(sizes[order] + 1)
    offsets = np.concatenate([[0], ends])
    symbols = np.zeros(offsets[-1], np.int64)
    inside = np.ones(len(symbols), bool)
    inside[ends - 1] = False
    shift = np.repeat(at[order] - offsets[:-1], sizes[order] + 1)  # from a place among the symbols to one among all words
    place = np.arange(len(symbols)) + shift
    symbols[inside] = ids[place[inside]]
    symbols[ends - 1] = len(words) + np.arange(len(ends))
    runs = find_runs(symbols, offsets)
    start, end, period = runs.T
    dropped = np.zeros(len(words) + 1, np.int64)
    np.add.at(dropped, place[start] + period, 1)
    np.add.at(dropped, place[end - 1] + 1, -1)
    keep = np.cumsum(dropped[:-1]) == 0
    kept_at = np.concatenate([[0], np.cumsum(keep)])[at]
    lines = pa.LargeListArray.from_arrays(pa.array(kept_at), words.filter(pa.array(keep)))
    text = np.searchsorted(offsets, start, "right") - 1
    owner = order[text]
    by_text = np.argsort(owner, kind="stable")
    columns = [pa.array((x[by_text])) for x in (start - offsets[text], end - start, period)]
    listed = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(owner[by_text], np.arange(len(texts) + 1)), pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"])
    )
    return listed, pa.array([" ".join(line) for line in lines.to_pylist()], pa.string())


def find_periodic_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text, and collapse each to its first period.

    Words are runs of characters other than ASCII white space. A run is a stretch of at least
    ``SHORTEST`` words and ``PERIODS`` times its smallest period that no neighbouring word extends.

    Returns one row per input row: the key, ``runs`` (start as a word number from 0, length and
    period, ordered by start, then period) and ``collapsed``, the words that no run repeats, joined
    by one space. A null or blank text has no runs and collapses to an empty text. Repeated rows are
    treated alike; other columns are left out.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("key"), *runs_of_texts(batch.column("text"))], names=["key", "runs", "collapsed"])

    schema = with_key(rows, "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    return rows.mapInArrow(run, schema).withColumnRenamed("key", key)
