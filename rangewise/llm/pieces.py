"""SentencePiece encoding and decoding of whole texts with a merge-type (BPE) vocabulary.

A text is cut at its runs of spaces, which no piece of the vocabulary crosses, and each segment is
encoded once per worker. An agenda holds a segment's adjacent symbol pairs by score, and the best
pair is merged until none is left. Every new segment of an Arrow batch is checked against the
sentencepiece library in one call.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from rangewise.llm.segments import SegmentIds, flatten
from rangewise.llm.storage import with_key
from rangewise.llm.words import slices, utf8

MARK = "▁"  # stands for a space in pieces
LONG_SEGMENT = 40  # characters; longer ones have an agenda of their own
AGENDA_ROWS = 4096  # segments merged together; their agenda stays in the processor's cache
NO_PAIR = np.iinfo(np.int32).max


class MergeVocabulary:
    """Pieces, scores and merges of one model file, and the agenda that applies them."""

    def __init__(self, model_file: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = self.library.vocab_size()
        names = self.library.id_to_piece(list(range(size)))
        self.byte_ids = {int(p[3:5], 16): i for i, p in enumerate(names) if self.library.is_byte(i)}
        pieces = {
            p: i
            for i, p in enumerate(names)
            if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i))
        }
        if any(MARK in p.lstrip(MARK) for p in pieces):
            raise ValueError("a piece of this vocabulary holds a space behind another character")
        # Characters that only occur inside pieces are symbols too, with numbers above the ids.
        self.symbols = pieces | {c: size + i for i, c in enumerate(sorted({c for p in pieces for c in p} - pieces.keys()))}
        self.size, self.base = size, size + len(self.symbols) + 1
        scores = np.array([self.library.get_score(i) for i in range(size)])
        self.rank = np.unique(-scores, return_inverse=True)[1]  # the best score first; equal scores share a rank
        merges = {
            self.symbols[p[:i]] * self.base + self.symbols[p[i:]]: number
            for p, number in pieces.items()
            for i in range(1, len(p))
            if p[:i] in self.symbols and p[i:] in self.symbols
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int32)
        self.merges = merges

    def _pair(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of merging each pair of symbols; ``NO_PAIR`` where there is no such piece."""
        keys = left.astype(np.int64) * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        known = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.rank[self.merged[at]], NO_PAIR).astype(np.int32), self.merged[at]

    def merge_short(self, segments: list[str]) -> list[list[int]]:
        """Symbols of segments of one length. Row ``i`` of the agenda has the pairs of segment ``i``."""
        chars, which = np.unique(np.frombuffer("".join(segments).encode("utf-32-le"), np.int32), return_inverse=True)
        known = np.array([self.symbols.get(chr(c), -1 - c) for c in chars.tolist()], np.int32)
        symbols = known[which].reshape(len(segments), -1)
        n, width = symbols.shape
        length = np.full(n, width)
        if width > 1:
            agenda, result = self._pair(symbols[:, :-1], symbols[:, 1:])
            live = np.arange(n)
            while len(live):
                best = agenda[live].argmin(1)  # the leftmost of equal ranks
                going = agenda[live, best] < NO_PAIR
                live, best = live[going], best[going]
                if not len(live):
                    break
                # Close the gap that the merged pair leaves, then renew the pairs on both its sides.
                from_ = np.arange(width - 1)[None, :]
                from_ = np.minimum(from_ + (from_ > best[:, None]), width - 1)
                row = np.take_along_axis(symbols[live], from_, 1)
                row[np.arange(len(live)), best] = result[live, best]
                length[live] -= 1
                row[np.arange(width - 1)[None, :] >= length[live][:, None]] = np.iinfo(np.int32).min
                symbols[live, : width - 1] = row
                symbols[live, width - 1] = np.iinfo(np.int32).min
                from_ = np.minimum(from_, width - 2)
                ranks, results = np.take_along_axis(agenda[live], from_, 1), np.take_along_axis(result[live], from_, 1)
                for at in (np.maximum(best - 1, 0), best):
                    pair = self._pair(symbols[live, at], symbols[live, np.minimum(at + 1, width - 1)])
                    ranks[np.arange(len(live)), at.clip(max=width - 2)] = pair[0]
                    results[np.arange(len(live)), at.clip(max=width - 2)] = pair[1]
                ranks[np.arange(width - 1)[None, :] >= length[live][:, None] - 1] = NO_PAIR
                agenda[live], result[live] = ranks, results
        return [row[:k] for row, k in zip(symbols.tolist(), length.tolist())]

    def merge_long(self, segment: str) -> list[int]:
        """Symbols of one segment, from a heap of its pairs; the work grows with n log n."""
        symbols = [self.symbols.get(c, -1 - ord(c)) for c in segment]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        pair = lambda i, j: self.merges.get(symbols[i] * self.base + symbols[j]) if min(symbols[i], symbols[j]) >= 0 else None
        entry = lambda i, j, piece: (self.rank[piece], i, j, piece, symbols[i], symbols[j])
        agenda = [entry(i, i + 1, piece) for i in range(n - 1) if (piece := pair(i, i + 1)) is not None]
        heapify(agenda)
        while agenda:
            _, i, j, piece, left, right = heappop(agenda)
            if after[i] != j or symbols[i] != left or symbols[j] != right:
                continue  # one of the two has been merged with another neighbour meanwhile
            symbols[i], symbols[j] = piece, None
            after[i], after[j] = after[j], -1
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (piece := pair(a, b)) is not None:
                    heappush(agenda, entry(a, b, piece))
        return [s for s in symbols if s is not None]

    def encode(self, contents: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of segments, each given without its leading space. Raises where the library differs."""
        marked = [MARK + c.replace(" ", MARK) for c in contents]
        by_length: dict[int, list[int]] = {}
        for i, s in enumerate(marked):
            by_length.setdefault(len(s) if len(s) <= LONG_SEGMENT else 0, []).append(i)
        found: list[list[int]] = [[]] * len(marked)
        for length, rows in by_length.items():
            for at in range(0, len(rows), AGENDA_ROWS):
                part = rows[at : at + AGENDA_ROWS]
                own = [marked[i] for i in part]
                for i, symbols in zip(part, self.merge_short(own) if length else map(self.merge_long, own)):
                    found[i] = symbols
        for i, symbols in enumerate(found):
            if min(symbols) < 0 or max(symbols) >= self.size:  # characters without a piece become their bytes
                found[i] = [x for s in symbols for x in ([s] if 0 <= s < self.size else self._bytes(s))]
        for content, own, theirs in zip(contents, found, self.library.encode(contents, num_threads=1)):
            if own != theirs and content:  # the library has no ids for an empty text
                raise ValueError(f"ids of {content[:80]!r} are {own[:40]}, but {theirs[:40]} by the sentencepiece library")
        return flatten(found)

    def _bytes(self, symbol: int) -> list[int]:
        char = chr(-1 - symbol) if symbol < 0 else next(c for c, i in self.symbols.items() if i == symbol)
        return [self.byte_ids.get(b, self.library.unk_id()) for b in char.encode()]


def segment_bounds(data: np.ndarray, text_at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every segment, and each text's first segment.

    The first space of a run parts two segments and belongs to neither: it is the leading mark of
    the second one, as the mark that the library puts before a text is of the first.
    """
    space = data == 32
    parts = space.copy()
    parts[1:] &= ~space[:-1]
    filled = text_at[:-1][np.diff(text_at) > 0]
    parts[filled] = False
    cuts = np.flatnonzero(parts)
    starts = np.sort(np.concatenate([filled, cuts + 1]), kind="stable")
    ends = np.sort(np.concatenate([cuts, np.append(filled[1:], len(data))[: len(filled)]]), kind="stable")
    return starts, ends, np.searchsorted(cuts, text_at) + np.searchsorted(filled, text_at)


_workers: dict[str, tuple[MergeVocabulary, SegmentIds]] = {}


def worker_vocabulary(model_file: str) -> tuple[MergeVocabulary, SegmentIds]:
    """The vocabulary and known segments of this worker, kept between its tasks."""
    if model_file not in _workers:
        own = MergeVocabulary(model_file)
        _workers[model_file] = own, SegmentIds(own.encode)
    return _workers[model_file]


def encode_texts(texts: pa.Array, model_file: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in one array, and the offset of each text's ids in it."""
    data, text_at = utf8(pc.replace_substring(texts, MARK, " "))
    if not len(data):
        return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
    starts, ends, first = segment_bounds(data, text_at)
    ids, sizes = worker_vocabulary(model_file)[1].look_up(data, starts, ends)
    return ids, np.concatenate([[0], np.cumsum(sizes)])[first]


def encode_pieces(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode every whole text and decode the ids again.

    ``model_file`` must be readable at the same path on every worker. Returns one row per input
    row: the key, ``ids`` (array of int, without begin or end ids) and ``decoded`` (the library's
    decoding of the ids). A null text counts as empty and gives no ids. Repeated rows are encoded
    alike; other columns are left out.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = worker_vocabulary(model_file)[0].library
        for batch in slices(batches, "text"):
            ids, at = encode_texts(batch.column("text"), model_file)
            decoded = [library.decode(ids[a:b].tolist()) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids)), pa.array(decoded, pa.string())],
                names=["key", "ids", "decoded"],
            )

    return rows.mapInArrow(run, with_key(rows, "ids array<int>, decoded string")).withColumnRenamed("key", key)
