"""Probability of texts under a unigram model of subwords, summed over all segmentations.

The pieces come from an existing vocabulary, and their weights from the training words. A word may
be cut into pieces in many ways; a forward recursion in log space adds them all up, so the score is
the marginal probability of the text and not that of one segmentation. Every single byte is a piece
too, so no text is impossible. Beside it stands a smoothed word model as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rangewise.llm.storage import with_key, written
from rangewise.llm.words import mix, owners, slices, split_words, utf8, _LOWER

#: Words that make up more than this share of the training words are scored from a shared table,
#: which therefore has at most this many rows.
SHARED_WORDS = 2_000_000
SMOOTHING = 0.1
UPDATES = 2
WORDS_AT_ONCE = 4096
_FILTER_BITS = 22


def vocabulary(model_file: str) -> tuple[list[bytes], np.ndarray]:
    """Pieces of a sentencepiece model as bytes, a space for the word mark, and their first log weights.

    The 256 single bytes come first. Scores of merge-type vocabularies only rank the pieces, so the
    weight falls with the rank, as word frequencies do.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    numbers = range(model.vocab_size())
    plain = [i for i in numbers if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    best = sorted(plain, key=lambda i: (-model.get_score(i), i))
    pieces = dict.fromkeys(bytes([b]) for b in range(256))
    for i in best:
        piece = model.id_to_piece(i).replace("▁", " ").encode()
        if b" " not in piece[1:] and piece == piece.translate(_LOWER.tobytes()):
            pieces.setdefault(piece)
    weights = 1 / (10.0 + np.arange(len(pieces)))
    return list(pieces), np.log(weights / weights.sum())


class Lattice:
    """All segmentations of words into ``pieces``."""

    def __init__(self, pieces: list[bytes]):
        self.longest = max(map(len, pieces))
        hashes = np.array([self._hash(np.frombuffer(p, np.uint8)[None, :])[0, -1] for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.numbers = hashes[order], order
        self.maybe = np.zeros(1 << _FILTER_BITS, bool)
        self.maybe[(mix(hashes) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    @staticmethod
    def _hash(data: np.ndarray) -> np.ndarray:
        """Hashes of the prefixes of each row."""
        out = np.zeros((data.shape[0], data.shape[1] + 1), np.uint64)
        for i in range(data.shape[1]):
            out[:, i + 1] = out[:, i] * np.uint64(0x100000001B3) + data[:, i] + np.uint64(1)
        return out

    def edges(self, words: np.ndarray) -> list[tuple[int, int, np.ndarray, np.ndarray]]:
        """Start, end, rows and pieces of the edges of ``words`` (a row of bytes each), by rising end."""
        prefixes = self._hash(words)
        power = [np.uint64(pow(0x100000001B3, i, 1 << 64)) for i in range(self.longest + 1)]
        found = []
        for end in range(1, words.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                part = prefixes[:, end] - prefixes[:, start] * power[end - start]
                rows = np.flatnonzero(self.maybe[(mix(part) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
                at = np.minimum(np.searchsorted(self.hashes, part[rows]), len(self.hashes) - 1)
                same = self.hashes[at] == part[rows]
                if same.any():
                    found.append((start, end, rows[same], self.numbers[at[same]]))
        return found

    def forward(self, edges: list, shape: tuple[int, int], weights: np.ndarray) -> np.ndarray:
        """Log weight of all ways from the beginning of each word to each position."""
        sums = np.full((shape[0], shape[1] + 1), -np.inf)
        sums[:, 0] = 0
        for start, end, rows, pieces in edges:
            sums[rows, end] = np.logaddexp(sums[rows, end], sums[rows, start] + weights[pieces])
        return sums

    def expected(self, edges: list, shape: tuple[int, int], weights: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """How often each piece is expected in ``counts`` repeats of each word."""
        sums = self.forward(edges, shape, weights)
        back = np.full_like(sums, -np.inf)
        back[:, -1] = 0
        total = np.zeros(len(weights))
        for start, end, rows, pieces in reversed(edges):
            through = weights[pieces] + back[rows, end]
            back[rows, start] = np.logaddexp(back[rows, start], through)
            share = np.exp(sums[rows, start] + through - sums[rows, -1]) * counts[rows]
            total += np.bincount(pieces, share, len(weights))
        return total


def _by_length(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of equally long words, and their bytes behind a leading space."""
    data, at = utf8(words)
    sizes = np.diff(at)
    order = np.argsort(sizes, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(sizes[order])) + 1):
        for i in range(0, len(rows), WORDS_AT_ONCE):
            part = rows[i : i + WORDS_AT_ONCE]
            own = np.full((len(part), int(sizes[part[0]]) + 1), 32, np.uint8)
            own[:, 1:] = data[at[part][:, None] + np.arange(own.shape[1] - 1)]
            yield part, own


def word_counts(docs: DataFrame) -> DataFrame:
    """``hash``, ``word`` and ``n`` (repeats in rows with ``train``) of every word of ``text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"), lower=True)
            if not len(words.hashes):
                continue
            data = _LOWER[utf8(batch.column("text"))[0]].tobytes()
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(bool)[owners(words.offsets)]
            hashes, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
            names = [data[a:b].decode() for a, b in zip(words.starts[first].tolist(), words.ends[first].tolist())]
            n = np.bincount(which, train, len(hashes)).astype(np.int64)
            yield pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "word": pa.array(names, pa.string()), "n": n})

    counts = docs.select("text", "train").mapInArrow(count, "hash long, word string, n long")
    return counts.groupBy("hash").agg(F.min("word").alias("word"), F.sum("n").alias("n"))


def _fit(words: DataFrame, pieces: list[bytes], weights: np.ndarray, ends: int) -> tuple[np.ndarray, float]:
    """One update of the log weights of all pieces, and that of the end of a text."""
    shared = words.sparkSession.sparkContext.broadcast((pieces, weights))

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice, total = Lattice(shared.value[0]), np.zeros(len(shared.value[1]))
        for batch in batches:
            counts = batch.column("n").to_numpy()
            for rows, own in _by_length(batch.column("word")):
                total += lattice.expected(lattice.edges(own), own.shape, shared.value[1], counts[rows])
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"piece": used.astype(np.int32), "n": total[used]})

    sums = words.where("n > 0").select("word", "n").mapInArrow(expect, "piece int, n double").groupBy("piece").agg(F.sum("n")).collect()
    found = np.full(len(pieces), 0.01)  # pieces never expected keep a little weight
    for piece, n in sums:
        found[piece] += n
    total = found.sum() + ends + 0.01
    return np.log(found / total), float(np.log((ends + 0.01) / total))


def score_texts(docs: DataFrame, train: Column, model_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every whole text, learned from the rows where ``train`` holds.

    Letters A-Z are folded. The tokens of a text are its words and one end. Returns one row per
    input row: the key, ``n_tokens``, ``n_known`` (tokens that the training rows have),
    ``train_tokens`` (all of theirs), ``base_score`` (a word model with 0.1 added to each count)
    and ``score`` (the subword lattice). A null text counts as empty: only its end is scored. A null
    ``train`` counts as false; without training rows all words are equally unknown.
    """
    spark = docs.sparkSession
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    ends = rows.where("train").count()
    words = written(word_counts(rows))
    tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    pieces, weights = vocabulary(model_file)
    for _ in range(UPDATES):
        weights, end = _fit(words, pieces, weights, ends)
    model = spark.sparkContext.broadcast((pieces, weights))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = Lattice(model.value[0])
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for part, own in _by_length(batch.column("word")):
                scores[part] = lattice.forward(lattice.edges(own), own.shape, model.value[1])[:, -1]
            yield pa.RecordBatch.from_arrays([batch.column("hash"), batch.column("n"), pa.array(scores / np.log(10))], names=["hash", "n", "lattice"])

    scored = written(words.select("hash", "word", "n").mapInArrow(weigh, "hash long, n long, lattice double"))
    often = scored.where(F.col("n") * SHARED_WORDS > tokens).toPandas().sort_values("hash")
    often = spark.sparkContext.broadcast(tuple(often[c].to_numpy() for c in ("hash", "n", "lattice")))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, lattice = often.value
        for batch in slices(batches, "text"):
            found = split_words(batch.column("text"), lower=True)
            own, owner, n = found.hashes.view(np.int64), owners(found.offsets), batch.num_rows
            at = np.minimum(np.searchsorted(hashes, own), max(0, len(hashes) - 1))
            known = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
            at, whose, rare = at[known], owner[known], np.bincount(owner[~known], minlength=n)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), batch.column("row"), pa.array(np.diff(found.offsets)), pa.array(np.bincount(whose, minlength=n)),
                    pa.array(np.bincount(whose, np.log10(counts[at] + SMOOTHING), n)), pa.array(np.bincount(whose, lattice[at], n)),
                    pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(rare)]), pa.int32()), pa.array(own[~known])),
                ],
                names=["key", "row", "words", "known", "base", "lattice", "rare"],
            )

    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "key", "text")
    schema = with_key(rows, "row long, words long, known long, base double, lattice double, rare array<long>")
    partly = written(numbered.mapInArrow(add_up, schema))
    rest = (
        partly.select("row", F.explode("rare").alias("hash")).join(scored, "hash").groupBy("row")
        .agg(F.count_if(F.col("n") > 0).alias("k"), F.sum(F.log10(F.col("n") + SMOOTHING)).alias("b"), F.sum("lattice").alias("l"))
    )
    zero = lambda c: F.coalesce(c, F.lit(0))
    every = float(np.log10(tokens + SMOOTHING * (distinct + 1)))
    return partly.drop("rare").join(rest, "row", "left").select(
        F.col("key").alias(key), (F.col("words") + 1).alias("n_tokens"), (F.col("known") + zero("k") + int(ends > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + zero("b") + float(np.log10(ends + SMOOTHING)) - (F.col("words") + 1) * every).alias("base_score"),
        (F.col("lattice") + zero("l") + end / float(np.log(10))).alias("score"),
    )
