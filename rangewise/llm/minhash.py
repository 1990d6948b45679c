"""Near-duplicate documents by circulant MinHash over word shingles.

Two permutations of the 32-bit integers give all coordinates of a signature: the first places a
shingle in the universe, the second, circularly shifted by one more for each coordinate, orders
the universe. Bands of coordinates find candidates, and the full shingle sets confirm them.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangewise.llm.components import components
from rangewise.llm.storage import with_key, written
from rangewise.llm.words import Words, mix, slices, split_words, windows

#: A pair of Jaccard similarity 0.8 shares no band with a probability of 0.00007.
BANDS, ROWS = 24, 5
BLOCK = 1 << 15  # shingles hashed at a time
#: Coordinates of which one bit is kept, to pass over pairs that are clearly too different.
SKETCH_BITS, FIRST_BITS = 2048, 512
#: The last four bits of a coordinate, 16 coordinates to a long, tell the same from the signatures that the bands need anyway.
NIBBLES = 0x1111111111111111


def _permute(x: np.ndarray) -> np.ndarray:
    """A bijection of the 32-bit integers (murmur finaliser), in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(shingles: np.ndarray, starts: np.ndarray, count: int = BANDS * ROWS) -> np.ndarray:
    """A row of ``count`` minima for each set; set ``i`` begins at ``starts[i]`` and isn't empty."""
    placed = _permute((shingles >> np.uint64(32)).astype(np.uint32))
    out = np.empty((len(starts), count), np.uint32)
    for shift in range(count):
        out[:, shift] = np.minimum.reduceat(_permute(placed + np.uint32(shift)), starts)
    return out


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature; keys of different bands differ."""
    rows = signature.reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for i in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return keys.view(np.int64)


def last_bits(signature: np.ndarray) -> np.ndarray:
    """The last four bits of all coordinates of each signature, packed into longs."""
    low = (signature & np.uint32(15)).astype(np.uint8)
    low = np.pad(low, ((0, 0), (0, -low.shape[1] % 16)))
    return (low[:, ::2] | low[:, 1::2] << np.uint8(4)).view(np.int64)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each text: runs of ``size`` words, or all words if there are fewer."""
    words = split_words(texts, lower=True)
    runs, at = windows(words, size)
    first = np.searchsorted(at, words.offsets)
    sets = []
    for i, n in enumerate(np.diff(words.offsets).tolist()):
        own = runs[first[i] : first[i + 1]]
        if 0 < n < size:
            own = windows(Words(words.hashes[words.offsets[i] : words.offsets[i + 1]], np.array([0, n]), own, own), n)[0] + np.uint64(n)
        sets.append(np.unique(own))
    return sets


def blocks(sets: list[np.ndarray]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The sets that aren't empty in blocks: their numbers, their shingles in one array and where each begins."""
    some: list[int] = []
    held = 0
    for i, own in enumerate(sets):
        if len(own):
            some.append(i)
            held += len(own) + 16  # many short sets make large signatures too
        if some and (held >= BLOCK or i == len(sets) - 1):
            yield some, np.concatenate([sets[j] for j in some]), np.cumsum([0] + [len(sets[j]) for j in some[:-1]])
            some, held = [], 0


def most_different(percent: int, bits: int, values: int = 2) -> float:
    """Of so many ``bits``, those in which sets with ``percent`` per cent in common differ at most, but for 3 pairs in a million.

    With more ``values`` than two, the same for digits that take so many.
    """
    share = (1 - percent / 100) * (1 - 1 / values)
    return bits * share + 4.5 * (bits * share * (1 - share)) ** 0.5


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    at = np.cumsum([0] + [len(v) for v in values])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(np.concatenate(values)))


def sketch(docs: DataFrame, size: int) -> DataFrame:
    """For each row of ``key`` and ``text``: ``n_shingles``, a digest of the set, its band keys and the last bits of its signature."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            bands: list[np.ndarray] = [np.zeros(0, np.int64)] * len(sets)
            bits = bands.copy()
            for some, shingles, starts in blocks(sets):
                signature = signatures(shingles, starts)
                for j, keys, low in zip(some, band_keys(signature), last_bits(signature)):
                    bands[j], bits[j] = keys, low
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("key"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                    _lists(bands), _lists(bits),
                ],
                names=["key", "n_shingles", "digest", "bands", "bits"],
            )

    return docs.mapInArrow(run, with_key(docs, "n_shingles long, digest binary, bands array<long>, bits array<long>"))


def _sets(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            sets = shingle_sets(batch.column("text"), size)
            yield pa.RecordBatch.from_arrays([batch.column("key"), _lists([s.view(np.int64) for s in sets])], names=["key", "shingles"])

    return docs.mapInArrow(run, with_key(docs, "shingles array<long>"))


def _bits(sets: DataFrame) -> DataFrame:
    """One bit of each of ``SKETCH_BITS`` coordinates for every set, as an array of longs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [s.values.to_numpy().view(np.uint64) for s in batch.column("shingles")]
            bits = np.zeros((len(own), SKETCH_BITS // 8), np.uint8)
            for some, shingles, starts in blocks(own):
                bits[some] = np.packbits((signatures(shingles, starts, SKETCH_BITS) & np.uint32(1)).astype(bool), axis=1)
            values = pa.array(bits.view(np.int64).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), values], names=["key", "bits"])

    return sets.select("key", "shingles").mapInArrow(run, with_key(sets, "bits array<long>"))


def _confirmed(pairs: DataFrame, held: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets share at least ``percent`` per cent of their union.

    Sizes and the last bits of the signatures in ``held`` rule out most of the others before any set is moved.
    """
    side = lambda name, n, bits: held.select(F.col("rep").alias(name), F.col("n").alias(n), F.col("bits").alias(bits))

    def unequal(x: F.Column, y: F.Column) -> F.Column:
        z = x.bitwiseXOR(y)
        z = z.bitwiseOR(F.shiftrightunsigned(z, 1))
        return F.bit_count(z.bitwiseOR(F.shiftrightunsigned(z, 2)).bitwiseAND(F.lit(NIBBLES)))

    different = F.aggregate(F.zip_with("x", "y", unequal), F.lit(0), lambda n, m: n + m)
    pairs = pairs.join(side("a", "n", "x"), "a").join(side("b", "m", "y"), "b")
    pairs = pairs.where(100 * F.least("n", "m") >= percent * F.greatest("n", "m")).where(different <= most_different(percent, BANDS * ROWS, 16))
    pairs = written(pairs.select("a", "b").distinct())
    # Both sets of a pair meet under the pair, so a set that is in very many pairs is no hot key.
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("key")).join(sets, "key")
    own = lambda name: F.first(F.when(F.col("key") == F.col(name), F.col("shingles")), ignorenulls=True)
    both = ends.groupBy("a", "b").agg(own("a").alias("x"), own("b").alias("y"))
    shared = F.size(F.array_intersect("x", "y"))
    return both.where(100 * shared >= percent * (F.size("x") + F.size("y") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Two documents are linked if their sets of ``size``-word shingles (letters A-Z folded) share at
    least ``percent`` per cent of their union. A text with fewer words is one shingle; without
    words or text the set is empty and linked with nothing. Returns one row per input row: the
    key, ``n_shingles``, ``component_id`` (the smallest key of its group) and ``kept`` (whether
    that is its own key, so one document of each group stays). Other columns are left out.

    Equal sets are handled as one. Members of a bucket are first compared with the one that meets
    most others in all buckets, then with its smallest key; what still lies apart in a shared
    bucket is compared pair by pair, first by single bits of longer signatures.
    """
    rows = docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))
    sketches = written(sketch(rows, size))
    classes = written(
        sketches.where("n_shingles > 0").groupBy("digest")
        .agg(F.min("key").alias("rep"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits"))
    )
    entries = classes.select("rep", F.explode("bands").alias("band"))
    shared = entries.groupBy("band").agg(F.count("*").alias("members"), F.min("rep").alias("low"))
    together = written(entries.join(shared.where("members > 1"), "band"))
    # The original of many copies resembles them more than they do each other, so it meets most of them.
    met = together.groupBy("rep").agg(F.sum("members").alias("met"))
    central = together.join(met, "rep").groupBy("band").agg(F.max_by("rep", F.struct("met", "rep")).alias("central"))
    buckets = written(together.join(central, "band").select("band", "rep", "low", "central"))
    # As a table of its own, the list of keys has a known size: Spark sends it to the texts while it is small.
    wanted = written(buckets.select(F.col("rep").alias("key")).distinct())
    held = written(classes.join(wanted, classes["rep"] == wanted["key"], "left_semi").select("rep", "n", "bits", "bands"))
    sets = written(_sets(rows.join(wanted, "key", "left_semi"), size))

    found = written(_confirmed(buckets.where("rep <> central").select(F.col("central").alias("a"), F.col("rep").alias("b")).distinct(), held, sets, percent))
    for last in (False, True):
        roots = components(found)
        placed = buckets.join(roots, buckets["rep"] == roots["node"], "left").select(
            "band", "rep", "low", "central", F.coalesce("component", "rep").alias("component")
        )
        split = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
        placed = written(placed.join(split, "band"))
        if last:
            # Of two members that lie apart, at least one is outside the component of the central one.
            main = placed.where("rep = central").select("band", F.col("component").alias("main"))
            bits = _bits(sets.join(placed.select(F.col("rep").alias("key")), "key", "left_semi")).dropDuplicates(["key"]).withColumnRenamed("key", "rep")
            placed = placed.join(main, "band").join(bits, "rep")
            placed = written(placed.join(held.select("rep", "n", "bands"), "rep"))
            left = placed.where("component <> main").select("band", "component", "n", F.col("rep").alias("a"), F.col("bits").alias("x"), "bands")
            right = placed.select("band", "main", F.col("component").alias("other"), F.col("n").alias("m"), F.col("rep").alias("b"), F.col("bits").alias("y"), F.col("bands").alias("met"))
            # The first bits rule out most pairs at once, all bits most of the others.
            some = sum((F.bit_count(F.col("x")[i].bitwiseXOR(F.col("y")[i])) for i in range(FIRST_BITS // 64)), F.lit(0))
            every = F.aggregate(F.zip_with("x", "y", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, m: n + m)
            alike = (some <= most_different(percent, FIRST_BITS)) & (every <= most_different(percent, SKETCH_BITS))
            apart = (F.col("component") != F.col("other")) & ((F.col("other") == F.col("main")) | (F.col("a") < F.col("b")))
            # A pair that shares several bands is compared in the first of them only.
            first = F.element_at(F.array_intersect("bands", "met"), 1) == F.col("band")
            near = 100 * F.least("n", "m") >= percent * F.greatest("n", "m")
            pairs = left.withColumnRenamed("band", "own").join(
                right, (F.col("own") == F.col("band")) & apart & near & alike & first
            )
        else:
            pivots = placed.where("rep = low").select("band", F.col("rep").alias("a"), F.col("component").alias("other"))
            pairs = placed.join(pivots, "band").where("component <> other").withColumnRenamed("rep", "b")
        found = written(found.unionByName(_confirmed(pairs.select("a", "b").distinct(), held, sets, percent)))
    roots = components(found)
    placed = classes.select("digest", "rep").join(roots, classes["rep"] == roots["node"], "left")
    placed = placed.select("digest", F.coalesce("component", "rep").alias("component_id"))
    result = sketches.select("key", "n_shingles", "digest").join(placed, "digest", "left")
    own = F.coalesce("component_id", "key")
    return result.select(F.col("key").alias(key), "n_shingles", own.alias("component_id"), own.eqNullSafe(F.col("key")).alias("kept"))
