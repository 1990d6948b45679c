"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors of cosine ``c`` or more lie within a squared distance of ``2 - 2c``. Rotated and split
into blocks, at least one block must keep its proportional share of that budget. Each block is
joined by range on strips of its first coordinate, as wide as the block's radius, so close vectors
lie in the same or in neighbouring strips. The union of the candidates is verified with the full
vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangewise.llm.components import components
from rangewise.llm.storage import written

BLOCKS = 4
TILE = 4096  # vectors on each side of a comparison
SLACK = 1e-9


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every process."""
    return np.linalg.qr(np.random.default_rng(size).normal(size=(size, size)))[0]


def block_bounds(size: int) -> np.ndarray:
    return np.linspace(0, size, min(BLOCKS, size) + 1).astype(int)


def _rotated(threshold: float):
    """Rotated unit vectors with the strip of each block; vectors that can't link are left out."""

    def run(batches):
        for batch in batches:
            keys, groups, rows, strips = [], [], [], []
            for key, group, values in zip(batch.column("key").to_pylist(), batch.column("label").to_pylist(), batch.column("vector")):
                vector = values.values.to_numpy(zero_copy_only=False).astype(float) if values.is_valid else np.zeros(0)
                with np.errstate(over="ignore", invalid="ignore"):
                    largest = np.abs(vector).max(initial=0.0)
                if group is None or not 0 < largest < np.inf:
                    continue
                vector = vector / largest  # so that squares neither overflow nor vanish
                turned = vector / np.sqrt((vector * vector).sum()) @ rotation(len(vector))
                bounds = block_bounds(len(vector))
                radius = np.sqrt((2 - 2 * threshold) * np.diff(bounds) / len(vector)) + SLACK
                keys.append(key)
                groups.append(group)
                rows.append(turned.tobytes())
                strips.append(np.floor(turned[bounds[:-1]] / radius).astype(np.int32).tolist())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys, batch.schema.field("key").type), pa.array(groups, batch.schema.field("label").type),
                    pa.array(rows, pa.binary()), pa.array(strips, pa.list_(pa.int32())),
                ],
                names=["key", "label", "vector", "strips"],
            )

    return run


def local_roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest of the numbers 0 ... n - 1 that each one reaches by the links between ``a`` and ``b``."""
    roots = np.arange(n)
    while True:
        least = np.minimum(roots[a], roots[b])
        new = roots.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == roots).all():
            return roots
        roots = new


def _compare(threshold: float):
    """Links of one task: for each linked vector the number of its links here and one it is connected with."""

    def run(task: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, size = task[1].as_py(), task[2].as_py() // 8
        keys = table.column("key").to_numpy()
        order = np.argsort(keys, kind="stable")
        role = table.column("role").to_numpy()[order]
        keys = keys[order]
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist()), float).reshape(-1, size)[order]
        bounds = block_bounds(size)
        budget = (2 - 2 * threshold) * np.diff(bounds) / size + SLACK
        left, right = np.flatnonzero(role & 1), np.flatnonzero(role & 2)
        part = vectors[:, bounds[block] : bounds[block + 1]]
        norms = (part * part).sum(1)
        found = []
        for at in range(0, len(left), 512):
            own = left[at : at + 512]
            apart = norms[own][:, None] + norms[right][None, :] - 2 * part[own] @ part[right].T
            i, j = np.nonzero(apart <= budget[block] + SLACK)
            a, b = own[i], right[j]
            # Vectors of the same strip meet from both sides; those of the strip before only visit.
            once = (keys[a] < keys[b]) | ((role[b] & 4 > 0) & (keys[a] != keys[b]))
            a, b = a[once], b[once]
            for start in range(0, len(a), 100_000):
                x, y = a[start : start + 100_000], b[start : start + 100_000]
                squares = (vectors[x] - vectors[y]) ** 2
                near = np.add.reduceat(squares, bounds[:-1], axis=1) <= budget
                # A pair belongs to the first block that finds it, so it counts once.
                linked = near[:, block] & ~near[:, :block].any(1) & ((vectors[x] * vectors[y]).sum(1) >= threshold)
                found.append((x[linked], y[linked]))
        a, b = (np.concatenate([f[i] for f in found] or [np.zeros(0, int)]) for i in (0, 1))
        links = np.bincount(a, minlength=len(keys)) + np.bincount(b, minlength=len(keys))
        some = np.flatnonzero(links)
        roots = local_roots(a, b, len(keys))
        return pa.table({"a": keys[some], "b": keys[roots[some]], "links": links[some].astype(np.int64)})

    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.93, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of equal label whose cosine, in double precision, is at least ``threshold``.

    Returns one row per input row: the key (a whole number, unique), ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest key reachable by links, its own included) and
    ``kept`` (whether that is its own key). Null labels, null or zero vectors and those with a null
    or non-finite component link with nothing, nor do vectors of different lengths. Other columns
    are left out.
    """
    rows = vectors.select(vectors[key].cast("long").alias("key"), vectors[label].alias("label"), vectors[vector].cast("array<double>").alias("vector"))
    kind = rows.schema["label"].dataType.simpleString()
    schema = f"key long, label {kind}, vector binary, strips array<int>"
    whole = rows.where("key is not null and not exists(vector, x -> x is null)")
    turned = written(whole.mapInArrow(_rotated(threshold), schema))
    homes = turned.select("key", "label", F.length("vector").alias("size"), F.posexplode("strips").alias("block", "strip"))
    cell = ["label", "block", "size", "strip"]
    visits = homes.withColumn("strip", F.col("strip") + 1)
    # Role 1: compares itself; 2: is compared with; 4: comes from the strip before.
    entries = homes.withColumn("role", F.lit(3)).unionByName(visits.withColumn("role", F.lit(6)))
    # Large cells are dealt into parts, and every two parts meet in a task of their own.
    parts = entries.groupBy(cell).agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"), F.count_if(F.col("role") == 3).alias("own"))
    placed = entries.join(parts.where("own > 0").drop("own"), cell).withColumn("part", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    comes = F.transform(others, lambda o: F.struct(o.alias("x"), F.col("part").alias("y"), F.when((F.col("role") == 3) & (o != F.col("part")), 2).otherwise(F.col("role")).alias("role")))
    goes = F.transform(F.filter(others, lambda o: (F.col("role") == 3) & (o != F.col("part"))), lambda o: F.struct(F.col("part").alias("x"), o.alias("y"), F.lit(1).alias("role")))
    tasks = placed.select("key", *cell, F.explode(F.concat(comes, goes)).alias("task")).select("key", *cell, "task.*")
    sent = tasks.join(turned.select("key", "vector"), "key")
    links = written(sent.groupBy("label", "block", "size", "strip", "x", "y").applyInArrow(_compare(threshold), "a long, b long, links long"))
    counts = links.groupBy(F.col("a").alias("key")).agg(F.sum("links").alias("n_links"))
    roots = components(links.select("a", "b"))
    result = rows.select("key").join(counts, "key", "left").join(roots.withColumnRenamed("node", "key"), "key", "left")
    own = F.coalesce("component", "key")
    return result.select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), own.alias("component_id"), own.eqNullSafe(F.col("key")).alias("kept"))
