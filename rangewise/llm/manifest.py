"""A Merkle manifest of a dataset: one digest for all rows, and for each row a witness that it belongs.

Rows of a group form a tree in order, and the roots of the groups form the tree above them. Each
task appends a span of neighbouring nodes. An open subtree keeps the witnesses of the rows
below it, and whenever a run of siblings completes, all of them grow by those siblings. The roots
of these spans are appended in turn, and what they gain on their way up extends their rows'
witnesses, so no task sees more than a span.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from rangewise.llm.storage import written

WIDTH = 8  # siblings that are hashed together
DEPTH = 4  # levels that one task builds, so its span is WIDTH ** DEPTH nodes
WITNESS = "array<struct<before: string, after: string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row's fields in hex. Each is ``-`` if null, else its length in UTF-8 bytes, a colon and its text."""
    parts = [F.coalesce(F.concat(F.octet_length(f.cast("string")), F.lit(":"), f.cast("string")), F.lit("-")) for f in fields]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to with the siblings of its witness."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(witness: Column) -> Column:
    """SHA-256 of all siblings of a witness, from the leaf to the root and from left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda level: F.concat(level["before"], level["after"])), ""), 256)


class Subtrees:
    """Open runs of siblings by level, each node with the witnesses of the rows below it."""

    def __init__(self):
        self.runs: list[list[tuple[str, list[list[tuple[str, str]]]]]] = [[]]

    def append(self, digest: str, witnesses: list[list[tuple[str, str]]], level: int = 0) -> None:
        if level == len(self.runs):
            self.runs.append([])
        self.runs[level].append((digest, witnesses))
        if len(self.runs[level]) == WIDTH:
            self.complete(level)

    def complete(self, level: int) -> None:
        """Hash a run of siblings, which extends every witness below it, and append the result above."""
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, _ in run]
        for i, (_, witnesses) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1 :])
            for witness in witnesses:
                witness.append(siblings)
        self.append(sha256("".join(digests).encode()).hexdigest(), [w for _, ws in run for w in ws], level + 1)

    def root(self, depth: int | None) -> str:
        """Complete all open runs, up to a single node or, where other subtrees follow, to the given depth."""
        level = 0
        while level < depth if depth else level < len(self.runs) - 1 or len(self.runs[level]) > 1:
            if self.runs[level]:
                self.complete(level)
            level += 1
        return self.runs[level][0][0]


def grow(nodes: pa.Table, depth: int) -> tuple[pa.Table, str, list[list[tuple[str, str]]]]:
    """Append the nodes of one span in order; returns them with the span's root and their witnesses."""
    nodes = nodes.sort_by("place")
    tree, witnesses = Subtrees(), [[] for _ in range(len(nodes))]
    for digest, witness in zip(nodes["digest"].to_pylist(), witnesses):
        tree.append(digest, [witness])
    return nodes, tree.root(depth if nodes["total"][0].as_py() > WIDTH**depth else None), witnesses


def numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` in its ``part``, from 0, and the part's ``total``, without gathering a part in one task."""
    keys = ["part", *order]
    sorted_ = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("id", F.monotonically_increasing_id())
    sorted_ = written(sorted_.withColumn("slice", F.shiftright("id", 33)))
    whole = Window.partitionBy("part")
    before = whole.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sorted_.groupBy("part", "slice").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    sizes = written(
        sizes.select(
            F.col("part").alias("of"), F.col("slice").alias("in"), (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
            F.sum("n").over(whole).alias("total"),
        )
    )
    joined = sorted_.join(sizes, F.col("part").eqNullSafe(F.col("of")) & (F.col("slice") == F.col("in")))
    return joined.select(*rows.columns, (F.col("id") + F.col("shift")).alias("place"), "total")


def climb(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The nodes and, above them, the roots of their spans, up to a single root for each part."""

    span = WIDTH**depth

    def top(below: pa.Table) -> pa.Table:
        nodes, root, _ = grow(below, depth)
        first = nodes.slice(0, 1)
        total = -(-first["total"][0].as_py() // span)
        return pa.table({"part": first["part"], "place": pa.array([first["place"][0].as_py() // span]), "total": pa.array([total]), "digest": [root]})

    levels = [nodes]
    while levels[-1].agg(F.max("total")).first()[0] not in (None, 1):
        below = levels[-1].select("part", "place", "total", "digest")
        levels.append(written(below.groupBy("part", F.floor(F.col("place") / span)).applyInArrow(top, below.schema)))
    return levels


PLACING = ("part", "place", "total", "digest", "witness")  # columns that each level has of its own


def extend(below: pa.Table, above: pa.Table, depth: int) -> pa.Table:
    """The nodes of a span with their witnesses, which those of the span's root continue, and with its other columns."""
    nodes, _, witnesses = grow(below, depth)
    upper = [(level["before"], level["after"]) for level in above["witness"][0].as_py()]
    flat = [level for witness in witnesses for level in (*witness, *upper)]
    ends = np.cumsum([0, *(len(w) + len(upper) for w in witnesses)])
    siblings = pa.StructArray.from_arrays([pa.array([level[i] for level in flat], pa.string()) for i in (0, 1)], ["before", "after"])
    for name in above.column_names:
        if name not in PLACING:
            nodes = nodes.append_column(name, pa.repeat(above[name][0], len(nodes)))
    return nodes.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), siblings))


def descend(levels: list[DataFrame], roots: DataFrame, depth: int) -> DataFrame:
    """Hand the columns and witnesses of ``roots`` (by ``part`` and ``place``) down to the lowest nodes."""
    for nodes in reversed(levels[:-1]):
        given = [f for f in roots.schema.fields if f.name not in PLACING]
        schema = StructType([*nodes.schema.fields, *given, StructField("witness", DataType.fromDDL(WITNESS))])
        below = nodes.groupBy("part", F.floor(F.col("place") / WIDTH**depth))
        roots = below.cogroup(roots.groupBy("part", "place")).applyInArrow(lambda nodes, top: extend(nodes, top, depth), schema)
    return roots


def dataset_manifest(docs: DataFrame, fields: tuple[str, ...], part: str = "lang", key: str = "doc_id", carry: tuple[str, ...] = (), depth: int = DEPTH) -> DataFrame:
    """The root of all rows and each row's witness.

    The rows of each value of ``part`` ascend by ``key``, the parts by their UTF-8 bytes; nulls come
    first in both. While several nodes remain, every ``WIDTH`` consecutive ones become the SHA-256
    of their concatenated hex digests; the last run may be shorter.

    Returns one row per input row: the key, ``leaf`` (see ``row_digest``), ``subroot`` of its part,
    ``root``, ``witness`` (its siblings before and after it, level by level) and the columns of
    ``carry``. Repeated rows are leaves of their own, side by side. An empty table gives no rows.
    """
    leaves = docs.select(
        F.col(part).cast("string").alias("part"), F.col(key).alias("key"), row_digest(*[F.col(f) for f in fields]).alias("digest"),
        *[F.col(c).alias(f"carry_{i}") for i, c in enumerate(carry)],
    )
    levels = climb(numbered(written(leaves), ["key", "digest"]), depth)
    tops = levels[-1].select(F.lit(0).alias("part"), F.col("part").alias("name"), F.col("digest"))
    trunk = climb(numbered(tops, ["name"]), depth)
    none = F.array().cast(WITNESS).alias("witness")
    roots = descend(trunk, trunk[-1].select("part", "place", F.col("digest").alias("root"), none), depth)
    if len(trunk) == 1:  # there is a single part, whose root is that of all rows
        roots = trunk[0].select("name", "digest", F.col("digest").alias("root"), none)
    roots = written(roots.select(F.col("name").alias("part"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "root", "witness"))
    found = descend(levels, roots, depth)
    if len(levels) == 1:  # every part is a single row
        found = levels[0].join(roots.select(F.col("part").alias("name"), "subroot", "root", "witness"), F.col("part").eqNullSafe(F.col("name")))
    return found.select(
        F.col("key").alias(key), F.col("digest").alias("leaf"), "subroot", "root", "witness", *[F.col(f"carry_{i}").alias(c) for i, c in enumerate(carry)]
    )
