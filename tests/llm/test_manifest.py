"""The Merkle manifest against a tree built in plain Python. All rows are made up for the tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from rangewise.llm import manifest

FIELDS = ("doc_id", "lang", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """Root of a list of nodes, and the siblings of each from the lowest level up."""
    siblings, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in below[i]:
                    siblings[leaf].append("".join(nodes[j] for j in run if j != i))
        nodes, below = [digest(*(nodes[j] for j in run)) for run in runs], [sum((below[j] for j in run), []) for run in runs]
    return nodes[0], siblings


def plain_manifest(rows):
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    langs = sorted({r[1] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    parts = [sorted((r[0] is not None, r[0] or 0, digest(*map(field, r))) for r in rows if r[1] == lang) for lang in langs]
    trees = [plain_tree([leaf for *_, leaf in part]) for part in parts]
    root, above = plain_tree([tree[0] for tree in trees])
    return sorted(
        (leaf, subroot, root, digest(*own, *upper))
        for part, (subroot, siblings), upper in zip(parts, trees, above)
        for (*_, leaf), own in zip(part, siblings)
    )


@pytest.mark.parametrize("n, langs", [(1, ["x"]), (9, ["x", None]), (700, ["x", "é", None]), (20, [str(i) for i in range(20)])])
def test_roots_and_witnesses(spark, n, langs):
    rows = [(None if i == 5 else i, langs[i % len(langs)] if i < 80 else langs[0], None if i % 7 == 1 else f"text {i} é") for i in range(n)]
    rows += rows[-1:] if n == 700 else []  # a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").repartition(3)
    found = manifest.dataset_manifest(docs.withColumn("part", F.lit("clash")), FIELDS, carry=("part",), depth=2)
    found = found.withColumns({"proof": manifest.proof_digest(F.col("witness")), "folded": manifest.folded_root(F.col("leaf"), F.col("witness"))})
    found = found.collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == plain_manifest(rows)
    assert all(r["folded"] == r["root"] and r["part"] == "clash" for r in found)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest.dataset_manifest(docs, FIELDS).count() == 0
