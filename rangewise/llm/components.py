"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangewise.llm.storage import written


def _smallest(links: DataFrame) -> DataFrame:
    """Each node with the smallest of its neighbours and itself."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (columns ``a`` and ``b``) can reach.

    Returns ``node`` and ``component`` for every node that occurs in a link. Each round hangs the
    larger neighbours of a node, then the smaller ones, on the smallest neighbour; the links become
    stars after a number of rounds that grows with the logarithm of the longest chain. Direction,
    repeats, nulls and links of a node to itself make no difference. Every round is written to the
    shared folder.
    """
    ends = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, ends(links)
    while now != before and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        links = written(links)
        hung = links.join(_smallest(links), "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link")
        )
        links = written(hung.select("link.*").where("a <> b").distinct())
        before, now = now, ends(links)
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
