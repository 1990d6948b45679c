"""Isolation forest: rows that random cuts set apart after a few steps are anomalous.

Each tree grows on a small random sample, so the forest has a fixed size, whatever the number of
rows. It is grown where the session runs and sent to the tasks that score the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

TREES = 100
SAMPLE = 256  # rows of a tree


def path_length(n: np.ndarray | float) -> np.ndarray:
    """Mean steps of an unsuccessful search in a binary tree of ``n`` rows."""
    n = np.asarray(n, float)
    steps = 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1)
    return np.where(n > 2, steps, np.where(n == 2, 1.0, 0.0))


@dataclass
class Tree:
    """Nodes as arrays. A leaf points to itself and holds the depth at which its rows are set apart."""

    column: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    depth: np.ndarray
    height: int

    def depths(self, points: np.ndarray) -> np.ndarray:
        at = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.height):
            at = self.below[at, (points[rows, self.column[at]] >= self.cut[at]).astype(int)]
        return self.depth[at]


def grow_tree(sample: np.ndarray, draw: np.random.Generator) -> Tree:
    """Cut a sample at random places of random columns until rows are alone or the mean depth is reached."""
    height = max(1, math.ceil(math.log2(max(len(sample), 2))))
    column, cut, below, depth = [], [], [], []

    def node(points: np.ndarray, level: int) -> int:
        number = len(column)
        column.append(0), cut.append(0.0), below.append([number, number]), depth.append(level + float(path_length(len(points))))
        low, high = (points.min(0), points.max(0)) if len(points) else (np.zeros(1), np.zeros(1))
        varying = np.flatnonzero(high > low)
        if level < height and len(varying):
            column[number] = int(draw.choice(varying))
            cut[number] = draw.uniform(np.nextafter(low[column[number]], np.inf), high[column[number]])
            left = points[:, column[number]] < cut[number]
            below[number] = [node(points[left], level + 1), node(points[~left], level + 1)]
        return number

    node(sample, 0)
    return Tree(np.array(column), np.array(cut), np.array(below), np.array(depth), height)


def grow_forest(points: DataFrame, features: list[str], trees: int = TREES, sample: int = SAMPLE, seed: int = 42) -> list[Tree]:
    """Trees on samples of a bounded random choice of rows (``trees`` times ``sample``); rows with a null are left out."""
    rows = points.select(*[F.col(f).cast("double").alias(f) for f in features]).dropna()
    # The order by hash is the same in every run and uses all rows.
    chosen = rows.orderBy(F.xxhash64(*features, F.lit(seed)), *features).limit(trees * sample).toPandas().to_numpy()
    draw = np.random.default_rng(seed)
    draw.shuffle(chosen)
    size = min(sample, len(chosen))
    return [grow_tree(chosen[draw.choice(len(chosen), size, replace=False)], draw) for _ in range(trees if size else 0)]


def isolation_scores(points: DataFrame, features: list[str], forest: list[Tree], sample: int = SAMPLE) -> DataFrame:
    """Add ``isolation``, from near 0 for ordinary rows to 1 for those set apart at once; null if a feature is null."""
    schema = StructType([*points.schema.fields, StructField("isolation", DoubleType())])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch[features].to_numpy(float)
            known = ~np.isnan(values).any(1)
            batch["isolation"] = np.nan
            if forest and known.any():
                depth = np.mean([tree.depths(values[known]) for tree in forest], 0)
                batch.loc[known, "isolation"] = 2.0 ** (-depth / float(path_length(sample)))
            yield batch

    return points.mapInPandas(score, schema).withColumn("isolation", F.when(~F.isnan("isolation"), F.col("isolation")))


def flag_anomalies(scored: DataFrame, by: str, share: float = 0.05) -> DataFrame:
    """Add ``flag`` (-1 for the ``share`` of rows with the highest isolation in their group, else 1) and
    ``score``, the isolation scaled so that 0 is the most anomalous row and 1 the most ordinary."""
    limits = scored.groupBy(by).agg(
        F.percentile("isolation", 1 - share).alias("limit"), F.min("isolation").alias("least"), F.max("isolation").alias("most")
    )
    joined = scored.join(limits, by)
    flag = F.when(F.col("isolation") > F.col("limit"), -1).when(F.col("isolation").isNotNull(), 1)
    scaled = F.coalesce(F.try_divide(F.col("most") - F.col("isolation"), F.col("most") - F.col("least")), F.when(F.col("isolation").isNotNull(), 1.0))
    return joined.withColumns({"flag": flag, "score": scaled}).drop("limit", "least", "most")
