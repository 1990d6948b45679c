"""Counts, means and centred products of columns per group, from one pass over the data.

They are all that a least-squares fit needs, and those of several groups add up, so models on any
union of groups (such as all folds but one) come from the same pass. Each batch is centred on its
own means before the parts are merged, which keeps digits that sums of raw products would lose.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType


@dataclass(frozen=True)
class Moments:
    """Number of rows, mean of each column, and sums of products of the deviations from the means."""

    n: int
    mean: np.ndarray
    products: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray) -> Moments:
        mean = values.mean(0)
        return cls(len(values), mean, (values - mean).T @ (values - mean))

    @classmethod
    def from_row(cls, row) -> Moments:
        size = len(row["mean"])
        return cls(int(row["n"]), np.array(row["mean"], float), np.array(row["products"], float).reshape(size, size))

    def __add__(self, other: Moments) -> Moments:
        n = self.n + other.n
        apart = other.mean - self.mean
        return Moments(n, self.mean + apart * other.n / n, self.products + other.products + np.outer(apart, apart) * self.n * other.n / n)

    def fit(self, x: list[int], y: int, penalty: float = 0.0) -> tuple[np.ndarray, float]:
        """Coefficients and intercept of column ``y`` on columns ``x``, by least squares.

        ``penalty`` is a ridge on standardised coefficients, as a share of the number of rows.
        Columns that don't vary get 0; among collinear ones the shortest solution is taken.
        """
        scale = np.sqrt(np.diag(self.products)[x] / self.n)
        scale = np.where(scale > 0, scale, np.inf)
        a = self.products[np.ix_(x, x)] / np.outer(scale, scale) / self.n + penalty * np.eye(len(x))
        b = self.products[x, y] / scale / self.n
        coefficients = np.linalg.pinv(a, rcond=1e-12, hermitian=True) @ b / scale
        return coefficients, float(self.mean[y] - coefficients @ self.mean[x])

    def squared_error(self, x: list[int], y: int, coefficients: np.ndarray, intercept: float) -> float:
        """Sum of squared errors of a linear model on the rows of these moments."""
        bias = self.mean[y] - intercept - coefficients @ self.mean[x]
        spread = self.products[y, y] - 2 * coefficients @ self.products[x, y] + coefficients @ self.products[np.ix_(x, x)] @ coefficients
        return float(max(spread, 0.0) + self.n * bias**2)


def moments(rows: DataFrame, by: list[str], columns: list[str]) -> DataFrame:
    """``n``, ``mean`` and ``products`` (row by row) of ``columns`` per group. Rows with a null or NaN in them are left out.

    Every batch sends one small row per group, so the shuffle doesn't grow with the rows of a group.
    """
    rows = rows.select(*by, *columns).dropna(subset=columns)
    schema = StructType([*(rows.schema[c] for c in by), *DataType.fromDDL("n bigint, mean array<double>, products array<double>").fields])

    def row(key: tuple, part: Moments) -> tuple:
        return (*key, part.n, part.mean.tolist(), part.products.ravel().tolist())

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                frame = batch.to_pandas()
                values = frame[columns].to_numpy(float)
                groups = frame.groupby(by, dropna=False, sort=False).indices.items()
                found = [row(key if isinstance(key, tuple) else (key,), Moments.of(values[at])) for key, at in groups]
                yield from pa.Table.from_pandas(pd.DataFrame(found, columns=schema.names), preserve_index=False).to_batches()

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([row(key, reduce(Moments.__add__, map(Moments.from_row, parts.to_dict("records"))))], columns=schema.names)

    return rows.mapInArrow(measure, schema).groupBy(*by).applyInPandas(merge, schema)
