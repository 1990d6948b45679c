"""Augmented Dickey-Fuller test of many series at once.

The changes of a series are regressed on a constant, its last level and earlier changes. The
regression needs only sums of products of lagged values, which are gathered per series in one pass;
every number of lags is then a part of the same matrix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rangewise.operators.moments import Moments, moments

# Published response surfaces for one series and a constant. Critical values (MacKinnon 2010) are
# polynomials in 1 / rows; the p-value (MacKinnon 1994) is the normal probability of a polynomial in
# the statistic, with one polynomial up to TURN and another above it.
CRITICAL = {
    "1%": (-3.43035, -6.5393, -16.786, -79.433),
    "5%": (-2.86154, -2.8903, -4.234, -40.040),
    "10%": (-2.56677, -1.5384, -2.809, 0.0),
}
BELOW_TURN = (2.1659, 1.4412, 0.038269)
ABOVE_TURN = (1.7339, 0.93202, -0.12745, -0.010368)
TURN, LEAST, GREATEST = -1.61, -18.83, 2.74


def p_value(statistic: float) -> float:
    """Probability of a statistic at most this large if the series has a unit root."""
    if statistic <= LEAST or statistic > GREATEST:
        return float(statistic > GREATEST)
    surface = BELOW_TURN if statistic <= TURN else ABOVE_TURN
    return 0.5 * math.erfc(-np.polynomial.polynomial.polyval(statistic, surface) / math.sqrt(2))


def unit_root_statistic(sums: Moments, lags: int) -> tuple[float, float] | None:
    """t-value of the last level and AIC. Columns: change, last level, earlier changes. None if it can't be estimated."""
    x = list(range(1, 2 + lags))
    free = sums.n - len(x) - 1
    matrix = sums.products[np.ix_(x, x)]
    scale = np.sqrt(np.diag(matrix))
    if free <= 0 or not (scale > 0).all() or np.linalg.matrix_rank(matrix / np.outer(scale, scale)) < len(x):
        return None
    coefficients, intercept = sums.fit(x, 0)
    error = sums.squared_error(x, 0, coefficients, intercept)
    if error <= 0:
        return None
    variance = np.linalg.inv(matrix / np.outer(scale, scale))[0, 0] / scale[0] ** 2
    return coefficients[0] / math.sqrt(error / free * variance), sums.n * math.log(error / sums.n) + 2 * (len(x) + 1)


def unit_root_test(series: DataFrame, by: list[str], order: str, value: str, lags: int = 12, level: float = 0.05) -> DataFrame:
    """Test every series (``by``) for a unit root; nulls of ``value`` are left out.

    Up to ``lags`` earlier changes enter the regression, as many as give the lowest AIC. All are
    compared on the same rows, those with ``lags`` earlier changes. Returns ``by``, ``n_rows``,
    ``lags``, ``statistic``, ``p_value``, the critical values and ``stationary`` (p-value at most
    ``level``). A series that is too short or doesn't vary gets nulls.
    """
    timeline = Window.partitionBy(*by).orderBy(order)
    rows = series.where(F.col(value).isNotNull() & ~F.isnan(value)).select(*by, order, F.col(value).cast("double").alias("level"))
    rows = rows.withColumn("before", F.lag("level").over(timeline)).withColumn("change_0", F.col("level") - F.col("before"))
    rows = rows.withColumns({f"change_{i}": F.lag("change_0", i).over(timeline) for i in range(1, lags + 1)})
    columns = ["change_0", "before", *(f"change_{i}" for i in range(1, lags + 1))]
    critical = [f"critical_{name[:-1]}" for name in CRITICAL]
    given = "n_rows bigint, lags int, statistic double, p_value double, " + "".join(f"{c} double, " for c in critical) + "stationary boolean"
    sums = moments(rows, by, columns)
    schema = StructType([*(sums.schema[c] for c in by), *DataType.fromDDL(given).fields])

    def test(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for row in batch.to_dict("records"):
                parts = Moments.from_row(row)
                fits = [(fit[1], k, fit[0]) for k in range(lags + 1) if (fit := unit_root_statistic(parts, k))]
                key = [row[c] for c in by]
                if not fits:
                    found.append([*key, parts.n, *[None] * (4 + len(critical))])
                    continue
                _, chosen, statistic = min(fits)
                limits = [np.polynomial.polynomial.polyval(1 / parts.n, surface) for surface in CRITICAL.values()]
                p = p_value(statistic)
                found.append([*key, parts.n, chosen, statistic, p, *limits, p <= level])
            yield pd.DataFrame(found, columns=schema.names).astype({"lags": "Int32", "stationary": "boolean"})

    tested = sums.mapInPandas(test, schema)
    # Series without enough rows for a single regression are listed too.
    return series.select(*by).distinct().join(tested, by, "left").fillna({"n_rows": 0})
