"""Hourly modelling series: the forecasting input table and autocorrelation of returns.

Both are computed with windows partitioned by instrument and ordered by hour. An instrument's
hourly series is bounded by its calendar (at most 24 rows a day), not by the size of the data,
so each partition stays small however many instruments are added.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from rangewise.functions.columns import pct_change


def forecast_inputs(grid: DataFrame) -> DataFrame:
    """(symbol, hour, log_close, ret_pct, vix_chg_pct, hour_of_day, weekday) from the hourly grid.

    Changes are percentages against the previous grid hour of the same instrument; the first hour
    of an instrument has null changes. ``weekday`` counts Monday as 0.
    """
    w = Window.partitionBy("symbol").orderBy("hour")
    close = F.col("close")
    return grid.select(
        "symbol",
        "hour",
        F.when(close > 0, F.ln(close)).alias("log_close"),
        pct_change("close", F.lag("close").over(w)).alias("ret_pct"),
        pct_change("vix_close", F.lag("vix_close").over(w)).alias("vix_chg_pct"),
        F.hour("hour").cast("int").alias("hour_of_day"),
        F.weekday("hour").cast("int").alias("weekday"),
    )


def durbin_levinson(acf: list[float | None]) -> list[float | None]:
    """Partial autocorrelations from autocorrelations r(1..K) by the Durbin-Levinson recursion.

    The recursion stops (nulls from there on) at the first missing r(k) or a zero denominator.
    """
    out: list[float | None] = [None] * len(acf)
    phi: list[float] = []
    for k, rk in enumerate(acf, start=1):
        if rk is None or not np.isfinite(rk):
            break
        if k == 1:
            new = [float(rk)]
        else:
            num = rk - sum(phi[j] * acf[k - 2 - j] for j in range(k - 1))
            den = 1.0 - sum(phi[j] * acf[j] for j in range(k - 1))
            if den == 0:
                break
            kk = num / den
            new = [phi[j] - kk * phi[k - 2 - j] for j in range(k - 1)] + [kk]
        phi = new
        out[k - 1] = float(phi[-1])
    return out


@pandas_udf(T.ArrayType(T.DoubleType()))
def _pacf(acfs: pd.Series) -> pd.Series:
    def one(a):
        vals = [None if (v is None or (isinstance(v, float) and np.isnan(v))) else float(v) for v in a]
        return durbin_levinson(vals)

    return acfs.map(one)


def autocorrelation(inputs: DataFrame, value: str = "ret_pct", max_lag: int = 24) -> DataFrame:
    """(symbol, lag, acf, pacf) for lags 1..``max_lag`` of the non-null ``value`` series.

    acf(k) = sum_t (x_t - m)(x_{t+k} - m) / sum_t (x_t - m)^2 over the series ordered by hour,
    null when the series has no more than k values. All lagged products come from one sorted
    pass per instrument (lag windows) and one aggregation; no self-join is needed.
    """
    series = inputs.filter(F.col(value).isNotNull() & ~F.isnan(value)).select("symbol", "hour", F.col(value).alias("x"))
    whole = Window.partitionBy("symbol")
    ordered = Window.partitionBy("symbol").orderBy("hour")
    centred = series.withColumn("d", F.col("x") - F.avg("x").over(whole))
    lagged = centred.select("symbol", "d", *[F.lag("d", k).over(ordered).alias(f"l{k}") for k in range(1, max_lag + 1)])
    sums = lagged.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("d") * F.col("d")).alias("den"),
        *[F.sum(F.col("d") * F.col(f"l{k}")).alias(f"s{k}") for k in range(1, max_lag + 1)],
    )
    acf = [F.when((F.col("n") > k) & (F.col("den") != 0), F.col(f"s{k}") / F.col("den")) for k in range(1, max_lag + 1)]
    per_symbol = sums.select("symbol", F.array(*acf).alias("acf")).withColumn("pacf", _pacf("acf"))
    return per_symbol.select(
        "symbol", F.posexplode(F.arrays_zip("acf", "pacf")).alias("pos", "v")
    ).select("symbol", (F.col("pos") + 1).cast("int").alias("lag"), F.col("v.acf").alias("acf"), F.col("v.pacf").alias("pacf"))
