"""Rule-based daily market regimes and the statistics built on them.

All windows are partitioned by instrument and ordered by date, so each task holds at most one
instrument's daily history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangewise.functions.columns import pct_change
from rangewise.operators.stats import quantile_bins

REGIMES = ("Risk-Off", "Recovery", "Risk-On", "Correction", "Neutral")


def daily_regimes(daily: DataFrame, vol_window: int = 21) -> DataFrame:
    """Label each day from its VIX tercile and return sign; add rolling volatility terciles."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    frame = w.rowsBetween(-(vol_window - 1), 0)
    d = daily.select("symbol", "trade_date", "close", "vix_mean").withColumn(
        "ret", F.try_divide(F.col("close"), F.lag("close").over(w)) - 1
    )
    d = d.withColumn("vol21", F.when(F.count("ret").over(frame) == vol_window, F.stddev_samp("ret").over(frame)))
    d = quantile_bins(d, "vix_mean", ["symbol"], q=3, out="vix_tercile")
    d = quantile_bins(d, "vol21", ["symbol"], q=3, out="vol_tercile")
    t, r = F.col("vix_tercile"), F.col("ret")
    regime = (
        F.when((t == 3) & (r < 0), "Risk-Off").when((t == 3) & (r > 0), "Recovery")
        .when((t == 1) & (r > 0), "Risk-On").when((t == 1) & (r < 0), "Correction").otherwise("Neutral")
    )
    return d.select("symbol", "trade_date", "ret", "vix_tercile", regime.alias("regime"), "vol21", "vol_tercile")


def regime_weekly_ranges(regimes: DataFrame, weekly: DataFrame) -> DataFrame:
    """Range statistics per dominant (most frequent) daily regime of each ISO week."""
    d = regimes.withColumns({
        "iso_year": F.extract(F.lit("YEAROFWEEK"), F.col("trade_date")).cast("int"),
        "iso_week": F.weekofyear("trade_date"),
    })
    counts = d.groupBy("symbol", "iso_year", "iso_week", "regime").agg(F.count(F.lit(1)).alias("n"))
    dominant = counts.groupBy("symbol", "iso_year", "iso_week").agg(
        F.min_by("regime", F.struct(-F.col("n"), F.col("regime"))).alias("regime")
    )
    rows = dominant.join(weekly.select("symbol", "iso_year", "iso_week", "range_pct_close"), on=["symbol", "iso_year", "iso_week"])
    return rows.groupBy("symbol", "regime").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.avg("range_pct_close").alias("mean"),
        F.percentile("range_pct_close", 0.5).alias("median"), F.stddev_samp("range_pct_close").alias("std"),
    )


def regime_transitions(regimes: DataFrame) -> DataFrame:
    """P(regime | previous day's regime) per instrument."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    pairs = regimes.select("symbol", F.lag("regime").over(w).alias("from_regime"), F.col("regime").alias("to_regime")).filter(
        F.col("from_regime").isNotNull()
    )
    n = pairs.groupBy("symbol", "from_regime", "to_regime").agg(F.count(F.lit(1)).alias("n"))
    tot = Window.partitionBy("symbol", "from_regime")
    return n.withColumn("prob", F.col("n") / F.sum("n").over(tot))


def regime_run_lengths(regimes: DataFrame) -> DataFrame:
    """Runs of consecutive equal regimes: count, mean, median and max length per regime."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    changed = F.coalesce(F.col("regime") != F.lag("regime").over(w), F.lit(True)).cast("int")
    runs = regimes.withColumn("_chg", changed).withColumn(
        "_run", F.sum("_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).groupBy("symbol", "_run", "regime").agg(F.count(F.lit(1)).alias("len"))
    return runs.groupBy("symbol", "regime").agg(
        F.count(F.lit(1)).alias("n_runs"), F.avg("len").alias("mean_len"),
        F.percentile("len", 0.5).alias("median_len"), F.max("len").alias("max_len"),
    )


def regime_share_by_month(regimes: DataFrame) -> DataFrame:
    """Share of each month's trading days spent in each regime."""
    n = regimes.groupBy("symbol", F.trunc("trade_date", "month").alias("month"), "regime").agg(F.count(F.lit(1)).alias("n"))
    return n.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("symbol", "month")))


def cumulative_returns(daily: DataFrame) -> DataFrame:
    """Daily return % and the compounded return since the first day, skipping null returns."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    d = daily.select("symbol", "trade_date", pct_change("close", F.lag("close").over(w)).alias("r"))
    running = F.product(1 + F.col("r") / 100).over(w.rowsBetween(Window.unboundedPreceding, 0)) - 1
    return d.withColumn("cum", F.when(F.col("r").isNotNull(), running))
