"""Regime clusters of weekly windows: profiles, names, outlier contrasts, trading signals,
strategy returns, principal components and fitted clusterings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangewise.functions.columns import pct_change
from rangewise.operators.neighbours import distributed_rank

KEYS = ["symbol", "week_num", "mon_date"]


def next_return(windows: DataFrame) -> DataFrame:
    """next_ret: next Monday's first-hour close over this one, in percent, within (symbol, week_num)."""
    w = Window.partitionBy("symbol", "week_num").orderBy("mon_date")
    return windows.withColumn("next_ret", pct_change(F.lead("mon_1h_close").over(w), "mon_1h_close"))


def holdout_split(features: DataFrame, share: float = 0.8) -> DataFrame:
    """Time split per horizon: test after the ``share`` quantile (lower order statistic) of the
    distinct Mondays, and a gap of one horizon before the cutoff. The distinct-Monday list per
    horizon is bounded by the calendar, not by the number of instruments."""
    dates = features.select("week_num", "mon_date").distinct().groupBy("week_num").agg(
        F.sort_array(F.collect_list("mon_date")).alias("_d"))
    cutoff = dates.select("week_num", F.element_at("_d", (F.floor((F.size("_d") - 1) * share) + 1).cast("int")).alias("cutoff"))
    j = features.select(*KEYS).join(cutoff, on="week_num")
    gap_start = F.date_sub("cutoff", (F.col("week_num") * 7).cast("int"))
    split = F.when(F.col("mon_date") > F.col("cutoff"), "test").when(F.col("mon_date") > gap_start, "gap").otherwise("train")
    return j.select(*KEYS, split.alias("split"))


def cluster_profiles(labelled: DataFrame, label: str = "bin") -> DataFrame:
    """Size, feature means and next-week return statistics per cluster label."""
    return labelled.groupBy(label).agg(
        F.count(F.lit(1)).alias("size"), F.avg("mon_1h_close").alias("mean_close"), F.avg("vix_mon_close").alias("mean_vix"),
        F.avg("total_range").alias("mean_range"), F.avg("next_ret").alias("ret_mean"), F.stddev_samp("next_ret").alias("ret_std"),
        F.min("next_ret").alias("ret_min"), F.max("next_ret").alias("ret_max"), F.count("next_ret").alias("ret_n"),
    )


def describe_regimes(profiles: DataFrame, labelled: DataFrame, label: str = "bin", bias_band: float = 0.5) -> DataFrame:
    """Name clusters by VIX and range level against all windows and by return sign."""
    overall = labelled.agg(F.avg("vix_mon_close").alias("_vix"), F.avg("total_range").alias("_rng")).withColumn("_k", F.lit(1))
    p = profiles.withColumn("_k", F.lit(1)).join(F.broadcast(overall), on="_k")
    vix = F.when(F.col("mean_vix") > F.col("_vix"), "High VIX").otherwise("Low VIX")
    rng = F.when(F.col("mean_range") > F.col("_rng"), "Wide").otherwise("Narrow")
    bias = F.when(F.col("ret_mean") > bias_band, "Bullish").when(F.col("ret_mean") < -bias_band, "Bearish").otherwise("Neutral")
    return p.select(label, vix.alias("vix_level"), rng.alias("range_level"), bias.alias("bias")).withColumn(
        "name", F.concat_ws(" ", "vix_level", "range_level", "bias"))


def anomaly_contrast(rows: DataFrame, flags: DataFrame, features: list[str]) -> DataFrame:
    """Feature means of flagged windows against the rest, with the percentage difference."""
    j = rows.join(flags.select(*KEYS, "flag"), on=KEYS, how="inner")
    long = j.select("week_num", "flag", F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v")) for c in features
    ])).alias("e")).select("week_num", "flag", "e.*")
    g = long.groupBy("week_num", "feature").agg(
        F.avg(F.when(F.col("flag") == -1, F.col("v"))).alias("mean_flagged"),
        F.avg(F.when(F.col("flag") == 1, F.col("v"))).alias("mean_other"))
    return g.withColumn("diff_pct", F.when(F.col("mean_other") != 0, pct_change("mean_flagged", "mean_other")))


def regime_signals(labelled: DataFrame, split: DataFrame, flags: DataFrame | None = None, label: str = "bin") -> DataFrame:
    """Buy, Sell or Hold per cluster from the mean next return of its training rows; caution on flagged outliers."""
    train = labelled.join(split.filter(F.col("split") == "train").select(*KEYS), on=KEYS)
    means = train.groupBy(label).agg(F.avg("next_ret").alias("_m"))
    sig = F.when(F.col("_m") > 0, "Buy").when(F.col("_m") < 0, "Sell").otherwise("Hold")
    signals = means.select(F.col(label).alias("_lab"), sig.alias("signal"))
    j = labelled.join(signals, labelled[label].eqNullSafe(signals["_lab"]), "left").drop("_lab")
    j = j.withColumn("flag", F.lit(1)) if flags is None else j.join(flags.select(*KEYS, "flag"), on=KEYS, how="left")
    return j.select("symbol", "mon_date", label, F.coalesce("signal", F.lit("Hold")).alias("signal"),
                    F.coalesce(F.col("flag") == -1, F.lit(False)).alias("caution"), "next_ret")


def position_returns(signals: DataFrame) -> DataFrame:
    """Hold position 1 after Buy and 0 after Sell (Hold keeps it, starting at 0); earn position x next return."""
    w = Window.partitionBy("symbol").orderBy("mon_date").rowsBetween(Window.unboundedPreceding, 0)
    set_to = F.when(F.col("signal") == "Buy", 1).when(F.col("signal") == "Sell", 0)
    pos = F.coalesce(F.last(set_to, ignorenulls=True).over(w), F.lit(0)).cast("int")
    out = signals.withColumn("position", pos)
    return out.select("symbol", "mon_date", "position", (F.col("position") * F.col("next_ret")).alias("strat_ret"), "next_ret")


def performance_summary(returns: DataFrame, periods: int = 52) -> DataFrame:
    """Total and annualised return, volatility and Sharpe ratio of strategy and market returns."""
    long = returns.select("symbol", F.explode(F.array(
        F.struct(F.lit("strategy").alias("series"), F.col("strat_ret").alias("r")),
        F.struct(F.lit("market").alias("series"), F.col("next_ret").alias("r")),
    )).alias("e")).select("symbol", "e.*").filter(F.col("r").isNotNull())
    g = long.groupBy("symbol", "series").agg(
        F.count(F.lit(1)).alias("n"), (F.product(1 + F.col("r") / 100) - 1).alias("total"),
        (F.stddev_samp(F.col("r") / 100) * math.sqrt(periods)).alias("volatility"))
    annual = F.pow(1 + F.col("total"), F.lit(float(periods)) / F.col("n")) - 1
    return g.withColumn("annual", annual).withColumn(
        "sharpe", F.when(F.col("volatility") == 0, F.lit(0.0)).otherwise(F.try_divide("annual", "volatility"))
    ).select("symbol", "series", "n", "total", "annual", "volatility", "sharpe")


def standardise_columns(df: DataFrame, cols: list[str], by: str) -> DataFrame:
    """Replace ``cols`` by their z-scores per ``by`` (population std; zero std gives 0)."""
    stats = df.groupBy(by).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    j = df.join(stats, on=by)
    z: dict[str, Column] = {
        c: F.when(F.col(f"_s_{c}") > 0, (F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}")).otherwise(F.lit(0.0)) for c in cols
    }
    return j.withColumns(z).drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def confusion(rows: DataFrame, by: str, classes: list[str]) -> DataFrame:
    """Count of every pair of ``actual`` and ``predicted`` class per ``by``, and its share of the actual class.

    Pairs that never occur have n 0; the share is null where no row has that actual class.
    """
    names = F.array(*map(F.lit, classes))
    pairs = rows.select(by).distinct().withColumn("actual", F.explode(names)).withColumn("predicted", F.explode(names))
    counts = rows.groupBy(by, "actual", "predicted").agg(F.count(F.lit(1)).alias("_n"))
    totals = rows.groupBy(by, "actual").agg(F.count(F.lit(1)).alias("_all"))
    return pairs.join(counts, on=[by, "actual", "predicted"], how="left").join(totals, on=[by, "actual"], how="left").select(
        by, "actual", "predicted", F.coalesce("_n", F.lit(0)).alias("n"), (F.coalesce("_n", F.lit(0)) / F.col("_all")).alias("share"))


def random_split(rows: DataFrame, by: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark exactly ``test_share`` (rounded up) of each group's rows as test rows, chosen by a seeded hash.

    The choice depends on the rows and the seed only, not on their order.
    """
    keyed = rows.withColumn("_draw", F.xxhash64(F.lit(seed), *rows.columns))
    ranked = distributed_rank(keyed, by, ["_draw", *[c for c in rows.columns if c != by]])
    sizes = rows.groupBy(by).agg(F.ceil(F.count(F.lit(1)) * F.lit(test_share)).alias("_test"))
    return ranked.join(sizes, on=by).select(*rows.columns, F.when(F.col("rank") <= F.col("_test"), "test").otherwise("train").alias("split"))
