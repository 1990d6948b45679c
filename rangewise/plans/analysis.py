"""Queries that study the expiry windows and daily bars: range statistics, features, labels,
regimes, bands and their evaluation. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.operators import bands, daily, features, regimes, stats
from rangewise.operators.windows import WINDOW_COLUMNS
from rangewise.plans.inputs import Inputs


def _metrics(i: Inputs) -> DataFrame:
    return stats.weekly_range_metrics(i.windows)


def _daily(i: Inputs) -> DataFrame:
    return daily.daily_bars(i.price, i.vix, i.instruments)


def _weekly(i: Inputs) -> DataFrame:
    return daily.weekly_bars(i.price, i.vix, i.instruments)


def _bands(i: Inputs) -> DataFrame:
    return bands.band_reliability(i.windows)


# ---------------------------------------------------------------- range statistics


def weekly_range_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, upside and downside move of each window."""
    return _metrics(Inputs(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every numeric window column per horizon."""
    return stats.column_profile(Inputs(spark, data_dir).windows)


def range_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of range, upside and downside per instrument and horizon."""
    return stats.range_percentiles(_metrics(Inputs(spark, data_dir)))


def range_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of weeks reaching each whole-percent move."""
    return stats.range_exceedance(_metrics(Inputs(spark, data_dir)))


def vix_quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """VIX quartile class of each window."""
    w = Inputs(spark, data_dir).windows.select("symbol", "week_num", "mon_date", "vix_mon_close")
    return stats.quantile_bins(w, "vix_mon_close", ["symbol", "week_num"], q=4)


def vix_class_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range statistics per VIX quartile class."""
    i = Inputs(spark, data_dir)
    binned = stats.quantile_bins(i.windows.select("symbol", "week_num", "mon_date", "vix_mon_close"), "vix_mon_close", ["symbol", "week_num"], q=4)
    return stats.vix_class_stats(_metrics(i), binned)


def range_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly range % by month, quarter and year, and daily range % by weekday."""
    i = Inputs(spark, data_dir)
    return stats.range_seasonality(_weekly(i), _daily(i))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between every pair of window features and targets."""
    i = Inputs(spark, data_dir)
    feats = i.features
    names = dict.fromkeys([*features.FEATURE_OUTPUT, *WINDOW_COLUMNS])
    cols = [c for c in names if feats.schema[c].dataType.typeName() == "double"]
    return stats.correlation_matrix(feats, cols)


def vix_range_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of weekly range % on the week's first VIX."""
    return stats.vix_range_fit(_weekly(Inputs(spark, data_dir)))


def range_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram and box statistics of window range %."""
    return stats.range_histogram(_metrics(Inputs(spark, data_dir)))


def range_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed density curve of window range %, to draw over its histogram."""
    return stats.range_density(_metrics(Inputs(spark, data_dir)))


def vix_volume_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-week ranges by VIX and volume scenario."""
    from rangewise.operators.windows import three_week_windows

    i = Inputs(spark, data_dir)
    return stats.vix_volume_scenarios(three_week_windows(i.price), i.windows)


def era_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range statistics before and after the era cutoff."""
    return stats.era_comparison(_metrics(Inputs(spark, data_dir)))


def vix_quintile_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bar returns and daily ranges per VIX quintile."""
    i = Inputs(spark, data_dir)
    v = daily.vix_by_symbol(i.vix.select("vol_symbol", "ts", F.col("close").alias("vix")), i.instruments)
    return stats.vix_quintile_impact(i.price, v, _daily(i))


def option_payoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proxy straddle and condor payoffs per premium level and era."""
    return stats.option_payoffs(_metrics(Inputs(spark, data_dir)))


# ---------------------------------------------------------------- features and labels


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling weekly features; complete rows only (the training table per horizon)."""
    return features.rolling_features(Inputs(spark, data_dir).windows).select(*features.FEATURE_OUTPUT)


def momentum_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week momentum and position features."""
    return features.momentum_features(Inputs(spark, data_dir).windows)


def candle_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candle body, span and gap of the Monday first-hour bar."""
    return features.candle_features(Inputs(spark, data_dir).windows)


def range_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classification labels of each window."""
    return features.range_labels(Inputs(spark, data_dir).windows)


# ---------------------------------------------------------------- regimes


def daily_bars_regimes(i: Inputs) -> DataFrame:
    return regimes.daily_regimes(_daily(i))


def daily_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-based regime of each trading day."""
    return daily_bars_regimes(Inputs(spark, data_dir))


def regime_weekly_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly range statistics per dominant regime."""
    i = Inputs(spark, data_dir)
    return regimes.regime_weekly_ranges(daily_bars_regimes(i), _weekly(i))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-to-day regime transition probabilities."""
    return regimes.regime_transitions(daily_bars_regimes(Inputs(spark, data_dir)))


def regime_run_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run lengths of consecutive equal regimes."""
    return regimes.regime_run_lengths(daily_bars_regimes(Inputs(spark, data_dir)))


def regime_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly share of days per regime."""
    return regimes.regime_share_by_month(daily_bars_regimes(Inputs(spark, data_dir)))


def cumulative_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compounded daily return since each instrument's first day."""
    return regimes.cumulative_returns(_daily(Inputs(spark, data_dir)))


# ---------------------------------------------------------------- bands and evaluation


def band_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implied-volatility band of each window and its reliability score."""
    return _bands(Inputs(spark, data_dir)).select("symbol", "week_num", "mon_date", "lower", "upper", "score", "running_score")


def band_reliability_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score counts and totals per instrument and horizon."""
    return bands.reliability_summary(_bands(Inputs(spark, data_dir)))


def historical_range_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands from the mean range of earlier windows."""
    i = Inputs(spark, data_dir)
    return bands.historical_range_bands(_metrics(i), i.windows)


def range_strategy_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low, medium or high range against quartiles and fixed levels."""
    i = Inputs(spark, data_dir)
    return bands.range_strategy_labels(_metrics(i), i.windows)


def implied_band_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and coverage of implied-volatility bands against realised extremes."""
    return bands.implied_band_accuracy(_bands(Inputs(spark, data_dir)))


def direction_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often band width and realised range change the same way."""
    return bands.direction_accuracy(_bands(Inputs(spark, data_dir)))


def slice_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band error per year and per VIX half."""
    return bands.slice_metrics(_bands(Inputs(spark, data_dir)))


def signal_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-or-short volatility signal profit per window."""
    return bands.signal_pnl(_bands(Inputs(spark, data_dir)))


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap interval widths of band residuals per era."""
    return bands.bootstrap_intervals(_bands(Inputs(spark, data_dir)))

