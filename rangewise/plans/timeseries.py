"""Queries on the hourly modelling series. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangewise.operators import asof, daily, forecasts, series
from rangewise.plans.inputs import Inputs


def _inputs(i: Inputs) -> DataFrame:
    return series.forecast_inputs(daily.hourly_grid(i.price, i.vix, i.instruments))


def forecast_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly log close, returns, VIX change, hour of day and weekday per instrument."""
    return _inputs(Inputs(spark, data_dir))


def autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation and partial autocorrelation of hourly returns for lags 1 to 24."""
    return series.autocorrelation(_inputs(Inputs(spark, data_dir)))


def _bands(i: Inputs) -> DataFrame:
    return forecasts.forecast_bands(asof.future_grid(i.price, i.vix, i.instruments), forecasts.last_close(i.price), _inputs(i))


def forecast_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point forecasts with 95% bounds for the next weeks of hourly bars."""
    return _bands(Inputs(spark, data_dir))


def weekly_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last forecast and widest bounds of each forecast week."""
    return forecasts.weekly_envelope(_bands(Inputs(spark, data_dir)))


def rebase_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast paths scaled to start at the spot price."""
    i = Inputs(spark, data_dir)
    return forecasts.rebase(_bands(i), forecasts.last_close(i.price))
