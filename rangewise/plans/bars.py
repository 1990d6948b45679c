"""Queries over clean bars: ingestion, resampling, calendars and expiry windows.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds the input Parquet tables,
and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rangewise.operators import daily, windows
from rangewise.plans.inputs import Inputs


def ingest_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated price bars in exchange wall time (latest delivery wins); the rejected rows are written beside them."""
    i = Inputs(spark, data_dir)
    i.rejected_price
    return i.price


def ingest_vol_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, deduplicated VIX bars in exchange wall time; the rejected rows are written beside them."""
    i = Inputs(spark, data_dir)
    i.rejected_vix
    return i.vix


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily OHLC per instrument with first and mean VIX."""
    i = Inputs(spark, data_dir)
    return daily.daily_bars(i.price, i.vix, i.instruments)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO-week OHLC per instrument with VIX and range percentages."""
    i = Inputs(spark, data_dir)
    return daily.weekly_bars(i.price, i.vix, i.instruments).drop("first_day")


def tuesday_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tuesday-to-Monday weeks labelled by their closing Monday."""
    i = Inputs(spark, data_dir)
    return daily.tuesday_weeks(i.price, i.vix, i.instruments)


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete clock-hour grid per instrument with carried-forward prices and VIX."""
    i = Inputs(spark, data_dir)
    return daily.hourly_grid(i.price, i.vix, i.instruments)


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday calendar per exchange with trading flags and symbol counts."""
    return daily.trading_calendar(Inputs(spark, data_dir).price)


def latest_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven most recent bars per instrument plus each day's first bar."""
    return daily.latest_bars(Inputs(spark, data_dir).price, n=7)


def expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal and holiday-adjusted expiry per Monday and horizon."""
    return windows.expiry_dates(Inputs(spark, data_dir).price)


def expiry_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship window table: one row per instrument, Monday and horizon."""
    return Inputs(spark, data_dir).windows


def three_week_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monday opening bar paired with the opening bar about 17 days later."""
    return windows.three_week_windows(Inputs(spark, data_dir).price)
