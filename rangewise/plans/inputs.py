"""Shared inputs of the query plans: raw tables, and the clean bars, windows and features that are written once."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rangewise.config import DEFAULT_HOURS, MarketHours, prepare_session
from rangewise.operators.features import rolling_features
from rangewise.operators.windows import expiry_windows
from rangewise.sources.bars import clean_price_bars, clean_vol_bars, quarantine
from rangewise.sources.tables import input_version, read_table, shared_table


class Inputs:
    """Lazily built DataFrames over one data folder. A table is computed when a study first asks for it."""

    def __init__(self, spark: SparkSession, data_dir: str, hours: MarketHours = DEFAULT_HOURS):
        prepare_session(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.hours = hours

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def instruments(self) -> DataFrame:
        return self.table("instruments")

    @cached_property
    def version(self) -> str:
        return input_version(self.spark, self.data_dir)

    def shared(self, name: str, build: Callable[[], DataFrame], partition_by: str) -> DataFrame:
        """A table written once for all studies, and again when the bars change."""
        return shared_table(self.spark, self.version, name, build, [partition_by])

    @cached_property
    def price(self) -> DataFrame:
        return self.shared("price", lambda: clean_price_bars(self.table("price_bars"), self.instruments), "symbol")

    @cached_property
    def vix(self) -> DataFrame:
        return self.shared("vix", lambda: clean_vol_bars(self.table("vol_bars"), self.instruments), "vol_symbol")

    @cached_property
    def rejected_price(self) -> DataFrame:
        """Price rows that can't be used, as delivered, with the reason."""
        return self.shared("rejected_price", lambda: quarantine(self.table("price_bars"), self.instruments), "reject_reason")

    @cached_property
    def rejected_vix(self) -> DataFrame:
        """VIX rows that can't be used, as delivered, with the reason."""
        return self.shared("rejected_vix", lambda: quarantine(self.table("vol_bars"), self.instruments, "vol_symbol"), "reject_reason")

    @cached_property
    def windows(self) -> DataFrame:
        return self.shared("windows", lambda: expiry_windows(self.price, self.vix, self.instruments, self.hours), "week_num")

    @cached_property
    def features(self) -> DataFrame:
        """The training table: windows with all rolling features, complete rows only."""
        return self.shared("features", lambda: rolling_features(self.windows), "week_num")
