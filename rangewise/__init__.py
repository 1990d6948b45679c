"""rangewise: Spark-native study of how far market prices range between a weekly anchor
day and the option expiries that follow it.

Every public function maps DataFrames to DataFrames; nothing is collected to the driver
except fitted model parameters. Sub-packages:

* ``sources``   read raw bar, quote, vendor and request tables and clean them
* ``functions`` reusable Column expressions (calendar, percent change, binning)
* ``operators`` daily and weekly summaries, expiry windows, statistics, regimes,
                neighbour searches, models, forecasts and backtests
* ``plans``     one function per named query, taking ``(spark, data_dir)``
"""

from rangewise.config import MarketHours, DEFAULT_HOURS

__all__ = ["MarketHours", "DEFAULT_HOURS"]
