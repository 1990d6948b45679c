"""Price forecasts with bounds from the last known close and recent volatility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Z95 = 1.96
RECENT_HOURS = 21


def last_close(price: DataFrame) -> DataFrame:
    """The newest clean close of each instrument as ``spot``."""
    return price.filter(F.col("close").isNotNull()).groupBy("symbol").agg(F.max_by("close", "ts").alias("spot"))


def forecast_bands(grid: DataFrame, spot: DataFrame, inputs: DataFrame, divisor: float = 1.0) -> DataFrame:
    """Point forecast with 95% bounds for every future bar of ``grid``.

    The forecast of the log price is that of the last close; sigma is the sample deviation of the
    hourly returns (in percent) over the last ``RECENT_HOURS`` hours that have one. An instrument
    with fewer than two such hours has null bounds; one whose last close isn't positive has null values.
    """
    newest = Window.partitionBy("symbol").orderBy(F.desc("hour"))
    recent = inputs.filter(F.col("ret_pct").isNotNull()).withColumn("_n", F.row_number().over(newest)).filter(F.col("_n") <= RECENT_HOURS)
    sigma = recent.groupBy("symbol").agg(F.stddev_samp("ret_pct").alias("sigma"))
    mean, half = F.ln("spot"), F.lit(Z95) * F.col("sigma") / F.lit(divisor) / 100
    return grid.select("symbol", "ts").join(spot, on="symbol").join(sigma, on="symbol", how="left").select(
        "symbol", "ts", F.exp(mean).alias("yhat"), F.exp(mean - half).alias("lower"), F.exp(mean + half).alias("upper"))


def weekly_envelope(bands: DataFrame, last_weekday: int = 6) -> DataFrame:
    """Last forecast and widest bounds of each ISO week; only bars up to ``last_weekday`` (Monday is 0) count."""
    year = F.extract(F.lit("YEAROFWEEK"), F.col("ts")).cast("int")
    return bands.filter(F.weekday("ts") <= last_weekday).groupBy(
        "symbol", year.alias("iso_year"), F.weekofyear("ts").alias("iso_week")
    ).agg(F.max_by("yhat", "ts").alias("last_yhat"), F.min("lower").alias("low"), F.max("upper").alias("high")).withColumn(
        "range", F.col("high") - F.col("low")
    ).withColumn("range_pct", F.try_divide("range", "last_yhat") * 100)


def rebase(bands: DataFrame, spot: DataFrame) -> DataFrame:
    """Scale each forecast path so that its first bar equals the instrument's spot price."""
    origin = bands.groupBy("symbol").agg(F.min_by("yhat", "ts").alias("_first"))
    factor = F.try_divide("spot", "_first")
    return bands.join(origin, on="symbol").join(spot, on="symbol").select(
        "symbol", "ts", *[(F.col(c) * factor).alias(c) for c in ("yhat", "lower", "upper")])
