"""A second vendor's recent bars mapped onto the house bar schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangewise.sources.bars import offset_minutes


def normalize_vendor_bars(vendor: DataFrame, instruments: DataFrame, lookback_days: int = 7) -> DataFrame:
    """Rename vendor columns, convert UTC to exchange wall time and keep the recent period.

    Exact repeated rows count once; bars outside the session are kept.
    """
    inst = instruments.select("symbol", F.col("vendor_ticker").alias("ticker"), offset_minutes(F.col("utc_offset")).alias("_off"))
    # UTC wall time of the instant, independent of the session time zone.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(F.col("Datetime")), epoch)
    rows = vendor.dropDuplicates().join(inst, on="ticker", how="inner").select(
        "symbol",
        F.timestamp_add("MINUTE", F.col("_off"), utc_wall).alias("ts"),
        F.col("Open").alias("open"), F.col("High").alias("high"), F.col("Low").alias("low"),
        F.col("Close").alias("close"), F.col("Volume").alias("volume"),
    )
    latest = F.max("ts").over(Window.partitionBy("symbol"))
    return rows.withColumn("_latest", latest).filter(
        F.col("ts") >= F.col("_latest") - F.make_dt_interval(F.lit(lookback_days))
    ).drop("_latest")
