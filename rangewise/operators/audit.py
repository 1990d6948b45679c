"""Why a Monday of an instrument is, or isn't, in the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangewise.operators.features import ROLLING_SIZES

KEYS = ["symbol", "week_num", "mon_date"]


def training_row_audit(price: DataFrame, windows: DataFrame, features: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """One row per instrument, horizon and calendar Monday of its history, with the first reason that applies.

    ``kept``; ``no_monday_bars``; ``no_first_hour``: no window starts there; ``warm_up``: too few
    windows before it for the longest rolling feature; ``no_monday_vix``, ``no_expiry_bars``,
    ``no_expiry_vix``: a value of the window is missing; ``other``.
    """
    days = price.select("symbol", F.to_date("ts").alias("mon_date")).distinct()
    spans = days.groupBy("symbol").agg(F.min("mon_date").alias("first"), F.max("mon_date").alias("last"))
    monday = F.date_add("first", F.pmod(-F.weekday("first"), F.lit(7)).cast("int"))
    spans = spans.withColumn("first", monday).where("first <= last")
    mondays = spans.select("symbol", F.explode(F.sequence("first", "last", F.expr("interval 7 days"))).alias("mon_date"))
    rows = mondays.join(days.withColumn("traded", F.lit(True)), ["symbol", "mon_date"], "left")
    rows = rows.withColumn("week_num", F.explode(F.array(*[F.lit(h) for h in horizons])))
    place = F.row_number().over(Window.partitionBy("symbol", "week_num").orderBy("mon_date"))
    found = windows.select(*KEYS, place.alias("place"), "vix_mon_close", "exp_close", "vix_exp_close")
    rows = rows.join(found, KEYS, "left").join(features.select(*KEYS, F.lit(True).alias("kept")), KEYS, "left")
    outcome = (
        F.when(F.col("kept"), "kept").when(F.col("traded").isNull(), "no_monday_bars").when(F.col("place").isNull(), "no_first_hour")
        .when(F.col("place") <= max(ROLLING_SIZES), "warm_up").when(F.col("vix_mon_close").isNull(), "no_monday_vix")
        .when(F.col("exp_close").isNull(), "no_expiry_bars").when(F.col("vix_exp_close").isNull(), "no_expiry_vix").otherwise("other")
    )
    return rows.select(*KEYS, outcome.alias("outcome"))
