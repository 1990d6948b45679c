"""Raw hourly bars: parse delivered times into exchange wall time, reject unusable rows,
and keep the latest delivery of each bar.

Delivered times come in three forms:

* ``2019-03-04T09:15:00+05:30`` -- an offset is given; the local part is the wall time as written.
* ``2019-03-04 09:15:00``       -- naive text is already local wall time.
* ``2019-03-04T09:15:00Z``      -- UTC; shifted by the instrument's fixed ``utc_offset``.

Anything else (empty, junk, impossible dates, a ``Z`` row whose instrument is unknown) is unusable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangewise.functions.columns import nan_to_null

PRICE_COLUMNS = ("open", "high", "low", "close")

# Shape of the three accepted forms: date, separator, time, optional zone suffix.
BAR_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})?$"
OFFSET_PATTERN = r"^[+-]\d{2}:\d{2}$"

REASON_TIME = "unusable_time"
REASON_PRICE = "missing_price"


def offset_minutes(offset: Column) -> Column:
    """``+05:30`` -> 330, ``-03:00`` -> -180; null when the text is not an offset."""
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    sign = F.when(F.substring(offset, 1, 1) == "-", -1).otherwise(1)
    return F.when(offset.rlike(OFFSET_PATTERN), sign * minutes)


def wall_time(text: Column, utc_offset: Column) -> Column:
    """Exchange wall time (TIMESTAMP_NTZ) of a delivered bar time, or null when unusable.

    The accepted forms are fixed-width, so one pattern match validates the shape and plain
    substrings pick the fields; ``try_make_timestamp_ntz`` rejects impossible dates.
    """
    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).try_cast("int")

    local = F.try_make_timestamp_ntz(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2))
    sep = F.substring(text, 11, 1)
    zone = F.substring(text, 20, 6)
    shift = offset_minutes(utc_offset)
    with_offset = (sep == "T") & (F.length(zone) == 6)
    naive = (sep == " ") & (zone == "")
    utc = (sep == "T") & (zone == "Z")
    return (
        F.when(text.isNull() | ~text.rlike(BAR_TIME_PATTERN), F.lit(None).cast("timestamp_ntz"))
        .when(with_offset | naive, local)
        .when(utc & shift.isNotNull(), F.timestamp_add("MINUTE", shift, local))
    )


def label_bars(raw: DataFrame, offsets: DataFrame, key: str) -> DataFrame:
    """Parse every raw row and name why it is rejected (``reject_reason`` null when usable).

    ``offsets`` maps ``key`` to ``utc_offset``; it has one row per instrument and stays small, so
    Spark broadcasts it when its measured size allows and falls back to a shuffle join otherwise.
    """
    parsed = raw.join(offsets, on=key, how="left").withColumn("ts", wall_time(F.col("datetime"), F.col("utc_offset")))
    any_null = F.lit(False)
    for c in PRICE_COLUMNS:
        any_null = any_null | nan_to_null(c).isNull()
    reason = F.when(F.col("ts").isNull(), F.lit(REASON_TIME)).when(any_null, F.lit(REASON_PRICE))
    return parsed.withColumn("reject_reason", reason).drop("utc_offset")


def usable_bars(labelled: DataFrame) -> DataFrame:
    """The rows that are not rejected, with a null for a volume that is no number."""
    usable = labelled.filter(F.col("reject_reason").isNull())
    return usable.withColumn("volume", nan_to_null("volume")) if "volume" in usable.columns else usable


def latest_delivery(usable: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Keep one row per (key, ts): the one with the latest ``received_at``.

    The input is hash-partitioned by ``key`` alone. One instrument's bars are bounded by its
    history (a few tens of thousands of hourly bars), and this partitioning also serves every
    later per-instrument aggregate and window without another shuffle.
    """
    w = Window.partitionBy(key, "ts").orderBy(F.col("received_at").desc())
    return (
        usable.repartition(key)
        .withColumn("_rank", F.row_number().over(w))
        .filter(F.col("_rank") == 1)
        .select(*columns)
    )


def price_offsets(instruments: DataFrame) -> DataFrame:
    return instruments.select("symbol", "utc_offset")


def vol_offsets(instruments: DataFrame) -> DataFrame:
    """utc_offset per VIX code; one instrument's offset if several share the VIX."""
    return (
        instruments.filter(F.col("vol_symbol").isNotNull())
        .groupBy("vol_symbol")
        .agg(F.min("utc_offset").alias("utc_offset"))
    )


PRICE_OUTPUT = ["symbol", "exchange", "ts", "open", "high", "low", "close", "volume", "received_at"]
VOL_OUTPUT = ["vol_symbol", "ts", "open", "high", "low", "close", "received_at"]


def clean_price_bars(price_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per (symbol, ts) of usable price bars; the latest delivery wins."""
    labelled = label_bars(price_bars, price_offsets(instruments), "symbol")
    return latest_delivery(usable_bars(labelled), "symbol", PRICE_OUTPUT)


def clean_vol_bars(vol_bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per (vol_symbol, ts) of usable VIX bars, by the rules of the price bars."""
    labelled = label_bars(vol_bars, vol_offsets(instruments), "vol_symbol")
    return latest_delivery(usable_bars(labelled), "vol_symbol", VOL_OUTPUT)


def quarantine(raw: DataFrame, instruments: DataFrame, key: str = "symbol") -> DataFrame:
    """Rejected raw rows with their reason, as delivered."""
    offsets = price_offsets(instruments) if key == "symbol" else vol_offsets(instruments)
    labelled = label_bars(raw, offsets, key)
    return labelled.filter(F.col("reject_reason").isNotNull()).select(
        *[c for c in raw.columns], "reject_reason"
    )
