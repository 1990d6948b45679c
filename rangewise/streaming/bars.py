"""Bars as they arrive: clean tables and first-hour features that always equal a batch run.

Both jobs read folders of Parquet files that a delivery adds to, and keep everything under
``out_dir``: the tables and, in ``progress``, how far the stream has come. Started again with the
same ``out_dir``, a job goes on where it stopped; a batch that was interrupted is done again and
replaces what it had written. Nothing is dropped for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rangewise.config import DEFAULT_HOURS, MarketHours
from rangewise.operators.daily import day_summary, first_hour_condition, vix_by_symbol
from rangewise.sources.bars import PRICE_OUTPUT, VOL_OUTPUT, label_bars, price_offsets, usable_bars, vol_offsets
from rangewise.sources.upserts import UpsertTable

OHLC = ("open", "high", "low", "close")
VALUES = "open double, high double, low double, close double"
PRICE_DELIVERY = f"symbol string, exchange string, datetime string, {VALUES}, volume double, received_at timestamp"
VOL_DELIVERY = f"vol_symbol string, datetime string, {VALUES}, received_at timestamp"
CLEAN_PRICE = f"symbol string, exchange string, ts timestamp_ntz, {VALUES}, volume double, received_at timestamp"
CLEAN_VOL = f"vol_symbol string, ts timestamp_ntz, {VALUES}, received_at timestamp"
FEATURES = "symbol string, trade_date date, " + ", ".join(f"{kind}_{c} double" for kind in ("price", "vix") for c in OHLC)


def clean_price_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """The clean price bars that ``ingest_price_stream`` keeps under ``out_dir``."""
    return UpsertTable(spark, f"{out_dir}/price", CLEAN_PRICE, ["symbol", "ts"], "received_at")


def feature_table(spark: SparkSession, out_dir: str) -> UpsertTable:
    """The features that ``first_hour_stream`` keeps. Its ``changes`` are the rows to score, batch by batch."""
    return UpsertTable(spark, f"{out_dir}/features", FEATURES, ["symbol", "trade_date"])


def _run(stream: DataFrame, out_dir: str, step: Callable[[DataFrame, int], None], interval: str | None) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.foreachBatch(step).option("checkpointLocation", f"{out_dir}/progress").trigger(**trigger).start()


def _deliveries(spark: SparkSession, folder: str, schema: str, files_per_batch: int) -> DataFrame:
    """New files of a folder, the oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def ingest_price_stream(
    spark: SparkSession, deliveries: str, instruments: DataFrame, out_dir: str, files_per_batch: int = 1000, interval: str | None = None
) -> StreamingQuery:
    """Keep the clean table of all price bars delivered so far, and the rows rejected with their reason.

    Bars are cleaned by the rules of the batch ingestion. A corrected delivery replaces the bar
    unless a later one was there before it. Rejected rows go to ``quarantine``, a folder for each
    batch. Without an ``interval`` the query ends when all present files are read.
    """
    clean = clean_price_table(spark, out_dir)

    def step(delivered: DataFrame, batch: int) -> None:
        labelled = label_bars(delivered, price_offsets(instruments), "symbol").persist()
        clean.upsert(usable_bars(labelled).select(*PRICE_OUTPUT), batch)
        rejected = labelled.where("reject_reason is not null").select(*delivered.columns, "reject_reason")
        rejected.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch}")
        labelled.unpersist()

    return _run(_deliveries(spark, deliveries, PRICE_DELIVERY, files_per_batch), out_dir, step, interval)


def first_hour_features(price: DataFrame, vix: DataFrame, instruments: DataFrame, hours: MarketHours = DEFAULT_HOURS) -> DataFrame:
    """First-hour price and VIX values of each instrument and day that has a first-hour price bar."""
    days = day_summary(price, hours=hours).where("h1_n > 0").select("symbol", "trade_date", *[F.col(f"h1_{c}").alias(f"price_{c}") for c in OHLC])
    levels = vix_by_symbol(day_summary(vix, key="vol_symbol", hours=hours), instruments)
    return days.join(levels.select("symbol", "trade_date", *[F.col(f"h1_{c}").alias(f"vix_{c}") for c in OHLC]), ["symbol", "trade_date"], "left")


def first_hour_stream(
    spark: SparkSession, price_deliveries: str, vol_deliveries: str, instruments: DataFrame, out_dir: str,
    files_per_batch: int = 1000, interval: str | None = None, hours: MarketHours = DEFAULT_HOURS,
    on_change: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Keep each day's first-hour features up to date with the price and VIX bars delivered so far.

    Both deliveries are one stream with one record of progress. A batch adds its first-hour bars to
    the clean ones, then works out again the days that it touched, and only those. ``on_change``
    receives the new and corrected feature rows of each batch, for example to score them; after a
    failure it can receive a batch again.
    """
    price = UpsertTable(spark, f"{out_dir}/price", CLEAN_PRICE, ["symbol", "ts"], "received_at")
    vix = UpsertTable(spark, f"{out_dir}/vix", CLEAN_VOL, ["vol_symbol", "ts"], "received_at")
    features = feature_table(spark, out_dir)

    def step(delivered: DataFrame, batch: int) -> None:
        delivered = delivered.persist()
        usable = {}
        for table, key, offsets, columns in ((price, "symbol", price_offsets, PRICE_OUTPUT), (vix, "vol_symbol", vol_offsets, VOL_OUTPUT)):
            rows = delivered.where(F.col(key).isNotNull())
            bars = usable_bars(label_bars(rows, offsets(instruments), key))
            table.upsert(bars.where(first_hour_condition(hours)).select(*columns), batch)
            usable[key] = table.changes(batch - 1).where(F.col("batch") == batch).select(key, F.to_date("ts").alias("trade_date")).distinct()
        delivered.unpersist()
        touched = usable["symbol"].unionByName(vix_by_symbol(usable["vol_symbol"], instruments)).distinct()
        first, last = touched.agg(F.min("trade_date"), F.max("trade_date")).first()
        if first is None:
            return
        # Statistics of the files rule out most of the history before the touched days are looked up.
        near = (F.col("ts") >= F.lit(first).cast("timestamp_ntz")) & (F.col("ts") < F.date_add(F.lit(last), 1).cast("timestamp_ntz"))
        bars = price.read(near).withColumn("trade_date", F.to_date("ts")).join(touched, ["symbol", "trade_date"], "left_semi")
        features.upsert(first_hour_features(bars, vix.read(near), instruments, hours), batch)
        if on_change:
            on_change(features.changes(batch - 1).where(F.col("batch") == batch).drop("batch"), batch)

    prices = _deliveries(spark, price_deliveries, PRICE_DELIVERY, files_per_batch)
    levels = _deliveries(spark, vol_deliveries, VOL_DELIVERY, files_per_batch)
    return _run(prices.unionByName(levels, allowMissingColumns=True), out_dir, step, interval)
