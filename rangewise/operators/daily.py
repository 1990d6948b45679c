"""Per-day summaries of clean bars and the resampled bar tables built on them.

``day_summary`` is the workhorse: one pass over the bars gives, per instrument and day, the
whole-day OHLC, the first-hour and last-hour OHLC, and the extremes from the session open and up
to the session close. Every window operator reads this summary instead of the bars, so an
expiry day is aggregated once, not once per window that ends on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangewise.config import DEFAULT_HOURS, MarketHours
from rangewise.functions.columns import iso_week_label, pct_of, seconds_of_day


def _ohlc(prefix: str, cond: Column | None) -> list[Column]:
    """First open, max high, min low, last close of bars matching ``cond`` (all bars if None)."""
    ts = F.col("ts") if cond is None else F.when(cond, F.col("ts"))
    keep = (lambda c: F.col(c)) if cond is None else (lambda c: F.when(cond, F.col(c)))
    return [
        F.min_by("open", ts).alias(f"{prefix}open"),
        F.max(keep("high")).alias(f"{prefix}high"),
        F.min(keep("low")).alias(f"{prefix}low"),
        F.max_by("close", ts).alias(f"{prefix}close"),
    ]


def first_hour_condition(hours: MarketHours = DEFAULT_HOURS) -> Column:
    start, end = hours.first_hour
    tod = seconds_of_day("ts")
    return (tod >= start) & (tod < end)


def last_hour_condition(hours: MarketHours = DEFAULT_HOURS) -> Column:
    start, end = hours.last_hour
    tod = seconds_of_day("ts")
    return (tod >= start) & (tod <= end)


def day_summary(bars: DataFrame, key: str = "symbol", hours: MarketHours = DEFAULT_HOURS) -> DataFrame:
    """One row per (key, trade_date) with any bar.

    Columns: day OHLC (``open`` .. ``close``), ``volume`` (sum, when present), ``n_bars``,
    first-hour OHLC ``h1_*`` with ``h1_n``, last-hour OHLC ``lh_*`` with ``lh_n``, and
    ``open_high/open_low`` (bars from the session open) and ``close_high/close_low`` (bars up to
    the session close, inclusive).
    """
    h1 = first_hour_condition(hours)
    lh = last_hour_condition(hours)
    s_open, s_close = hours.session
    tod = seconds_of_day("ts")
    from_open = tod >= s_open
    to_close = tod <= s_close
    aggs = [
        *_ohlc("", None),
        F.count(F.lit(1)).alias("n_bars"),
        *_ohlc("h1_", h1),
        F.count(F.when(h1, 1)).alias("h1_n"),
        *_ohlc("lh_", lh),
        F.count(F.when(lh, 1)).alias("lh_n"),
        F.max(F.when(from_open, F.col("high"))).alias("open_high"),
        F.min(F.when(from_open, F.col("low"))).alias("open_low"),
        F.max(F.when(to_close, F.col("high"))).alias("close_high"),
        F.min(F.when(to_close, F.col("low"))).alias("close_low"),
    ]
    if "volume" in bars.columns:
        aggs.append(F.sum("volume").alias("volume"))
    return bars.withColumn("trade_date", F.to_date("ts")).groupBy(key, "trade_date").agg(*aggs)


def vix_by_symbol(vix_frame: DataFrame, instruments: DataFrame) -> DataFrame:
    """Re-key a VIX table from ``vol_symbol`` to the instruments that use it."""
    mapping = instruments.filter(F.col("vol_symbol").isNotNull()).select("symbol", "vol_symbol")
    return mapping.join(vix_frame, on="vol_symbol", how="inner").drop("vol_symbol")


def daily_bars(price: DataFrame, vix: DataFrame, instruments: DataFrame) -> DataFrame:
    """Daily OHLC per instrument with the day's first VIX open and mean VIX close."""
    days = price.withColumn("trade_date", F.to_date("ts")).groupBy("symbol", "trade_date").agg(
        *_ohlc("", None), F.sum("volume").alias("volume")
    )
    vdays = vix.withColumn("trade_date", F.to_date("ts")).groupBy("vol_symbol", "trade_date").agg(
        F.min_by("open", "ts").alias("vix_first"), F.avg("close").alias("vix_mean")
    )
    v = vix_by_symbol(vdays, instruments)
    return (
        days.join(v, on=["symbol", "trade_date"], how="left")
        .withColumn("range", F.col("high") - F.col("low"))
        .withColumn("range_pct", pct_of("range", "close"))
        .select(
            "symbol", "trade_date", "open", "high", "low", "close", "volume",
            "vix_first", "vix_mean", "range", "range_pct",
        )
    )


def weekly_bars(price: DataFrame, vix: DataFrame, instruments: DataFrame) -> DataFrame:
    """ISO-week OHLC per instrument, keyed by ISO year and week so year ends do not merge."""

    def iso(df: DataFrame) -> DataFrame:
        d = F.to_date("ts")
        return df.withColumns(
            {"iso_year": F.extract(F.lit("YEAROFWEEK"), d).cast("int"), "iso_week": F.weekofyear(d)}
        )

    weeks = iso(price).groupBy("symbol", "iso_year", "iso_week").agg(
        *_ohlc("", None), F.min(F.to_date("ts")).alias("first_day")
    )
    vweeks = iso(vix).groupBy("vol_symbol", "iso_year", "iso_week").agg(
        F.min_by("open", "ts").alias("vix_first"), F.avg("close").alias("vix_mean")
    )
    v = vix_by_symbol(vweeks, instruments)
    rng = F.col("high") - F.col("low")
    return (
        weeks.join(v, on=["symbol", "iso_year", "iso_week"], how="left")
        .withColumns(
            {
                "week_label": iso_week_label("first_day"),
                "range": rng,
                "range_pct_close": pct_of(rng, "close"),
                "range_pct_open": pct_of(rng, "open"),
            }
        )
        .select(
            "symbol", "iso_year", "iso_week", "week_label", "open", "high", "low", "close",
            "vix_first", "vix_mean", "range", "range_pct_close", "range_pct_open", "first_day",
        )
    )


def week_ending_monday(d: Column) -> Column:
    """The first Monday on or after ``d`` (a Monday maps to itself)."""
    return F.date_add(d, F.pmod(F.lit(0) - F.weekday(d), F.lit(7)).cast("int"))


def tuesday_weeks(price: DataFrame, vix: DataFrame, instruments: DataFrame) -> DataFrame:
    """Weeks running Tuesday to Monday, labelled by the Monday that ends them."""
    weeks = price.withColumn("week_end", week_ending_monday(F.to_date("ts"))).groupBy(
        "symbol", "week_end"
    ).agg(*_ohlc("", None))
    vweeks = vix.withColumn("week_end", week_ending_monday(F.to_date("ts"))).groupBy(
        "vol_symbol", "week_end"
    ).agg(F.max_by("close", "ts").alias("vix_last"))
    v = vix_by_symbol(vweeks, instruments)
    return weeks.join(v, on=["symbol", "week_end"], how="left").select(
        "symbol", "week_end", "open", "high", "low", "close", "vix_last"
    )


def hourly_grid(price: DataFrame, vix: DataFrame, instruments: DataFrame) -> DataFrame:
    """A complete clock-hour grid per instrument from its first to its last bar hour.

    Hours without bars repeat the last known close in all four prices; the VIX close is the last
    one at or before the hour's end, carried forward. The grid is generated per instrument with
    ``sequence`` (bounded by its history) and filled with running windows partitioned by symbol.
    """
    hour_of = F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz")
    hours = price.withColumn("hour", hour_of).groupBy("symbol", "hour").agg(*_ohlc("", None))
    bounds = hours.groupBy("symbol").agg(F.min("hour").alias("h0"), F.max("hour").alias("h1"))
    grid = bounds.select(
        "symbol", F.explode(F.sequence("h0", "h1", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    # VIX: last close per hour bucket whose bars fall at or before the hour's end.
    vhour = vix.withColumn(
        "hour",
        F.when(seconds_of_day("ts") % 3600 == 0, F.col("ts") - F.expr("INTERVAL 1 HOUR")).otherwise(hour_of)
        .cast("timestamp_ntz"),
    )
    # A bar exactly on the next hour boundary still counts for this hour ("at or before the end").
    vlast = vhour.groupBy("vol_symbol", "hour").agg(F.max_by("close", "ts").alias("vix_hour_close"))
    v = vix_by_symbol(vlast, instruments)
    run = Window.partitionBy("symbol").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    # VIX hours outside the grid still feed the carry-forward, so grid and VIX hours are merged
    # before the running fill and the grid rows are kept afterwards.
    filled = (
        grid.withColumn("_grid", F.lit(True))
        .join(v, on=["symbol", "hour"], how="full")
        .join(hours, on=["symbol", "hour"], how="left")
        .withColumn("_last_close", F.last("close", ignorenulls=True).over(run))
        .withColumn("vix_close", F.last("vix_hour_close", ignorenulls=True).over(run))
        .filter(F.col("_grid"))
    )
    missing = F.col("close").isNull()
    return filled.select(
        "symbol",
        "hour",
        *[F.when(missing, F.col("_last_close")).otherwise(F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        "vix_close",
    )


def trading_calendar(price: DataFrame) -> DataFrame:
    """Every weekday from each exchange's first to last bar date, with trading flags.

    Bars are first reduced to distinct (exchange, date, symbol) with partial aggregation, so a
    large exchange only contributes one row per symbol and day to the shuffle.
    """
    per_day = (
        price.select("exchange", F.to_date("ts").alias("cal_date"), "symbol")
        .groupBy("exchange", "cal_date")
        .agg(F.count_distinct("symbol").alias("n_symbols"))
    )
    bounds = per_day.groupBy("exchange").agg(F.min("cal_date").alias("d0"), F.max("cal_date").alias("d1"))
    days = bounds.select("exchange", F.explode(F.sequence("d0", "d1")).alias("cal_date")).filter(
        F.weekday("cal_date") < 5
    )
    return (
        days.join(per_day, on=["exchange", "cal_date"], how="left")
        .select(
            "exchange",
            "cal_date",
            F.weekday("cal_date").alias("weekday"),
            F.col("n_symbols").isNotNull().alias("is_trading"),
            F.coalesce(F.col("n_symbols"), F.lit(0)).cast("long").alias("n_symbols"),
        )
    )


def latest_bars(price: DataFrame, n: int = 7) -> DataFrame:
    """The n most recent bars per instrument (kind 'latest') and each day's first bar ('day_first')."""
    cols = ["symbol", "ts", "open", "high", "low", "close"]
    recent = Window.partitionBy("symbol").orderBy(F.col("ts").desc())
    latest = (
        price.select(*cols)
        .withColumn("_r", F.row_number().over(recent))
        .filter(F.col("_r") <= n)
        .select("symbol", F.lit("latest").alias("kind"), *cols[1:])
    )
    firsts = (
        price.groupBy("symbol", F.to_date("ts").alias("d"))
        .agg(F.min_by(F.struct(*cols[1:]), "ts").alias("b"))
        .select("symbol", F.lit("day_first").alias("kind"), "b.*")
    )
    return latest.unionByName(firsts)
