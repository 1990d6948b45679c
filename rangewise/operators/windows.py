"""Expiry windows: one row per instrument, anchor Monday and horizon, with the first-hour values
of the start day, the expiry day's values and the extremes in between.

Rules:

* Anchors are Mondays with any price bar. The start day is Monday when it has a first-hour bar,
  else Tuesday when that has one; otherwise the week gives no rows.
* The nominal expiry is the ``n``-th Thursday on or after Monday; when it has no bars the day
  before is used; when neither has bars the nominal date stays and the expiry values are null.
* The window extremes span the start day from the session open to the expiry day up to the
  session close, and are computed even when the expiry day has no bars.

The plan never touches bars directly: it reads the per-day summary (one row per instrument and
day) and joins on (symbol, date). The extremes use a day-keyed range join: each window is
expanded to the days it covers (at most ``7n`` + 1 days), equi-joined to the summary and
aggregated, which keeps the work linear in the number of windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangewise.config import DEFAULT_HOURS, MarketHours, checkpoint_dir
from rangewise.operators.daily import day_summary, seconds_of_day, vix_by_symbol

OHLC = ("open", "high", "low", "close")

WINDOW_COLUMNS = [
    "symbol", "week_num", "mon_date", "actual_start_date", "exp_date",
    "mon_1h_open", "mon_1h_high", "mon_1h_low", "mon_1h_close",
    "vix_mon_open", "vix_mon_high", "vix_mon_low", "vix_mon_close",
    "exp_open", "exp_high", "exp_low", "exp_close",
    "vix_exp_open", "vix_exp_high", "vix_exp_low", "vix_exp_close",
    "range_high", "range_low", "n_week_high", "n_week_low", "total_range",
    "mon_close_minus_exp_close", "n_week_high_minus_mon_close", "n_week_low_minus_mon_close",
    "n_week_high_minus_thursday_close", "n_week_low_minus_thursday_close",
]


def _select_prefixed(df: DataFrame, key_alias: str, cols: dict[str, str]) -> DataFrame:
    return df.select(F.col("symbol"), F.col("trade_date").alias(key_alias), *[F.col(s).alias(t) for s, t in cols.items()])


def window_starts(pday: DataFrame, hours: MarketHours = DEFAULT_HOURS) -> DataFrame:
    """(symbol, mon_date, actual_start_date, mon_1h_*) for anchors with a usable start day."""
    anchors = pday.filter(F.weekday("trade_date") == hours.anchor_weekday).select(
        "symbol",
        F.col("trade_date").alias("mon_date"),
        F.date_add("trade_date", 1).alias("next_date"),
        F.col("h1_n").alias("m_n"),
        *[F.col(f"h1_{c}").alias(f"m_{c}") for c in OHLC],
    )
    nxt = _select_prefixed(pday, "next_date", {"h1_n": "t_n", **{f"h1_{c}": f"t_{c}" for c in OHLC}})
    joined = anchors.join(nxt, on=["symbol", "next_date"], how="left")
    use_mon = F.col("m_n") > 0
    use_tue = F.coalesce(F.col("t_n"), F.lit(0)) > 0
    return joined.filter(use_mon | use_tue).select(
        "symbol",
        "mon_date",
        F.when(use_mon, F.col("mon_date")).otherwise(F.col("next_date")).alias("actual_start_date"),
        *[F.when(use_mon, F.col(f"m_{c}")).otherwise(F.col(f"t_{c}")).alias(f"mon_1h_{c}") for c in OHLC],
    )


def resolve_expiry(windows: DataFrame, pday: DataFrame, hours: MarketHours = DEFAULT_HOURS) -> DataFrame:
    """Add ``nominal``, ``exp_date``, ``has_exp`` and the expiry day's values (``e_*``).

    ``windows`` needs (symbol, mon_date, week_num). The nominal expiry and the day before are
    looked up with two left equi-joins on (symbol, date) against the day summary.
    """
    first = (hours.expiry_weekday - hours.anchor_weekday) % 7
    w = windows.withColumn("nominal", F.date_add("mon_date", (F.lit(first) + (F.col("week_num") - 1) * 7).cast("int")))
    w = w.withColumn("prev_date", F.date_sub("nominal", 1))
    vals = {c: c for c in OHLC} | {"lh_close": "lh_close", "lh_n": "lh_n"}
    d0 = _select_prefixed(pday, "nominal", {k: f"e0_{v}" for k, v in vals.items()} | {"n_bars": "e0_n"})
    d1 = _select_prefixed(pday, "prev_date", {k: f"e1_{v}" for k, v in vals.items()} | {"n_bars": "e1_n"})
    w = w.join(d0, on=["symbol", "nominal"], how="left").join(d1, on=["symbol", "prev_date"], how="left")
    on_nominal = F.col("e0_n").isNotNull()
    on_prev = ~on_nominal & F.col("e1_n").isNotNull()
    picked = {
        f"e_{k}": F.when(on_nominal, F.col(f"e0_{k}")).when(on_prev, F.col(f"e1_{k}"))
        for k in [*OHLC, "lh_close"]
    }
    return w.withColumns(
        {
            "exp_date": F.when(on_prev, F.col("prev_date")).otherwise(F.col("nominal")),
            "has_exp": on_nominal | on_prev,
            **picked,
        }
    ).drop(*[c for c in w.columns if c.startswith(("e0_", "e1_"))], "prev_date")


def window_extremes(windows: DataFrame, pday: DataFrame) -> DataFrame:
    """Highest high and lowest low from the start day's session open to the expiry day's close.

    Day-keyed range join: every window is exploded to the dates it spans and equi-joined to the
    day summary; days without bars simply find no match.
    """
    days = windows.select(
        "symbol", "mon_date", "week_num", "actual_start_date", "exp_date",
        F.explode(F.sequence("actual_start_date", "exp_date")).alias("trade_date"),
    )
    summary = pday.select("symbol", "trade_date", "high", "low", "open_high", "open_low", "close_high", "close_low")
    j = days.join(summary, on=["symbol", "trade_date"], how="inner")
    is_start = F.col("trade_date") == F.col("actual_start_date")
    is_end = F.col("trade_date") == F.col("exp_date")
    hi = F.when(is_start, F.col("open_high")).when(is_end, F.col("close_high")).otherwise(F.col("high"))
    lo = F.when(is_start, F.col("open_low")).when(is_end, F.col("close_low")).otherwise(F.col("low"))
    return j.groupBy("symbol", "mon_date", "week_num").agg(F.max(hi).alias("range_high"), F.min(lo).alias("range_low"))


def vix_day_summary(vix: DataFrame, instruments: DataFrame, hours: MarketHours = DEFAULT_HOURS) -> DataFrame:
    return vix_by_symbol(day_summary(vix, key="vol_symbol", hours=hours), instruments)


def expiry_windows(
    price: DataFrame,
    vix: DataFrame,
    instruments: DataFrame,
    hours: MarketHours = DEFAULT_HOURS,
) -> DataFrame:
    """The expiry window table (columns ``WINDOW_COLUMNS``) from clean price and VIX bars.

    The price day summary is read five times (start days, nominal and fallback expiry, extremes)
    and the VIX one twice, so both are written once to the checkpoint folder: the bars are cleaned
    and aggregated a single time, and the rest of the plan starts from compact day tables.
    """
    checkpoint_dir(price.sparkSession)
    pday = day_summary(price, hours=hours).checkpoint()
    vday = vix_day_summary(vix, instruments, hours).checkpoint()
    starts = window_starts(pday, hours)
    horizons = F.array(*[F.lit(int(n)) for n in hours.horizons])
    windows = starts.withColumn("week_num", F.explode(horizons))
    windows = resolve_expiry(windows, pday, hours)
    extremes = window_extremes(windows, pday)
    vmon = vday.select(
        "symbol", F.col("trade_date").alias("actual_start_date"),
        *[F.col(f"h1_{c}").alias(f"vix_mon_{c}") for c in OHLC],
    )
    vexp = vday.select(
        "symbol", F.col("trade_date").alias("exp_date"),
        *[F.col(f"lh_{c}").alias(f"vx_{c}") for c in OHLC],
    )
    out = (
        windows.join(extremes, on=["symbol", "mon_date", "week_num"], how="left")
        .join(vmon, on=["symbol", "actual_start_date"], how="left")
        .join(vexp, on=["symbol", "exp_date"], how="left")
    )
    exp_last_close = F.coalesce(F.col("e_lh_close"), F.col("e_close"))
    return out.select(
        "symbol",
        F.col("week_num").cast("int").alias("week_num"),
        "mon_date",
        "actual_start_date",
        "exp_date",
        *[F.col(f"mon_1h_{c}") for c in OHLC],
        *[F.col(f"vix_mon_{c}") for c in OHLC],
        *[F.col(f"e_{c}").alias(f"exp_{c}") for c in OHLC],
        *[F.when(F.col("has_exp"), F.col(f"vx_{c}")).alias(f"vix_exp_{c}") for c in OHLC],
        "range_high",
        "range_low",
        F.col("range_high").alias("n_week_high"),
        F.col("range_low").alias("n_week_low"),
        (F.col("range_high") - F.col("range_low")).alias("total_range"),
        (F.col("mon_1h_close") - exp_last_close).alias("mon_close_minus_exp_close"),
        (F.col("range_high") - F.col("mon_1h_close")).alias("n_week_high_minus_mon_close"),
        (F.col("range_low") - F.col("mon_1h_close")).alias("n_week_low_minus_mon_close"),
        (F.col("range_high") - F.col("e_close")).alias("n_week_high_minus_thursday_close"),
        (F.col("range_low") - F.col("e_close")).alias("n_week_low_minus_thursday_close"),
    )


def expiry_dates(price: DataFrame, hours: MarketHours = DEFAULT_HOURS) -> DataFrame:
    """Nominal and used expiry per Monday from each instrument's first to last bar date."""
    pday = price.select("symbol", F.to_date("ts").alias("trade_date")).distinct()
    bounds = pday.groupBy("symbol").agg(F.min("trade_date").alias("d0"), F.max("trade_date").alias("d1"))
    first_mon = F.date_add("d0", F.pmod(F.lit(hours.anchor_weekday) - F.weekday("d0"), F.lit(7)).cast("int"))
    mondays = bounds.withColumn("m0", first_mon).filter(F.col("m0") <= F.col("d1")).select(
        "symbol", F.explode(F.sequence("m0", "d1", F.expr("INTERVAL 7 DAYS"))).alias("mon_date")
    )
    horizons = F.array(*[F.lit(int(n)) for n in hours.horizons])
    first = (hours.expiry_weekday - hours.anchor_weekday) % 7
    w = mondays.withColumn("week_num", F.explode(horizons)).withColumn(
        "nominal", F.date_add("mon_date", (F.lit(first) + (F.col("week_num") - 1) * 7).cast("int"))
    ).withColumn("prev_date", F.date_sub("nominal", 1))
    t0 = pday.select("symbol", F.col("trade_date").alias("nominal"), F.lit(True).alias("t0"))
    t1 = pday.select("symbol", F.col("trade_date").alias("prev_date"), F.lit(True).alias("t1"))
    w = w.join(t0, on=["symbol", "nominal"], how="left").join(t1, on=["symbol", "prev_date"], how="left")
    used = F.when(F.col("t0").isNotNull(), F.col("nominal")).when(F.col("t1").isNotNull(), F.col("prev_date"))
    return w.select(
        "symbol", "mon_date", F.col("week_num").cast("int").alias("week_num"), "nominal",
        used.alias("used"), F.coalesce(used != F.col("nominal"), F.lit(True)).alias("moved"),
    )


def three_week_windows(price: DataFrame, days: int = 17, fallback: int = 3) -> DataFrame:
    """Pair each Monday opening-hour bar with the opening bar about ``days`` later.

    Only bars whose hour equals the smallest hour of the instrument's whole series are used.
    The expiry bar is the first kept bar on Monday + ``days``, else one, two or three days
    earlier. Extremes cover kept bars from the Monday bar to the expiry bar inclusive.
    """
    min_hour = price.groupBy("symbol").agg(F.min(F.hour("ts")).alias("_h"))
    kept = price.join(min_hour, on="symbol").filter(F.hour("ts") == F.col("_h")).select(
        "symbol", "ts", F.to_date("ts").alias("d"), "high", "low", "close", "volume"
    )
    per_day = kept.groupBy("symbol", "d").agg(
        F.min_by(F.struct("ts", "close", "volume"), "ts").alias("first"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
    )
    mondays = per_day.filter(F.weekday("d") == 0).select(
        "symbol",
        F.col("d").alias("monday_date"),
        F.col("first.ts").alias("m_ts"),
        F.col("first.close").alias("monday_close"),
        F.col("first.volume").alias("monday_volume"),
    )
    # Fallback join: candidate offsets in order of preference, first one with a bar wins.
    offsets = F.array(*[F.lit(days - k) for k in range(fallback + 1)])
    cand = mondays.select("symbol", "monday_date", "m_ts", F.posexplode(offsets).alias("pref", "off")).withColumn(
        "d", F.date_add("monday_date", F.col("off"))
    )
    found = cand.join(per_day, on=["symbol", "d"], how="inner").groupBy("symbol", "monday_date", "m_ts").agg(
        F.min_by(F.struct(F.col("d").alias("expiry_date"), F.col("first.ts").alias("e_ts"), F.col("first.close").alias("expiry_close")), "pref").alias("e")
    ).select("symbol", "monday_date", "m_ts", "e.*")
    span = found.join(mondays, on=["symbol", "monday_date", "m_ts"], how="inner")
    between = span.select(
        "symbol", "monday_date", "m_ts", "e_ts",
        F.explode(F.sequence("monday_date", "expiry_date")).alias("d"),
    ).join(kept.select("symbol", "d", F.col("ts").alias("k_ts"), "high", "low"), on=["symbol", "d"], how="inner").filter(
        (F.col("k_ts") >= F.col("m_ts")) & (F.col("k_ts") <= F.col("e_ts"))
    ).groupBy("symbol", "monday_date", "m_ts").agg(
        F.max("high").alias("three_week_high"), F.min("low").alias("three_week_low")
    )
    out = span.join(between, on=["symbol", "monday_date", "m_ts"], how="left")
    return out.select(
        "symbol", "monday_date", "expiry_date", "monday_close", "expiry_close", "monday_volume",
        "three_week_high", "three_week_low",
        (F.col("monday_close") - F.col("expiry_close")).alias("monday_close_minus_expiry_close"),
        (F.col("three_week_high") - F.col("monday_close")).alias("three_week_high_minus_monday_close"),
        (F.col("three_week_low") - F.col("monday_close")).alias("three_week_low_minus_monday_close"),
        (F.col("three_week_high") - F.col("expiry_close")).alias("three_week_high_minus_thursday_close"),
        (F.col("three_week_low") - F.col("expiry_close")).alias("three_week_low_minus_thursday_close"),
    )
