"""Features and labels of the expiry windows, computed with windows ordered by Monday within
(symbol, week_num). Each partition holds one instrument's history for one horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangewise.functions.columns import pct_change, pct_of
from rangewise.operators.windows import WINDOW_COLUMNS

ROLLING_SIZES = (3, 5, 7, 9, 11)
KEYS = ["symbol", "week_num", "mon_date"]


def _ordered() -> Window:
    return Window.partitionBy("symbol", "week_num").orderBy("mon_date")


def rolling_features(windows: DataFrame, sizes: tuple[int, ...] = ROLLING_SIZES, require_complete: bool = True) -> DataFrame:
    """Rolling weekly features over the last N rows (not days); a frame of fewer than N rows is
    null, while a missing value within a full frame is passed over.

    Adds mon_1h_range and, per N: mon_1h_close_mom_{N}d, mon_1h_close_roll_mean_{N}d,
    mon_1h_close_roll_std_{N}d, mon_1h_range_vol_{N}d and vix_vol_{N}d. Rows with a null in any
    window column or feature are then dropped; with ``require_complete=False`` only rows missing a
    feature are dropped, which keeps recent Mondays whose expiry lies ahead (for scoring).
    """
    w = _ordered()
    df = windows.withColumn("mon_1h_range", F.col("mon_1h_high") - F.col("mon_1h_low"))
    cols = {}
    for n in sizes:
        frame = w.rowsBetween(-(n - 1), 0)

        def full(c: str, agg) -> F.Column:
            return F.when(F.count(F.lit(1)).over(frame) == n, agg(c).over(frame))

        cols[f"mon_1h_close_mom_{n}d"] = pct_change("mon_1h_close", F.lag("mon_1h_close", n).over(w))
        cols[f"mon_1h_close_roll_mean_{n}d"] = full("mon_1h_close", F.avg)
        cols[f"mon_1h_close_roll_std_{n}d"] = full("mon_1h_close", F.stddev_samp)
        cols[f"mon_1h_range_vol_{n}d"] = full("mon_1h_range", F.stddev_samp)
        cols[f"vix_vol_{n}d"] = full("vix_mon_close", F.stddev_samp)
    out = df.withColumns(cols)
    if not require_complete:
        return out.dropna(subset=["mon_1h_open", "mon_1h_high", "mon_1h_low", "mon_1h_close", "vix_mon_open",
                                  "vix_mon_high", "vix_mon_low", "vix_mon_close", "mon_1h_range", *cols.keys()])
    return out.dropna(subset=[*WINDOW_COLUMNS, "mon_1h_range", *cols.keys()])


FEATURE_OUTPUT = [
    "symbol", "week_num", "mon_date", "mon_1h_range",
    "mon_1h_close_mom_5d", "mon_1h_close_roll_mean_5d", "mon_1h_close_roll_std_5d",
    "mon_1h_range_vol_5d", "vix_vol_5d", "mon_1h_close_mom_11d", "mon_1h_close_roll_std_11d", "vix_vol_11d",
]

# The N = 5 features used by the neighbour and clustering operators.
N5_FEATURES = ["mon_1h_range", "mon_1h_close_mom_5d", "mon_1h_close_roll_mean_5d", "mon_1h_close_roll_std_5d",
               "mon_1h_range_vol_5d", "vix_vol_5d"]


def momentum_features(windows: DataFrame) -> DataFrame:
    """Week-over-week momentum, VIX change and position features; rows with any null dropped."""
    w = _ordered()
    def lag(c: str, n: int = 1) -> F.Column:
        return F.lag(c, n).over(w)

    out = windows.select(
        *KEYS,
        pct_change("mon_1h_close", lag("mon_1h_close")).alias("price_chg_1"),
        pct_change("mon_1h_close", lag("mon_1h_close", 3)).alias("price_chg_3"),
        pct_change("vix_mon_close", lag("vix_mon_close")).alias("vix_chg_1"),
        pct_change("vix_mon_close", lag("vix_mon_close", 3)).alias("vix_chg_3"),
        pct_of(lag("total_range"), lag("mon_1h_close")).alias("prev_range_pct"),
        lag("vix_mon_close").alias("prev_vix"),
        pct_of(F.col("mon_1h_high") - F.col("mon_1h_low"), "mon_1h_close").alias("bar_range_pct"),
        F.try_divide("mon_1h_close", "vix_mon_close").alias("close_over_vix"),
    )
    return out.dropna()


def candle_features(windows: DataFrame) -> DataFrame:
    """Body, span, span % and opening gap of the Monday first-hour bar."""
    w = _ordered()
    frame = w.rowsBetween(-3, 0)
    span_pct = pct_of(F.col("mon_1h_high") - F.col("mon_1h_low"), "mon_1h_open")
    df = windows.withColumn("span_pct", span_pct)
    std4 = F.when(F.count("span_pct").over(frame) == 4, F.stddev_samp("span_pct").over(frame))
    return df.select(
        *KEYS,
        (F.col("mon_1h_close") - F.col("mon_1h_open")).alias("body"),
        (F.col("mon_1h_high") - F.col("mon_1h_low")).alias("span"),
        "span_pct",
        F.coalesce(std4, F.lit(0.0)).alias("span_pct_std4"),
        pct_change("mon_1h_open", F.lag("mon_1h_close").over(w)).alias("gap_pct"),
    )


def range_labels(windows: DataFrame) -> DataFrame:
    """Wide range, up close, high above open and a Small/Medium/Large range class."""
    g = windows.groupBy("symbol", "week_num").agg(
        F.avg("total_range").alias("_mean"),
        F.percentile("total_range", F.array(F.lit(0.33), F.lit(0.66))).alias("_q"),
    )
    r = F.col("total_range")
    cls = F.when(r.isNull(), None).when(r <= F.col("_q")[0], "Small").when(r <= F.col("_q")[1], "Medium").otherwise("Large")
    return windows.join(g, on=["symbol", "week_num"], how="left").select(
        *KEYS,
        (r > F.col("_mean")).alias("wide"),
        (F.col("exp_close") > F.col("mon_1h_close")).alias("up_close"),
        (F.col("n_week_high") > F.col("mon_1h_close")).alias("high_above"),
        cls.alias("range_class"),
    )
