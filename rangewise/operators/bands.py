"""Implied-volatility and historical range bands, their scores and evaluation metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangewise.operators.stats import era_of

KEYS = ["symbol", "week_num", "mon_date"]


def _ordered() -> Window:
    return Window.partitionBy("symbol", "week_num").orderBy("mon_date")


def reliability_score(upper: Column, lower: Column, high: Column, low: Column, close: Column) -> Column:
    """1 when the realised range stayed inside the band, minus 1 per side strictly breached;
    -2 when the close ended beyond a breached side; null when any input is null."""
    up_breach, down_breach = high > upper, low < lower
    any_null = upper.isNull() | lower.isNull() | high.isNull() | low.isNull() | close.isNull()
    beyond = (up_breach & (close > upper)) | (down_breach & (close < lower))
    return (
        F.when(any_null, F.lit(None))
        .when(beyond, F.lit(-2))
        .otherwise(1 - up_breach.cast("int") - down_breach.cast("int"))
        .cast("int")
    )


def band_reliability(windows: DataFrame) -> DataFrame:
    """Implied-volatility band from Monday's first hour and the score of each window."""
    c = F.col("mon_1h_close")
    move = c * F.col("vix_mon_close") / 100 * F.sqrt(F.col("week_num") * 7 / 365.0)
    b = windows.select(*KEYS, (c - move).alias("lower"), (c + move).alias("upper"), "n_week_high", "n_week_low",
                       "exp_close", "total_range", "mon_1h_close", "vix_mon_close")
    b = b.withColumn("score", reliability_score(F.col("upper"), F.col("lower"), F.col("n_week_high"), F.col("n_week_low"), F.col("exp_close")))
    running = F.sum(F.coalesce(F.col("score"), F.lit(0))).over(_ordered().rowsBetween(Window.unboundedPreceding, 0))
    return b.withColumn("running_score", running.cast("long"))


def reliability_summary(scored: DataFrame) -> DataFrame:
    """Per (symbol, week_num): count per score and positive, negative, net totals."""
    s = F.col("score")
    return scored.groupBy("symbol", "week_num").agg(
        *[F.count_if(s == k).alias(f"n_score_{'m' if k < 0 else ''}{abs(k)}") for k in (1, 0, -1, -2)],
        F.count_if(s.isNull()).alias("n_unscored"),
        F.sum(F.when(s > 0, s).otherwise(0)).cast("long").alias("positive"),
        F.sum(F.when(s < 0, s).otherwise(0)).cast("long").alias("negative"),
        F.sum(F.coalesce(s, F.lit(0))).cast("long").alias("net"),
    )


def historical_range_bands(metrics: DataFrame, windows: DataFrame) -> DataFrame:
    """Bands from the mean range of strictly earlier windows, symmetric or skewed."""
    prior = _ordered().rowsBetween(Window.unboundedPreceding, -1)
    j = metrics.join(windows.select(*KEYS, "mon_1h_close"), on=KEYS)
    j = j.withColumns({"R": F.avg("total_pct").over(prior), "U": F.avg("upside_pct").over(prior), "Dn": F.avg("downside_pct").over(prior)})
    c, R = F.col("mon_1h_close"), F.col("R")
    ok = R.isNotNull() & (R != 0)
    return j.select(
        *KEYS,
        F.when(ok, c * (1 - R / 200)).alias("sym_lower"), F.when(ok, c * (1 + R / 200)).alias("sym_upper"),
        F.when(ok, c * (1 - F.col("Dn") / R * R / 100)).alias("skew_lower"),
        F.when(ok, c * (1 + F.col("U") / R * R / 100)).alias("skew_upper"),
    )


def range_strategy_labels(metrics: DataFrame, windows: DataFrame, low: float = 2.0, high: float = 5.0, vix_level: float = 25.0) -> DataFrame:
    """low / medium / high range against the historical quartiles and against fixed levels."""
    q = metrics.groupBy("symbol", "week_num").agg(F.percentile("total_pct", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    j = metrics.join(q, on=["symbol", "week_num"]).join(windows.select(*KEYS, "vix_mon_close"), on=KEYS)
    r = F.col("total_pct")

    def label(lo: Column, hi: Column) -> Column:
        return F.when(r.isNull(), None).when(r < lo, "low").when(r > hi, "high").otherwise("medium")

    return j.select(*KEYS, label(F.col("_q")[0], F.col("_q")[1]).alias("label"), label(F.lit(low), F.lit(high)).alias("fixed_label"),
                    (F.col("vix_mon_close") > vix_level).alias("high_vix"))


def band_rows(bands: DataFrame) -> DataFrame:
    """Windows whose band and realised extremes are all known."""
    return bands.filter(F.col("upper").isNotNull() & F.col("lower").isNotNull() & F.col("n_week_high").isNotNull() & F.col("n_week_low").isNotNull())


def regression_metrics(pred: Column, actual: Column) -> list[Column]:
    """n, MSE, RMSE, MAE, R² (1 - SSE/SST, null if SST is 0), MAPE over non-zero actuals, mean error."""
    err = pred - actual
    n = F.count(F.lit(1))
    sse = F.sum(err * err)
    sst = F.var_pop(actual) * n
    return [
        n.alias("n"), F.avg(err * err).alias("mse"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
        F.when(sst > 0, 1 - sse / sst).alias("r2"),
        (F.avg(F.when(actual != 0, F.abs(err / actual))) * 100).alias("mape"),
        F.avg(err).alias("mean_error"),
    ]


def implied_band_accuracy(bands: DataFrame) -> DataFrame:
    rows = band_rows(bands)
    sides = rows.select("symbol", "week_num", F.explode(F.array(
        F.struct(F.lit("high").alias("side"), F.col("upper").alias("pred"), F.col("n_week_high").alias("actual")),
        F.struct(F.lit("low").alias("side"), F.col("lower").alias("pred"), F.col("n_week_low").alias("actual")),
    )).alias("s"), ((F.col("lower") <= F.col("n_week_low")) & (F.col("n_week_high") <= F.col("upper"))).alias("_covered")).select(
        "symbol", "week_num", "s.*", "_covered")
    p, a = F.col("pred"), F.col("actual")
    within = F.try_divide(F.abs(p - a), a) * 100 <= 1
    return sides.groupBy("symbol", "week_num", "side").agg(
        *regression_metrics(p, a),
        (F.avg(F.when(within, 1.0).otherwise(0.0)) * 100).alias("pct_within_1"),
        (F.avg(F.col("_covered").cast("double")) * 100).alias("coverage"),
    )


def direction_accuracy(bands: DataFrame) -> DataFrame:
    rows = bands.filter(F.col("upper").isNotNull() & F.col("lower").isNotNull() & F.col("total_range").isNotNull()).select(
        "symbol", "week_num", "mon_date", (F.col("upper") - F.col("lower")).alias("pred"), F.col("total_range").alias("act"))
    w = _ordered()
    dp, da = F.col("pred") - F.lag("pred").over(w), F.col("act") - F.lag("act").over(w)
    d = rows.select("symbol", "week_num", dp.alias("dp"), da.alias("da"))
    agree = ((F.col("dp") > 0) & (F.col("da") > 0)) | ((F.col("dp") <= 0) & (F.col("da") <= 0))
    return d.groupBy("symbol", "week_num").agg(F.count("dp").alias("pairs"), F.count_if(F.col("dp").isNotNull() & agree).alias("_agree")).select(
        "symbol", "week_num", "pairs", F.when(F.col("pairs") > 0, F.col("_agree") / F.col("pairs") * 100).alias("pct"))


def slice_metrics(bands: DataFrame, min_rows: int = 30) -> DataFrame:
    rows = band_rows(bands)
    med = rows.groupBy("symbol", "week_num").agg(F.percentile("vix_mon_close", 0.5).alias("_med"))
    r = rows.join(med, on=["symbol", "week_num"])
    half = F.when(F.col("vix_mon_close") > F.col("_med"), "high").otherwise("low")
    tagged = r.select("symbol", "week_num", F.col("upper").alias("pred"), F.col("n_week_high").alias("actual"), F.explode(F.array(
        F.struct(F.lit("year").alias("slice_kind"), F.year("mon_date").cast("string").alias("slice")),
        F.struct(F.lit("vix_half").alias("slice_kind"), half.alias("slice")),
    )).alias("t")).select("symbol", "week_num", "pred", "actual", "t.*")
    err = F.col("pred") - F.col("actual")
    return tagged.groupBy("symbol", "week_num", "slice_kind", "slice").agg(
        F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg("actual").alias("mean_actual"), F.avg(err).alias("bias")
    ).filter(F.col("n") >= min_rows)


def signal_pnl(bands: DataFrame) -> DataFrame:
    """Long volatility when the band width exceeds the mean realised range, else short."""
    rows = bands.filter(F.col("upper").isNotNull() & F.col("lower").isNotNull() & F.col("total_range").isNotNull())
    c = F.col("mon_1h_close")
    r = rows.select(*KEYS, (F.try_divide(F.col("upper") - F.col("lower"), c) * 100).alias("pred"), (F.try_divide("total_range", c) * 100).alias("actual"))
    r = r.withColumn("m", F.avg("actual").over(Window.partitionBy("symbol", "week_num")))
    long = F.col("pred") > F.col("m")
    r = r.withColumns({"position": F.when(long, "long").otherwise("short"),
                       "pnl": F.when(long, (F.col("actual") - F.col("m")) * 100).otherwise((F.col("m") - F.col("actual")) * 100)})
    return r.withColumn("cum_pnl", F.sum("pnl").over(_ordered().rowsBetween(Window.unboundedPreceding, 0))).select(
        *KEYS, "position", "pnl", "cum_pnl")


def signal_summary(pnl: DataFrame) -> DataFrame:
    wins, losses = F.when(F.col("pnl") > 0, F.col("pnl")), F.when(F.col("pnl") < 0, F.col("pnl"))
    return pnl.groupBy("symbol", "week_num").agg(
        F.count(F.lit(1)).alias("n"), (F.avg((F.col("pnl") > 0).cast("double")) * 100).alias("win_rate"),
        F.avg(wins).alias("mean_win"), F.avg(losses).alias("mean_loss"),
        F.try_divide(F.sum(wins), F.abs(F.sum(losses))).alias("profit_factor"),
    )


def bootstrap_intervals(bands: DataFrame, draws: int = 100, alpha: float = 0.05, seed: int = 42) -> DataFrame:
    """Percentile intervals from resampled residuals (actual high minus band upper) per era.

    Each of the ``draws`` draws resamples a whole group with replacement: a hash of (seed, group,
    draw, position) picks a row number of the sorted residuals. The interval width is the mean over
    the draws of each one's percentile range. A group is one instrument's history in an era, so its
    residuals are kept as an array, and the drawn values are neither joined nor shuffled.
    """
    rows = band_rows(bands).select("symbol", "week_num", era_of("mon_date").alias("era"), (F.col("n_week_high") - F.col("upper")).alias("resid"))
    g = ["symbol", "week_num", "era"]
    # A set number of partitions: the rows are few, but each is drawn about ``draws`` times.
    spread = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *g)
    groups = spread.groupBy(*g).agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list("resid")).alias("_sorted"))
    draw = groups.withColumn("draw", F.explode(F.sequence(F.lit(0), F.lit(draws - 1))))
    picked = F.transform(F.sequence(F.lit(1), F.col("n").cast("int")), lambda pos: F.get(
        "_sorted", F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in g], F.col("draw"), pos), F.col("n")).cast("int")))
    drawn = draw.select(*g, "n", F.sort_array(picked).alias("_drawn"))
    width = _quantile_of_sorted("_drawn", 1 - alpha / 2) - _quantile_of_sorted("_drawn", alpha / 2)
    return drawn.select(*g, "n", width.alias("_width")).groupBy(*g).agg(F.first("n").alias("n"), F.avg("_width").alias("mean_width"))


def _quantile_of_sorted(values: str, p: float) -> Column:
    """Quantile of a sorted array with linear interpolation."""
    at = F.lit(p) * (F.size(values) - 1)
    low, high = F.floor(at).cast("int"), F.ceil(at).cast("int")
    return F.when(low == high, F.get(values, low)).otherwise((high - at) * F.get(values, low) + (at - low) * F.get(values, high))
