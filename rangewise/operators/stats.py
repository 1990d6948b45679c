"""Descriptive statistics over window and bar tables.

Percentiles are exact with linear interpolation between order statistics (Spark's
``percentile``). Groups are per instrument unless stated, so each group is bounded by one
instrument's history.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rangewise.config import ERA_CUTOFF
from rangewise.functions.columns import clean_double, pct_change, pct_of
from rangewise.operators.neighbours import distributed_rank


def quantiles(c: str | Column, probs: list[float]) -> Column:
    """Exact percentiles with linear interpolation."""
    return F.percentile(F.col(c) if isinstance(c, str) else c, F.array(*[F.lit(float(p)) for p in probs]))


def describe(c: str | Column) -> list[Column]:
    """n, mean, median (interpolated) and sample std of non-null values."""
    col = F.col(c) if isinstance(c, str) else c
    return [
        F.count(col).alias("n"),
        F.avg(col).alias("mean"),
        F.percentile(col, 0.5).alias("median"),
        F.stddev_samp(col).alias("std"),
    ]


# ---------------------------------------------------------------- window metrics


def weekly_range_metrics(windows: DataFrame) -> DataFrame:
    """Total, upside and downside move of each window, in points and % of Monday's first-hour close."""
    hi, lo, c = F.col("n_week_high"), F.col("n_week_low"), F.col("mon_1h_close")
    total, up, down = hi - lo, hi - c, c - lo
    return windows.select(
        "symbol", "week_num", "mon_date",
        total.alias("total"), up.alias("upside"), down.alias("downside"),
        pct_of(total, c).alias("total_pct"), pct_of(up, c).alias("upside_pct"), pct_of(down, c).alias("downside_pct"),
        (up > 0).alias("up_flag"), (down > 0).alias("down_flag"),
    )


def column_profile(windows: DataFrame, by: str = "week_num") -> DataFrame:
    """count, nulls, mean, std, min, quartiles, max of every DOUBLE column per ``by``.

    Quartiles are read off at their ranks, so no task holds all values of a column.
    """
    cols = [f.name for f in windows.schema.fields if f.dataType.typeName() == "double"]
    long = windows.select(by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in cols
    ])).alias("kv")).select(F.struct(by, "kv.column").alias("of"), "kv.value")
    profile = long.groupBy("of").agg(
        F.count("value").alias("count"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    ranked = distributed_rank(long.filter(F.col("value").isNotNull()), "of", ["value"]).join(profile.select("of", "count"), "of")

    def quartile(share: float) -> Column:
        at = (F.col("count") - 1) * share + 1
        low, high = (F.max(F.when(F.col("rank") == side(at), F.col("value"))) for side in (F.floor, F.ceil))
        return low + (high - low) * F.max(at - F.floor(at))

    shares = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    quartiles = ranked.groupBy("of").agg(*[quartile(q).alias(name) for name, q in shares.items()])
    return profile.join(quartiles, "of", "left").select("of.*", "count", "nulls", "mean", "std", "min", *shares, "max")


def range_percentiles(metrics: DataFrame) -> DataFrame:
    """p10..p95 of total, upside and downside % per instrument and horizon."""
    probs = [0.10, 0.25, 0.50, 0.75, 0.90, 0.95]
    names = ["p10", "p25", "p50", "p75", "p90", "p95"]
    long = metrics.select("symbol", "week_num", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("v")) for m in ("total_pct", "upside_pct", "downside_pct")
    ])).alias("kv")).select("symbol", "week_num", "kv.metric", "kv.v")
    agg = long.groupBy("symbol", "week_num", "metric").agg(F.count("v").alias("n"), F.percentile("v", F.array(*[F.lit(p) for p in probs])).alias("q"))
    return agg.select("symbol", "week_num", "metric", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def range_exceedance(metrics: DataFrame, thresholds: range = range(1, 11)) -> DataFrame:
    """Percent of weeks whose upside or downside reached each whole-percent threshold."""
    rows = metrics.filter(F.col("upside_pct").isNotNull() & F.col("downside_pct").isNotNull())
    t = rows.withColumn("threshold", F.explode(F.array(*[F.lit(int(x)) for x in thresholds])))
    up = F.col("upside_pct") >= F.col("threshold")
    down = F.col("downside_pct") >= F.col("threshold")

    def pct(cond: Column) -> Column:
        return F.avg(F.when(cond, 1.0).otherwise(0.0)) * 100

    return t.groupBy("symbol", "week_num", "threshold").agg(
        F.count(F.lit(1)).alias("n"), pct(up).alias("up_pct"), pct(down).alias("down_pct"),
        pct(up | down).alias("either_pct"), pct(up & down).alias("both_pct"),
    )


def quantile_bins(df: DataFrame, value: str, by: list[str], q: int = 4, out: str = "bin") -> DataFrame:
    """Right-closed quantile bins 1..q of ``value`` within ``by`` groups.

    Edges are the quantiles 0, 1/q, ..., 1 (linear interpolation). A value's bin is one plus the
    number of inner edges strictly below it, so the first bin includes the minimum. When edges
    tie, q equal-width bins between min and max are used, at most as many as distinct values;
    a single distinct value gives bin 1. Null values get a null bin.
    """
    probs = [i / q for i in range(q + 1)]
    stats = df.groupBy(*by).agg(
        F.percentile(value, F.array(*[F.lit(p) for p in probs])).alias("_edges"),
        F.min(value).alias("_min"), F.max(value).alias("_max"), F.count_distinct(value).alias("_nd"),
    )
    k = F.least(F.lit(q), F.col("_nd"))
    width = F.sequence(F.lit(1), F.greatest(k - 1, F.lit(1)))
    equal_inner = F.transform(width, lambda j: F.col("_min") + (F.col("_max") - F.col("_min")) * j / k)
    v = F.col(value)
    quantile_bin = F.size(F.filter(F.slice("_edges", 2, q - 1), lambda e: e < v)) + 1
    equal_bin = F.when(k <= 1, F.lit(1)).otherwise(F.size(F.filter(equal_inner, lambda e: e < v)) + 1)
    tied = F.size(F.array_distinct("_edges")) < q + 1
    b = F.when(v.isNull(), F.lit(None)).when(tied, equal_bin).otherwise(quantile_bin)
    joined = df.join(stats, on=by, how="left")
    return joined.withColumn(out, b.cast("int")).drop("_edges", "_min", "_max", "_nd")


def vix_class_stats(metrics: DataFrame, bins: DataFrame) -> DataFrame:
    rows = metrics.join(bins.select("symbol", "week_num", "mon_date", "bin"), on=["symbol", "week_num", "mon_date"], how="left")
    return rows.filter(F.col("total_pct").isNotNull()).groupBy("symbol", "week_num", "bin").agg(*describe("total_pct"))


def range_seasonality(weekly: DataFrame, daily: DataFrame) -> DataFrame:
    """Range % by month, quarter and year of a week's first bar, and by weekday of daily bars."""
    w = weekly.select("symbol", "first_day", F.col("range_pct_close").alias("v"))
    units = [("month", F.month("first_day")), ("quarter", F.quarter("first_day")), ("year", F.year("first_day"))]
    parts = [w.select("symbol", F.lit(u).alias("unit"), e.cast("int").alias("value"), "v") for u, e in units]
    parts.append(daily.select("symbol", F.lit("weekday").alias("unit"), F.weekday("trade_date").cast("int").alias("value"), F.col("range_pct").alias("v")))
    long = reduce(DataFrame.unionByName, parts)
    return long.groupBy("symbol", "unit", "value").agg(*describe("v"))


def _pair_moments(cols: list[str], by: str):
    """mapInPandas body: per partition and ``by`` value, co-moment sums of every column pair over
    rows where both are present (masked matrix products)."""
    import numpy as np
    import pandas as pd

    p = len(cols)
    a_idx, b_idx = np.divmod(np.arange(p * p), p)

    def run(batches):
        acc: dict = {}
        for pdf in batches:
            for key, g in pdf.groupby(by):
                x = g[cols].to_numpy(dtype="float64", na_value=np.nan)
                m = (~np.isnan(x)).astype("float64")
                x0 = np.where(m > 0, x, 0.0)
                parts = (m.T @ m, x0.T @ m, m.T @ x0, (x0 * x0).T @ m, m.T @ (x0 * x0), x0.T @ x0)
                acc[key] = parts if key not in acc else tuple(u + v for u, v in zip(acc[key], parts))
        for key, (n, sa, sb, saa, sbb, sab) in acc.items():
            yield pd.DataFrame({
                by: key, "a": a_idx, "b": b_idx, "n": n.ravel(), "sa": sa.ravel(), "sb": sb.ravel(),
                "saa": saa.ravel(), "sbb": sbb.ravel(), "sab": sab.ravel(),
            })

    return run


def correlation_matrix(df: DataFrame, cols: list[str], by: str = "week_num") -> DataFrame:
    """Pearson r for every ordered pair of ``cols`` within ``by``, on pairwise-complete rows.

    Each task reduces its rows to co-moment sums per column pair with NumPy; Spark then sums the
    (pairs x partitions) partial rows per pair, so the shuffle is independent of the row count.
    r is null below two rows or when either side has zero variance.
    """
    schema = f"{by} {df.schema[by].dataType.simpleString()}, a int, b int, n double, sa double, sb double, saa double, sbb double, sab double"
    partial = df.select(by, *[F.col(c).cast("double") for c in cols]).mapInPandas(_pair_moments(cols, by), schema)
    sums = partial.groupBy(by, "a", "b").agg(*[F.sum(c).alias(c) for c in ("n", "sa", "sb", "saa", "sbb", "sab")])
    n = F.col("n")
    var_a = F.col("saa") - F.col("sa") * F.col("sa") / n
    var_b = F.col("sbb") - F.col("sb") * F.col("sb") / n
    cov = F.col("sab") - F.col("sa") * F.col("sb") / n
    # Sums of squares below rounding noise of the raw moments count as zero variance.
    flat_a = var_a <= F.col("saa") * 1e-12
    flat_b = var_b <= F.col("sbb") * 1e-12
    r = F.when((n >= 2) & ~flat_a & ~flat_b, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(var_a * var_b))))
    r = F.when(F.col("a") == F.col("b"), F.when(r.isNotNull(), F.lit(1.0))).otherwise(r)
    names = F.array(*[F.lit(c) for c in cols])
    return sums.select(by, F.element_at(names, F.col("a") + 1).alias("col_a"), F.element_at(names, F.col("b") + 1).alias("col_b"),
                       n.cast("long").alias("n"), r.alias("r"))


def vix_range_fit(weekly: DataFrame) -> DataFrame:
    """OLS of weekly range % on the week's first VIX per instrument, with r, R², MAE and MAPE."""
    rows = weekly.filter(F.col("range_pct_close").isNotNull() & F.col("vix_first").isNotNull()).select(
        "symbol", F.col("vix_first").alias("x"), F.col("range_pct_close").alias("y")
    )
    fit = rows.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("x", "y").alias("_cxy"), F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"), F.avg("x").alias("_mx"), F.avg("y").alias("_my"),
    )
    ok = (F.col("n") >= 3) & (F.col("_vx") > 0)
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    fit = fit.withColumns({"slope": slope}).withColumn("intercept", F.when(ok, F.col("_my") - F.col("slope") * F.col("_mx")))
    fit = fit.withColumn("r", F.when(ok & (F.col("_vy") > 0), F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))))
    err = rows.join(fit.select("symbol", "slope", "intercept"), on="symbol").withColumn(
        "fitted", F.col("intercept") + F.col("slope") * F.col("x")
    ).groupBy("symbol").agg(
        F.avg(F.abs(F.col("fitted") - F.col("y"))).alias("mae"),
        (F.avg(F.when(F.col("y") != 0, F.abs((F.col("y") - F.col("fitted")) / F.col("y")))) * 100).alias("mape"),
    )
    return fit.join(err, on="symbol", how="left").select(
        "symbol", "n", "slope", "intercept", "r", (F.col("r") * F.col("r")).alias("r2"),
        F.when(ok, F.col("mae")).alias("mae"), F.when(ok, F.col("mape")).alias("mape"),
    )


def range_histogram(metrics: DataFrame, bins: int = 20) -> DataFrame:
    """Equal-width histogram of total_pct per (symbol, week_num) with box statistics on each row."""
    rows = metrics.filter(F.col("total_pct").isNotNull())
    g = rows.groupBy("symbol", "week_num").agg(
        F.min("total_pct").alias("_lo"), F.max("total_pct").alias("_hi"),
        F.percentile("total_pct", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    idx = F.when(F.col("_hi") == F.col("_lo"), 0).otherwise(
        F.least(F.floor((F.col("total_pct") - F.col("_lo")) / width), F.lit(bins - 1))
    ).cast("int")
    counts = rows.join(g.select("symbol", "week_num", "_lo", "_hi"), on=["symbol", "week_num"]).withColumn("bin", idx).groupBy(
        "symbol", "week_num", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = g.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, on=["symbol", "week_num", "bin"], how="left")
    return out.select(
        "symbol", "week_num", "bin",
        (F.col("_lo") + width * F.col("bin")).alias("lo"),
        F.when(F.col("bin") == bins - 1, F.col("_hi")).otherwise(F.col("_lo") + width * (F.col("bin") + 1)).alias("hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"),
    )


def range_density(metrics: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of total_pct at equally spaced ``points`` per (symbol, week_num).

    The bandwidth is the sample deviation times n^(-1/5). Each value adds its share to every point and
    the shares are averaged before the shuffle, so the work grows with the values. Groups with fewer
    than two distinct values have no curve.
    """
    rows = metrics.select("symbol", "week_num", clean_double("total_pct").alias("v")).dropna(subset=["v"])
    groups = rows.groupBy("symbol", "week_num").agg(
        F.min("v").alias("lo"), F.max("v").alias("hi"), (F.stddev_samp("v") * F.pow(F.count("v"), F.lit(-0.2))).alias("width")).filter("lo < hi")
    number = F.col("point")
    x = F.when(number == points - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("hi") - F.col("lo")) * number / (points - 1))
    share = F.exp(-F.pow((F.col("x") - F.col("v")) / F.col("width"), 2) / 2) / (F.col("width") * math.sqrt(2 * math.pi))
    spread = rows.join(groups, on=["symbol", "week_num"]).withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
    return spread.withColumn("x", x).groupBy("symbol", "week_num", "point", "x").agg(F.avg(share).alias("density"))


def vix_volume_scenarios(three_week: DataFrame, windows: DataFrame) -> DataFrame:
    """Range statistics for high/low VIX crossed with high/low Monday volume (median splits)."""
    vix = windows.filter(F.col("week_num") == 3).select("symbol", F.col("mon_date").alias("monday_date"), "vix_mon_close")
    rows = three_week.join(vix, on=["symbol", "monday_date"], how="inner").withColumn(
        "range_pct", pct_of(F.col("three_week_high") - F.col("three_week_low"), "monday_close")
    )
    med = rows.groupBy("symbol").agg(F.percentile("vix_mon_close", 0.5).alias("_mv"), F.percentile("monday_volume", 0.5).alias("_mvol"))
    r = rows.join(med, on="symbol")
    hv, lv = F.col("vix_mon_close") > F.col("_mv"), F.col("vix_mon_close") <= F.col("_mv")
    hvol, lvol = F.col("monday_volume") > F.col("_mvol"), F.col("monday_volume") <= F.col("_mvol")
    scen = (
        F.when(hv & hvol, "High VIX High Volume").when(hv & lvol, "High VIX Low Volume")
        .when(lv & hvol, "Low VIX High Volume").when(lv & lvol, "Low VIX Low Volume").otherwise("Other")
    )
    return r.withColumn("scenario", scen).groupBy("symbol", "scenario").agg(
        *describe("range_pct"), (F.avg(F.when(F.col("range_pct") > 5, 1.0).when(F.col("range_pct").isNotNull(), 0.0)) * 100).alias("pct_over_5")
    )


def era_of(date_col: str, cutoff: str = ERA_CUTOFF) -> Column:
    return F.when(F.col(date_col) < F.lit(cutoff).cast("date"), "before").otherwise("after")


def era_comparison(metrics: DataFrame, cutoff: str = ERA_CUTOFF) -> DataFrame:
    """Range statistics before and from ``cutoff`` with the percentage change."""
    m = metrics.withColumn("era", era_of("mon_date", cutoff))
    stats = {
        "mean_total_pct": F.avg("total_pct"), "median_total_pct": F.percentile("total_pct", 0.5),
        "std_total_pct": F.stddev_samp("total_pct"), "mean_upside_pct": F.avg("upside_pct"),
        "mean_downside_pct": F.avg("downside_pct"),
    }
    g = m.groupBy("symbol", "week_num").pivot("era", ["before", "after"]).agg(*[v.alias(k) for k, v in stats.items()])
    long = g.select("symbol", "week_num", F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(f"before_{k}").alias("value_before"), F.col(f"after_{k}").alias("value_after"))
        for k in stats
    ])).alias("e")).select("symbol", "week_num", "e.*")
    return long.withColumn("change_pct", F.when(F.col("value_before") != 0, pct_change("value_after", "value_before")))


def option_payoffs(metrics: DataFrame, premiums: range = range(1, 6), wing: float = 3.0, cutoff: str = ERA_CUTOFF) -> DataFrame:
    """Proxy payoffs of long and short straddles and an iron condor from realised range %."""
    r = F.col("total_pct")
    rows = metrics.filter(r.isNotNull()).withColumn("era", era_of("mon_date", cutoff)).withColumn(
        "premium", F.explode(F.array(*[F.lit(int(p)) for p in premiums]))
    )
    p = F.col("premium").cast("double")
    long = F.greatest(r - 2 * p, -2 * p)
    condor = F.when(r <= p + wing, p).otherwise(p - wing)
    s = rows.select("symbol", "week_num", "era", "premium", F.explode(F.array(
        F.struct(F.lit("long").alias("strategy"), long.alias("payoff")),
        F.struct(F.lit("short").alias("strategy"), (-long).alias("payoff")),
        F.struct(F.lit("condor").alias("strategy"), condor.alias("payoff")),
    )).alias("s")).select("symbol", "week_num", "era", "premium", "s.*")
    return s.groupBy("symbol", "week_num", "era", "premium", "strategy").agg(
        F.count(F.lit(1)).alias("n"), F.avg("payoff").alias("mean"),
        (F.avg(F.when(F.col("payoff") > 0, 1.0).otherwise(0.0)) * 100).alias("win_pct"),
    )


def vix_quintile_impact(price: DataFrame, vix_by_symbol_bars: DataFrame, daily: DataFrame) -> DataFrame:
    """Bar returns and daily ranges across VIX quintiles of each instrument.

    ``vix_by_symbol_bars`` holds (symbol, ts, vix) already re-keyed to instruments.
    """
    bars = price.select("symbol", "ts", "close", F.to_date("ts").alias("trade_date")).join(
        vix_by_symbol_bars, on=["symbol", "ts"], how="inner"
    )
    w = Window.partitionBy("symbol", "trade_date").orderBy("ts")
    bars = bars.withColumn("ret", pct_change("close", F.lag("close").over(w)))
    binned = quantile_bins(bars, "vix", ["symbol"], q=5, out="quintile")
    binned = binned.join(daily.select("symbol", "trade_date", "range_pct"), on=["symbol", "trade_date"], how="left")
    return binned.groupBy("symbol", "quintile").agg(
        F.avg("vix").alias("mean_vix"), F.stddev_samp("ret").alias("ret_std"),
        F.count(F.lit(1)).alias("n_bars"), F.avg("range_pct").alias("mean_range_pct"),
    )


def assign_windows(df: DataFrame, date_col: str, by: str, length_days: int, step_days: int) -> DataFrame:
    """Every window ``[start, start + length_days)`` containing each row, windows starting at the
    first date of its ``by`` group and every ``step_days`` after (columns ``window`` and
    ``window_start`` added; a row appears once per window holding it).

    A row falls in at most ``ceil(length / step)`` windows, so it is assigned by a bounded
    explode rather than a join against a window list.
    """
    origin = df.groupBy(by).agg(F.min(date_col).alias("_origin"))
    per = -(-length_days // step_days)
    j = df.join(origin, on=by).withColumn("_k", F.floor(F.datediff(date_col, "_origin") / step_days).cast("int"))
    j = j.withColumn("window", F.explode(F.sequence(F.greatest(F.col("_k") - (per - 1), F.lit(0)), F.col("_k"))))
    j = j.withColumn("window_start", F.date_add("_origin", F.col("window") * step_days))
    return j.filter(F.col(date_col) < F.date_add("window_start", length_days)).drop("_origin", "_k")
