"""Queries that fit, register, rank and apply the supervised range models, and replay them in a
point-in-time backtest. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rangewise.config import ERA_CUTOFF, checkpoint_dir
from rangewise.operators import asof, classifiers, clusters, features, ledger, models, stats, targets
from rangewise.operators.daily import day_summary, vix_by_symbol
from rangewise.plans.inputs import Inputs
from rangewise.sources.tables import write_table

KEYS = ["symbol", "week_num", "mon_date"]
OHLC = ("open", "high", "low", "close")
MIN_WINDOW_ROWS = 10


def _train(i: Inputs) -> DataFrame:
    # The feature table is materialised once: the split and every fit read the checkpoint, which
    # also keeps the optimiser from re-deriving constraints over the whole window plan per fit.
    checkpoint_dir(i.spark)
    table = i.features
    split = clusters.holdout_split(table)
    return models.train_models(i.spark, table, split, models.registry_dir(i.spark, i.data_dir))


def _registry(i: Inputs) -> DataFrame:
    """The registry metadata for this data folder, training the models when none is stored."""
    root = models.registry_dir(i.spark, i.data_dir)
    try:
        return i.spark.read.parquet(f"{root}/_metadata")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return _train(i)


def train_range_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and register every (horizon, target, model type); one leaderboard row per model."""
    meta = _train(Inputs(spark, data_dir))
    return models.leaderboard(meta).select("week_num", "target", "model_type", "n_train", "n_test", "rmse", "mae", "r2")


def model_registry_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved model with its key, training time, feature list and metrics."""
    meta = _registry(Inputs(spark, data_dir)).filter(F.col("n_train") > 0)  # fits that failed left no model
    return meta.select("target", "week_num", "model_type", "training_date", "feature_columns",
                       F.map_filter("metrics", lambda k, v: v.isNotNull()).alias("metrics"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean per-metric rank of each model and the best model per horizon and target."""
    return models.rank_models(models.leaderboard(_registry(Inputs(spark, data_dir))))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 most important features of each registered model."""
    return models.top_importances(_registry(Inputs(spark, data_dir)))


def _first_hour_days(i: Inputs) -> DataFrame:
    """First-hour price and VIX OHLC of every trading day with a first-hour price bar."""
    p = day_summary(i.price, hours=i.hours).filter(F.col("h1_n") > 0).select(
        "symbol", "trade_date", *[F.col(f"h1_{c}").alias(f"mon_1h_{c}") for c in OHLC])
    v = vix_by_symbol(day_summary(i.vix, key="vol_symbol", hours=i.hours), i.instruments).select(
        "symbol", "trade_date", *[F.col(f"h1_{c}").alias(f"vix_mon_{c}") for c in OHLC])
    return p.join(v, on=["symbol", "trade_date"], how="left").withColumn(
        "mon_1h_range", F.col("mon_1h_high") - F.col("mon_1h_low"))


def _rolling_asof(i: Inputs, requests: DataFrame, id_col: str, date_col: str) -> DataFrame:
    """Latest Monday rolling features per (request, week_num) on or before the request date."""
    mf = features.rolling_features(i.windows, require_complete=False).select("symbol", "week_num", "mon_date", *models.ROLLING_FEATURES)
    j = requests.select(id_col, "symbol", "week_num", date_col).join(mf, on=["symbol", "week_num"]).filter(F.col("mon_date") <= F.col(date_col))
    latest = j.groupBy(id_col, "week_num").agg(F.max_by(F.struct(*models.ROLLING_FEATURES), "mon_date").alias("r"))
    return latest.select(id_col, "week_num", "r.*")


def _horizons(df: DataFrame, i: Inputs) -> DataFrame:
    return df.withColumn("week_num", F.explode(F.array(*[F.lit(int(h)) for h in i.hours.horizons])))


def _latest_rows(i: Inputs) -> DataFrame:
    """Newest first-hour features of every instrument, one row per horizon, with the latest
    rolling features on or before that day (req_id = symbol|week_num)."""
    days = _first_hour_days(i)
    latest = days.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in days.columns if c != "symbol"]), "trade_date").alias("d")).select(
        "symbol", "d.*").withColumnRenamed("trade_date", "feature_date")
    req = _horizons(latest, i).withColumn("req_id", F.concat_ws("|", "symbol", F.col("week_num").cast("string")))
    return req.join(_rolling_asof(i, req, "req_id", "feature_date"), on=["req_id", "week_num"], how="left").checkpoint()


def predict_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble prediction per instrument, horizon and target from the newest first-hour features."""
    i = Inputs(spark, data_dir)
    meta = _registry(i)
    rows = _latest_rows(i)
    preds = models.score(spark, meta, rows, ["req_id", "symbol", "feature_date"])
    ens = models.ensemble(preds, ["req_id", "symbol", "feature_date"])
    return ens.select("symbol", "week_num", "target", "feature_date", "n_models", "ensemble")


# Scenario axes: percent moves of Monday's first-hour prices and of its VIX levels.
PRICE_STEPS = (-5.0, -2.5, 0.0, 2.5, 5.0)
VIX_STEPS = (-20.0, -10.0, 0.0, 10.0, 20.0)
# Monday VIX closes tried one at a time in the sensitivity study.
VIX_LEVELS = (10.0, 12.5, 15.0, 17.5, 20.0, 25.0, 30.0, 40.0)


def _step_name(v: float) -> str:
    return ("m" if v < 0 else "p" if v > 0 else "") + f"{abs(v):g}".replace(".", "_")


def scenario_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ensemble prediction of each instrument's latest row with its first-hour prices moved by
    each of ``PRICE_STEPS`` and its VIX by each of ``VIX_STEPS`` (percent), one row per price step
    and per VIX step the prediction (``vix_<step>``) and the recomputed price-to-VIX ratio
    (``price_to_vix_<step>``). The 25 scenarios are a fixed array exploded per row."""
    i = Inputs(spark, data_dir)
    meta = _registry(i)
    rows = _latest_rows(i)
    steps = F.array(*[F.struct(F.lit(p).alias("price_pct"), F.lit(v).alias("vix_pct")) for p in PRICE_STEPS for v in VIX_STEPS])
    scen = rows.withColumn("_s", F.explode(steps)).select("*", "_s.*").drop("_s")
    pf, vf = 1 + F.col("price_pct") / 100, 1 + F.col("vix_pct") / 100
    scen = scen.withColumns({
        **{f"mon_1h_{c}": F.col(f"mon_1h_{c}") * pf for c in OHLC}, "mon_1h_range": F.col("mon_1h_range") * pf,
        **{f"vix_mon_{c}": F.col(f"vix_mon_{c}") * vf for c in OHLC},
    }).withColumn("scen_id", F.concat_ws("|", "req_id", F.col("price_pct").cast("string"), F.col("vix_pct").cast("string")))
    ens = models.ensemble(models.score(spark, meta, scen, ["scen_id"]), ["scen_id"])
    ctx = scen.select("scen_id", "symbol", "price_pct", "vix_pct", F.col("mon_1h_close").alias("price_level"),
                      F.try_divide("mon_1h_close", "vix_mon_close").alias("price_to_vix"))
    j = ens.join(ctx, on="scen_id")
    at = {_step_name(v): F.col("vix_pct") == v for v in VIX_STEPS}
    return j.groupBy("symbol", "week_num", "target", "price_pct").agg(
        F.max("price_level").alias("price_level"),
        *[F.max(F.when(here, F.col("ensemble"))).alias(f"vix_{name}") for name, here in at.items()],
        *[F.max(F.when(here, F.col("price_to_vix"))).alias(f"price_to_vix_{name}") for name, here in at.items()])


def sensitivity_analysis(spark: SparkSession, data_dir: str, feature: str = "vix_mon_close",
                         values: tuple[float, ...] = VIX_LEVELS) -> DataFrame:
    """Ensemble prediction of each instrument's latest row with ``feature`` set to each listed
    value, and its change from the prediction of the unchanged row."""
    i = Inputs(spark, data_dir)
    meta = _registry(i)
    rows = _latest_rows(i)
    # Without a value the row stays as it is, which gives the base prediction.
    tried = F.array(F.lit(None).cast("double"), *[F.lit(float(v)) for v in values])
    varied = rows.withColumn("set_value", F.explode(tried)).withColumn(feature, F.coalesce("set_value", feature))
    ids = ["req_id", "symbol", "set_value"]
    ens = models.ensemble(models.score(spark, meta, varied, ids), ids)
    base = F.max(F.when(F.col("set_value").isNull(), F.col("ensemble"))).over(Window.partitionBy("req_id", "target"))
    return ens.withColumn("base_prediction", base).filter(F.col("set_value").isNotNull()).select(
        "symbol", "week_num", "target", F.lit(feature).alias("feature"), F.col("set_value").alias("value"),
        F.col("ensemble").alias("prediction"), "base_prediction",
        (F.col("ensemble") - F.col("base_prediction")).alias("change"))


def predict_latest_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One nested JSON record per instrument: inputs, per-model values and ensembles."""
    i = Inputs(spark, data_dir)
    meta = _registry(i)
    days = _first_hour_days(i)
    latest = days.groupBy("symbol").agg(F.max_by(F.struct(*[c for c in days.columns if c != "symbol"]), "trade_date").alias("d")).select(
        "symbol", "d.*").withColumnRenamed("trade_date", "feature_date")
    req = _horizons(latest, i).withColumn("req_id", F.concat_ws("|", "symbol", F.col("week_num").cast("string")))
    rows = req.join(_rolling_asof(i, req, "req_id", "feature_date"), on=["req_id", "week_num"], how="left").checkpoint()
    preds = models.score(spark, meta, rows, ["req_id", "symbol", "feature_date"])
    ens = models.ensemble(preds, ["req_id", "symbol", "feature_date"])
    per_model = preds.groupBy("symbol", "week_num", "target").agg(F.map_from_entries(F.collect_list(F.struct("model_type", "value"))).alias("models"))
    nested = ens.join(per_model, on=["symbol", "week_num", "target"]).groupBy("symbol", "feature_date").agg(
        F.collect_list(F.struct("week_num", "target", "n_models", "ensemble", "models")).alias("predictions"))
    inputs = latest.select("symbol", F.struct(*[c for c in latest.columns if c not in ("symbol",)]).alias("inputs"))
    return nested.join(inputs, on="symbol").select("symbol", F.to_json(F.struct("symbol", "inputs", "predictions"), {"ignoreNullFields": "false"}).alias("record"))


def predict_manual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score manual first-hour requests; unusable requests are marked invalid with null ensembles."""
    i = Inputs(spark, data_dir)
    meta = _registry(i)
    req = i.table("manual_features").withColumn("valid", models.valid_manual(i.table("manual_features")))
    rows = req.filter("valid").select(
        "request_id", F.col("week_num").cast("int").alias("week_num"),
        *[F.col(f"price_{c}").alias(f"mon_1h_{c}") for c in OHLC], *[F.col(f"vix_{c}").alias(f"vix_mon_{c}") for c in OHLC],
        (F.col("price_high") - F.col("price_low")).alias("mon_1h_range")).checkpoint()
    ens = models.ensemble(models.score(spark, meta, rows, ["request_id"]), ["request_id"])
    grid = req.select("request_id", "valid", F.explode(F.array(*[F.lit(t) for t in models.TARGETS])).alias("target"))
    return grid.join(ens.select("request_id", "target", "n_models", "ensemble"), on=["request_id", "target"], how="left").select(
        "request_id", "target", "valid", F.coalesce("n_models", F.lit(0)).alias("n_models"),
        F.when(F.col("valid"), F.col("ensemble")).alias("ensemble"))


def _backtest(i: Inputs) -> tuple[DataFrame, DataFrame]:
    """The requested tests with their point-in-time features, and each model's prediction for them."""
    meta = _registry(i)
    dates = i.table("backtest_dates")
    feats = asof.first_hour_features(dates, i.price, i.vix, i.instruments)
    base = dates.select("test_id", "symbol", F.col("week_num").cast("int").alias("week_num"), "test_date").join(
        feats.drop("symbol"), on="test_id")
    rows = base.filter(F.col("ok") & F.col("week_num").isNotNull()).select(
        "test_id", "symbol", "week_num", "feature_date",
        *[F.col(f"price_{c}").alias(f"mon_1h_{c}") for c in OHLC], *[F.col(f"vix_{c}").alias(f"vix_mon_{c}") for c in OHLC],
        (F.col("price_high") - F.col("price_low")).alias("mon_1h_range"))
    rows = rows.join(_rolling_asof(i, rows, "test_id", "feature_date"), on=["test_id", "week_num"], how="left").checkpoint()
    return base, models.score(i.spark, meta, rows, ["test_id"])


def backtest_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay registered models on requested dates with point-in-time features and score them."""
    i = Inputs(spark, data_dir)
    dates = i.table("backtest_dates")
    base, predictions = _backtest(i)
    ens = models.ensemble(predictions, ["test_id"], rule="mean")
    wide = ens.groupBy("test_id").agg(
        F.max(F.when(F.col("target") == "n_week_high", F.col("ensemble"))).alias("pred_n_week_high"),
        F.max(F.when(F.col("target") == "n_week_low", F.col("ensemble"))).alias("pred_n_week_low"),
        F.sum("n_models").alias("_n_models"))
    actual = asof.forward_actuals(dates, i.price).select("test_id", "start_date", "actual_high", "actual_low")
    led = base.join(wide, on="test_id", how="left").join(actual, on="test_id", how="left")
    status = F.when(~F.col("ok"), "Feature Prep Failed").when(F.col("start_date").isNull(), "Actuals Trading Days Not Found").otherwise("Completed")
    led = led.withColumn("status", status)
    scored = F.col("ok")
    fail = (F.coalesce(F.col("_n_models"), F.lit(0)) == 0).cast("int")
    reset = ((~(F.coalesce(F.col("_n_models"), F.lit(0)) == 0)) & F.col("start_date").isNotNull()).cast("int")
    w = Window.partitionBy("symbol", "week_num").orderBy("test_date", "test_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = led.filter(scored).withColumns({"_fail": fail, "_reset": reset}).withColumn("_grp", F.sum("_reset").over(w))
    wg = Window.partitionBy("symbol", "week_num", "_grp").orderBy("test_date", "test_id").rowsBetween(Window.unboundedPreceding, 0)
    counted = counted.withColumn("consecutive_failures", F.sum("_fail").over(wg).cast("int")).select("test_id", "consecutive_failures")
    out = led.join(counted, on="test_id", how="left")
    return out.select(
        "test_id", "symbol", "week_num", "test_date", "status", "pred_n_week_high", "pred_n_week_low", "actual_high", "actual_low",
        "consecutive_failures", F.coalesce(F.col("consecutive_failures") >= 3, F.lit(False)).alias("failure_alert"))


def ledger_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the models' predicted high and low held in each requested backtest, with running scores.

    The scored ledger and its summary are written beside the registered models.
    """
    i = Inputs(spark, data_dir)
    dates = i.table("backtest_dates").select("test_id", "symbol", F.col("week_num").cast("int").alias("week_num"), "test_date")
    _, predictions = _backtest(i)
    texts = lambda target: F.collect_list(F.when(F.col("target") == target, F.format_string("[%s]", F.col("value").cast("string"))))
    predicted = predictions.groupBy("test_id").agg(texts("n_week_high").alias("high_predictions"), texts("n_week_low").alias("low_predictions"))
    actual = asof.forward_actuals(i.table("backtest_dates"), i.price).select("test_id", "actual_high", "actual_low", "actual_close")
    scored = ledger.score_ledger(dates.join(predicted, "test_id", "left").join(actual, "test_id", "left"))
    root = models.registry_dir(spark, data_dir)
    scored = spark.read.schema(scored.schema).parquet(write_table(scored, f"{root}/_ledger"))
    write_table(ledger.ledger_summary(scored), f"{root}/_ledger_summary")
    return scored


def price_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted high, low, expected close and direction of each instrument's latest Monday, per horizon."""
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    rows = targets.target_rows(i.windows, stats.weekly_range_metrics(i.windows), features.range_labels(i.windows))
    found = targets.price_targets(rows, f"{models.registry_dir(spark, data_dir)}/price_targets")
    return found.select("symbol", "week_num", "mon_date", "c", "up_pct", "down_pct", "p_up", "high", "low", "expected_close", "direction")


def write_backtest_ledger(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the flattened ledger as CSV with dates as yyyy-MM-dd."""
    led = backtest_ledger(spark, data_dir).withColumn("test_date", F.date_format("test_date", "yyyy-MM-dd"))
    led.write.mode("overwrite").option("header", "true").csv(out_path)
    return out_path


def cross_era_evaluation(spark: SparkSession, data_dir: str, target: str = "total_range") -> DataFrame:
    """Fit a linear range model per horizon on each market era (before and from the era cutoff)
    and score it on the held-out later rows of every era: RMSE, MAE and R2 per (week_num,
    train_era, test_era). The held-out rows of each era are its last 20% of Mondays after a
    one-horizon gap, as in the main training split."""
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    era = F.when(F.col("mon_date") < F.lit(ERA_CUTOFF).cast("date"), "before").otherwise("after")
    table = i.features.withColumn("era", era).select(*KEYS, "era", *models.MONDAY_FEATURES, target).filter(
        F.col(target).isNotNull()).checkpoint()
    splits = None
    for name in ("before", "after"):
        part = clusters.holdout_split(table.filter(F.col("era") == name))
        splits = part if splits is None else splits.unionByName(part)
    data = table.join(splits, on=KEYS).checkpoint()
    rows = []
    for wk in sorted(r[0] for r in data.select("week_num").distinct().collect()):
        for train_era in ("before", "after"):
            train = data.filter((F.col("week_num") == wk) & (F.col("era") == train_era) & (F.col("split") == "train"))
            pipe = Pipeline(stages=[VectorAssembler(inputCols=list(models.MONDAY_FEATURES), outputCol="features"),
                                    LinearRegression(labelCol=target, featuresCol="features")])
            n_train = train.count()
            model = pipe.fit(train) if n_train else None
            for test_era in ("before", "after"):
                test = data.filter((F.col("week_num") == wk) & (F.col("era") == test_era) & (F.col("split") == "test"))
                m = models.errors(model.transform(test), target) if model else {"n": 0, "rmse": None, "mae": None, "r2": None}
                rows.append((wk, train_era, test_era, n_train, m["n"], m["rmse"], m["mae"], m["r2"]))
    return spark.createDataFrame(rows, "week_num int, train_era string, test_era string, n_train bigint, n_test bigint, "
                                       "rmse double, mae double, r2 double")


def rolling_evaluation(spark: SparkSession, data_dir: str, target: str = "total_range", length_weeks: int = 26,
                       step_weeks: int = 13, parallelism: int = 8) -> DataFrame:
    """Refit a linear range model on every ``length_weeks`` window of Mondays, stepping
    ``step_weeks``, per horizon; report RMSE and R2 on the latest fifth of the window, which the fit
    doesn't see, the mean Monday VIX and the volatility (sample std of the week-over-week % change
    of Monday's close) of each window.

    Windows start at the horizon's first Monday (``stats.assign_windows``). Those of fewer than
    ``MIN_WINDOW_ROWS`` rows or with a single Monday have no RMSE and R2.
    """
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    step, length = step_weeks * 7, length_weeks * 7
    table = i.features.filter(F.col(target).isNotNull())
    w = Window.partitionBy("symbol", "week_num").orderBy("mon_date")
    table = table.withColumn("_chg", (F.try_divide("mon_1h_close", F.lag("mon_1h_close").over(w)) - 1) * 100)
    j = stats.assign_windows(table, "mon_date", "week_num", length, step)
    cols = list(dict.fromkeys([*models.MONDAY_FEATURES, target, "vix_mon_close", "_chg"]))
    data = j.select("week_num", "window", "window_start", "mon_date", *cols)
    # In a folder for each window, so that a fit reads only its own rows.
    stored = write_table(data.hint("rebalance", "week_num", "window"), f"{checkpoint_dir(spark)}/rolling-windows-{uuid4()}", ["week_num", "window"])
    data = spark.read.schema(data.schema).parquet(stored)
    per_window = data.groupBy("week_num", "window", "window_start").agg(
        F.count(F.lit(1)).alias("n"), F.avg("vix_mon_close").alias("mean_vix"), F.stddev_samp("_chg").alias("volatility"),
        F.min("mon_date").alias("first"), F.max("mon_date").alias("last"))
    keys = per_window.select("week_num", "window", "first", "last", "n").collect()

    def fit(key):
        wk, win, first, last, n = key
        if n < MIN_WINDOW_ROWS or first == last:
            return wk, win, None, None
        held_out = F.col("mon_date") >= F.lit(min(last, first + timedelta(days=math.ceil(0.8 * ((last - first).days + 7)))))
        part = data.filter((F.col("week_num") == wk) & (F.col("window") == win))
        pipe = Pipeline(stages=[VectorAssembler(inputCols=list(models.MONDAY_FEATURES), outputCol="features"),
                                LinearRegression(labelCol=target, featuresCol="features")])
        m = models.errors(pipe.fit(part.filter(~held_out)).transform(part.filter(held_out)), target)
        return wk, win, m["rmse"], m["r2"]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(fit, keys))
    metrics = spark.createDataFrame(fits, "week_num int, window int, rmse double, r2 double")
    return per_window.join(metrics, on=["week_num", "window"]).select(
        "week_num", "window", "window_start", F.date_add("window_start", length - 1).alias("window_end"),
        "n", "rmse", "r2", "mean_vix", "volatility")


def soft_vote_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up-close and wide-range direction of each instrument's newest first-hour row per horizon,
    by the mean class probability of the logistic, forest and boosted classifiers fitted on all
    labelled windows; the top class and its mean probability as confidence."""
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    labels = features.range_labels(i.windows).select(*KEYS, "up_close", "wide")
    table = i.features.select(*KEYS, *models.MONDAY_FEATURES).join(labels, on=KEYS, how="left")
    rows = _latest_rows(i).select("symbol", "feature_date", "week_num", *models.MONDAY_FEATURES)
    return classifiers.soft_vote(spark, table, rows, ["symbol", "feature_date"], models.MONDAY_FEATURES)
