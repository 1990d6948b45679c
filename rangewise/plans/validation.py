"""Queries that validate and tune models, test series, and assign saved regimes. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.config import checkpoint_dir
from rangewise.operators import assignment, clusters, features, isolation, models, series, stationarity, validation
from rangewise.operators.daily import hourly_grid
from rangewise.plans.inputs import Inputs

KEYS = ["symbol", "week_num", "mon_date"]
PENALTIES = {"linear": 0.0, "ridge": 0.1}


def _folds(i: Inputs) -> DataFrame:
    return validation.time_folds(i.features)


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """R2 or accuracy of each model on five stretches of time, per horizon and target, with their mean.

    Linear models are scored for all range targets, a forest for the total range, and a linear
    discriminant for the close and range labels.
    """
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    rows = _folds(i)
    labels = features.range_labels(i.windows).select(*KEYS, "up_close", "wide")
    forest = RandomForestRegressor(labelCol="total_range", numTrees=20, maxDepth=5, seed=42)
    scores = [
        validation.cross_validate_linear(rows, models.MONDAY_FEATURES, models.TARGETS, PENALTIES),
        validation.cross_validate_estimator(rows, forest, "random_forest", models.MONDAY_FEATURES, "total_range"),
        validation.cross_validate_labels(rows.join(labels, KEYS), models.MONDAY_FEATURES, ["up_close", "wide"]),
    ]
    return validation.with_mean(reduce(DataFrame.unionByName, scores))


def hyperparameter_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best of 50 drawn penalties and feature sets per horizon and range target, with the refitted coefficients."""
    short = [f for f in models.ROLLING_FEATURES if f.endswith(("_3d", "_5d"))]
    sets = [models.MONDAY_FEATURES, models.BASIC_FEATURES, models.BASIC_FEATURES + short]
    return validation.search_linear(_folds(Inputs(spark, data_dir)), sets, models.TARGETS)


def isolation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5% most isolated windows of each horizon, with a score from 0 (most anomalous) to 1."""
    rows = Inputs(spark, data_dir).features.select(*KEYS, *features.N5_FEATURES)
    scored = isolation.isolation_scores(rows, features.N5_FEATURES, isolation.grow_forest(rows, features.N5_FEATURES))
    return isolation.flag_anomalies(scored, "week_num").select(*KEYS, "isolation", "score", "flag")


def assign_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regimes of the latest fifth of the windows, by models fitted to the earlier ones and saved.

    A horizon with no more rows than clusters has no model and gives no rows.
    """
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    rows = i.features.select(*KEYS, *features.N5_FEATURES).join(clusters.holdout_split(i.features), KEYS).checkpoint()
    sizes = {r["week_num"]: r["count"] for r in rows.where("split = 'train'").groupBy("week_num").count().collect()}
    found = []
    for week in sorted(week for week, n in sizes.items() if n > assignment.CLUSTERS):
        own, path = rows.where(F.col("week_num") == week), f"{models.registry_dir(spark, data_dir)}/regimes/week_num={week}"
        assignment.fit_regimes(own.where("split = 'train'"), features.N5_FEATURES).save(spark, path)
        new = own.where("split = 'test'").drop("split")
        found.append(assignment.RegimeModel.load(spark, path).assign(new).select(*KEYS, "cluster", "mixture", "confidence", "anomaly"))
    empty = spark.createDataFrame([], "symbol string, week_num int, mon_date date, cluster int, mixture int, confidence double, anomaly boolean")
    return reduce(DataFrame.unionByName, found, empty)


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey-Fuller test of each instrument's hourly log close and returns."""
    i = Inputs(spark, data_dir)
    hours = series.forecast_inputs(hourly_grid(i.price, i.vix, i.instruments))
    long = hours.select("symbol", "hour", F.inline(F.array(*[F.struct(F.lit(c).alias("series"), F.col(c).alias("value")) for c in ("log_close", "ret_pct")])))
    return stationarity.unit_root_test(long, ["symbol", "series"], "hour", "value", lags=24)
