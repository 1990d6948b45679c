"""Supervised range models: training table, fitting, registry, scoring and ensembles.

One model is fitted per (target, week_num, model_type) with MLlib pipelines on a training table
that is checkpointed once. Fits are independent Spark jobs submitted from a small driver thread
pool, so they share the cluster; boosted trees, which need many short jobs, are fitted for all
horizons and targets together. Every fitted ``PipelineModel`` is saved under one registry key
``<registry>/<target>/week_num=<n>/<model_type>`` next to a Parquet metadata table (features,
metrics, parameters, importances). Only model parameters and per-model metrics reach the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rangewise.config import checkpoint_dir
from rangewise.operators.boosting import BoostedTreesModel, fit_boosted_trees
from rangewise.operators.features import ROLLING_SIZES
from rangewise.sources.tables import input_version, write_table

TARGETS = [
    "total_range", "n_week_high", "n_week_low", "mon_close_minus_exp_close",
    "n_week_high_minus_mon_close", "n_week_low_minus_mon_close",
    "n_week_high_minus_thursday_close", "n_week_low_minus_thursday_close",
]
BASIC_FEATURES = [
    "mon_1h_open", "mon_1h_high", "mon_1h_low", "mon_1h_close",
    "vix_mon_open", "vix_mon_high", "vix_mon_low", "vix_mon_close", "mon_1h_range",
]
ROLLING_FEATURES = [
    f"{stem}_{n}d" for n in ROLLING_SIZES for stem in (
        "mon_1h_close_mom", "mon_1h_close_roll_mean", "mon_1h_close_roll_std", "mon_1h_range_vol", "vix_vol")
]
MONDAY_FEATURES = BASIC_FEATURES + ROLLING_FEATURES


#: Training rows for each task of a fit. A fit runs hundreds of short jobs, which many small tasks would slow down.
ROWS_PER_TASK = 20_000


@dataclass(frozen=True)
class ModelSpec:
    """A model type: its estimator factory and the feature set it is fitted on. Boosted trees have no
    estimator of their own; ``fit_boosted_trees`` fits them together."""

    name: str
    features: tuple[str, ...]

    def estimator(self, target: str):
        common = {"featuresCol": "features", "labelCol": target, "predictionCol": "prediction"}
        if self.name in ("linear", "linear_basic"):
            return LinearRegression(regParam=0.0, **common)
        if self.name == "elastic_net":
            return LinearRegression(regParam=0.1, elasticNetParam=0.5, **common)
        if self.name == "random_forest":
            return RandomForestRegressor(numTrees=100, maxDepth=5, seed=42, **common)
        raise ValueError(f"unknown model type {self.name}")


MODEL_SPECS = (
    ModelSpec("linear", tuple(MONDAY_FEATURES)),
    ModelSpec("elastic_net", tuple(MONDAY_FEATURES)),
    ModelSpec("random_forest", tuple(MONDAY_FEATURES)),
    ModelSpec("boosted_trees", tuple(MONDAY_FEATURES)),
    # First-hour values only: scores inputs that carry no weekly history (manual requests).
    ModelSpec("linear_basic", tuple(BASIC_FEATURES)),
)

#: Columns and the trees themselves aren't parameters of a fit.
UNLISTED_PARAMETERS = ("featuresCol", "labelCol", "predictionCol", "splitFeatures", "thresholds", "leaves", "importances")

METADATA_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()), T.StructField("week_num", T.IntegerType()),
    T.StructField("model_type", T.StringType()), T.StructField("training_date", T.TimestampType()),
    T.StructField("feature_columns", T.ArrayType(T.StringType())),
    T.StructField("metrics", T.MapType(T.StringType(), T.DoubleType())),
    T.StructField("parameters", T.MapType(T.StringType(), T.StringType())),
    T.StructField("importances", T.ArrayType(T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]))),
    T.StructField("n_train", T.LongType()), T.StructField("n_test", T.LongType()),
    T.StructField("path", T.StringType()),
])


def registry_dir(spark: SparkSession, data_dir: str) -> str:
    """Registry folder for models trained on the present bars of ``data_dir``: under the
    ``rangewise.registry.dir`` setting, else under the shared checkpoint directory.

    Its name follows the paths, sizes and times of the files, so changed bars get models of their own."""
    base = spark.conf.get("rangewise.registry.dir", None) or f"{checkpoint_dir(spark)}/rangewise-registry"
    return f"{base}/{input_version(spark, data_dir)}"


def model_path(root: str, target: str, week_num: int, model_type: str) -> str:
    return f"{root}/{target}/week_num={week_num}/{model_type}"


def monday_features(windows_with_rolling: DataFrame) -> DataFrame:
    """Feature rows known on each Monday (targets may still be unknown)."""
    return windows_with_rolling.dropna(subset=MONDAY_FEATURES)


def _importances(model: PipelineModel, spec: ModelSpec, feature_std: dict[str, float]) -> list[tuple[str, float]]:
    est = model.stages[-1]
    names = list(spec.features)
    if isinstance(est, BoostedTreesModel):
        vals = est.getOrDefault("importances")
    elif hasattr(est, "featureImportances"):
        vals = est.featureImportances.toArray().tolist()
    else:
        coef = est.coefficients.toArray().tolist()
        vals = [abs(c) * feature_std.get(n, 0.0) for c, n in zip(coef, names)]
    return list(zip(names, [float(v) for v in vals]))


def errors(predicted: DataFrame, target: str) -> dict:
    """Rows, RMSE, MAE and R2 of ``prediction`` against ``target``. R2 is None if the target doesn't vary."""
    err = F.col("prediction") - F.col(target)
    m = predicted.agg(F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                      F.sum(err * err).alias("sse"), (F.var_pop(target) * F.count(F.lit(1))).alias("sst")).first()
    return {"n": int(m["n"]), "rmse": m["rmse"], "mae": m["mae"], "r2": 1 - m["sse"] / m["sst"] if m["sst"] else None}


def in_few_tasks(rows: DataFrame, n: int) -> DataFrame:
    """``rows`` (``n`` of them) in no more partitions than their number calls for."""
    return rows.coalesce(max(1, math.ceil(n / ROWS_PER_TASK)))


def _fit_one(train: DataFrame, test: DataFrame, spec: ModelSpec, target: str, week_num: int, root: str,
             feature_std: dict[str, float], boosted: Future) -> dict:
    tr = train.filter((F.col("week_num") == week_num) & F.col(target).isNotNull())
    te = test.filter((F.col("week_num") == week_num) & F.col(target).isNotNull())
    assembler = VectorAssembler(inputCols=list(spec.features), outputCol="features")
    row = {"target": target, "week_num": week_num, "model_type": spec.name, "feature_columns": list(spec.features),
           "training_date": datetime.now(timezone.utc).replace(tzinfo=None), "path": model_path(root, target, week_num, spec.name),
           "parameters": {}, "importances": [], "metrics": {"rmse": None, "mae": None, "r2": None}, "n_train": int(tr.count()), "n_test": 0}
    if not row["n_train"]:  # without training rows there is no model, and the metrics stay null
        return row
    if spec.name == "boosted_trees":
        model = PipelineModel([assembler, boosted.result()[week_num, target]])
    else:
        model = Pipeline(stages=[assembler, spec.estimator(target)]).fit(in_few_tasks(tr, row["n_train"]))
    model.write().overwrite().save(row["path"])
    row["metrics"] = errors(model.transform(te), target)
    row["n_test"] = row["metrics"].pop("n")
    est = model.stages[-1]
    row["parameters"] = {p.name: str(v) for p, v in est.extractParamMap().items() if p.name not in UNLISTED_PARAMETERS}
    row["importances"] = [{"feature": f, "importance": v} for f, v in _importances(model, spec, feature_std)]
    return row


def _fit_boosted(train: DataFrame, specs: tuple[ModelSpec, ...], targets: list[str]) -> dict:
    wanted = [s for s in specs if s.name == "boosted_trees"]
    return fit_boosted_trees(in_few_tasks(train, train.count()), list(wanted[0].features), targets) if wanted else {}


def train_models(spark: SparkSession, table: DataFrame, split: DataFrame, root: str,
                 specs: tuple[ModelSpec, ...] = MODEL_SPECS, targets: list[str] = TARGETS,
                 horizons: tuple[int, ...] = (1, 2, 3, 4), parallelism: int = 8) -> DataFrame:
    """Fit every (target, week_num, model_type), save models and metadata, return the metadata."""
    checkpoint_dir(spark)
    keys = ["symbol", "week_num", "mon_date"]
    data = table.join(split.select(*keys, "split"), on=keys).select(*keys, "split", *MONDAY_FEATURES, *targets)
    # In a folder for each horizon, so that a fit reads only its own rows.
    data = spark.read.schema(data.schema).parquet(write_table(data, f"{root}/_training", ["week_num"]))
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    std_row = train.agg(*[F.stddev_pop(c).alias(c) for c in MONDAY_FEATURES]).first()
    feature_std = {c: float(std_row[c] or 0.0) for c in MONDAY_FEATURES}
    # Boosted trees come last: they are fitted together while the other models have their turn.
    jobs = [(s, t, h) for s in sorted(specs, key=lambda s: s.name == "boosted_trees") for h in horizons for t in targets]
    with ThreadPoolExecutor(max_workers=parallelism + 1) as pool:
        boosted = pool.submit(_fit_boosted, train, specs, targets)
        rows = list(pool.map(lambda j: _fit_one(train, test, j[0], j[1], j[2], root, feature_std, boosted), jobs))
    meta = spark.createDataFrame(rows, METADATA_SCHEMA)
    meta.write.mode("overwrite").parquet(f"{root}/_metadata")
    return spark.read.parquet(f"{root}/_metadata")


def leaderboard(meta: DataFrame) -> DataFrame:
    """One row per model with its test metrics."""
    return meta.select(
        "week_num", "target", "model_type", "n_train", "n_test",
        F.col("metrics")["rmse"].alias("rmse"), F.col("metrics")["mae"].alias("mae"), F.col("metrics")["r2"].alias("r2"))


def _avg_rank(metric: str, ascending: bool) -> Column:
    """Rank with ties sharing the average rank; nulls rank last."""
    order = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    w = Window.partitionBy("week_num", "target").orderBy(order)
    ties = Window.partitionBy("week_num", "target", F.coalesce(F.col(metric).cast("string"), F.lit("null")))
    return F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0


def rank_models(board: DataFrame) -> DataFrame:
    """Mean of per-metric average ranks and the best model (lowest RMSE, ties alphabetical)."""
    ranked = board.withColumn("mean_rank", (_avg_rank("rmse", True) + _avg_rank("mae", True) + _avg_rank("r2", False)) / 3)
    best = Window.partitionBy("week_num", "target").orderBy(F.col("rmse").asc_nulls_last(), F.col("model_type"))
    return ranked.withColumn("is_best", F.row_number().over(best) == 1).select("week_num", "target", "model_type", "mean_rank", "is_best")


def top_importances(meta: DataFrame, top: int = 15) -> DataFrame:
    imp = meta.select("target", "week_num", "model_type", F.explode("importances").alias("i")).select(
        "target", "week_num", "model_type", F.col("i.feature").alias("feature"), F.col("i.importance").alias("importance"))
    w = Window.partitionBy("target", "week_num", "model_type").orderBy(F.col("importance").desc(), F.col("feature"))
    return imp.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)


_LOADED: dict[tuple[str, datetime], PipelineModel] = {}


def load_models(keys: list[tuple[str, datetime]], parallelism: int = 8) -> dict[tuple[str, datetime], PipelineModel]:
    """Load registered pipelines by (path, training time), several at once. Loaded models are kept for
    the life of the process, keyed so that a retrained model at the same path is loaded afresh."""
    def load(key):
        if key not in _LOADED:
            _LOADED[key] = PipelineModel.load(key[0])
        return key, _LOADED[key]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return dict(pool.map(load, sorted(set(keys), key=lambda k: k[0])))


def score(spark: SparkSession, meta: DataFrame, rows: DataFrame, id_cols: list[str]) -> DataFrame:
    """Score ``rows`` (id_cols, week_num, features...) with every registered model of their week_num.

    Returns (id_cols, week_num, target, model_type, value). A model whose features are missing
    in a row gives null for it. Models are loaded on the driver (their
    number is fixed by targets x horizons x types); scoring runs distributed.

    Per horizon and target the models are applied as one chain of transforms over the same rows,
    each adding its prediction as a column, and the columns are then unpivoted: the plan has one
    branch per (horizon, target) instead of one per model. Missing features are fed
    to the assembler as 0.0 and the prediction is nulled for those rows.
    """
    entries = meta.filter(F.col("n_train") > 0).select("target", "week_num", "model_type", "feature_columns", "path", "training_date").collect()
    loaded = load_models([(e["path"], e["training_date"]) for e in entries])
    out_schema = ", ".join([f"{c} {t}" for c, t in rows.select(*id_cols).dtypes])
    empty = spark.createDataFrame([], f"{out_schema}, week_num int, target string, model_type string, value double")
    # One chain per (horizon, target): a handful of models per chain keeps each generated stage
    # within the JVM's method-size limit, so whole-stage code generation stays on.
    chains: dict[tuple[int, str], list] = {}
    for e in entries:
        chains.setdefault((int(e["week_num"]), e["target"]), []).append(e)
    parts = []
    for (week_num, _), group in sorted(chains.items()):
        feats = sorted({c for e in group for c in e["feature_columns"]})
        base = rows.filter(F.col("week_num") == week_num).select(
            *id_cols, F.col("week_num").cast("int").alias("week_num"),
            *[F.col(c).cast("double").alias(f"_raw_{c}") if c in rows.columns else F.lit(None).cast("double").alias(f"_raw_{c}") for c in feats])
        ok = {c: F.col(f"_raw_{c}").isNotNull() & ~F.isnan(F.col(f"_raw_{c}")) for c in feats}
        df = base.withColumns({c: F.when(ok[c], F.col(f"_raw_{c}")).otherwise(F.lit(0.0)) for c in feats})
        values = []
        for n, e in enumerate(group):
            col = f"_pred_{n}"
            complete = F.lit(True)
            for c in e["feature_columns"]:
                complete = complete & ok[c]
            model = loaded[e["path"], e["training_date"]]
            df = model.transform(df).withColumn(col, F.when(complete, F.col("prediction"))).drop("prediction", "features")
            values.append(F.struct(F.lit(e["target"]).alias("target"), F.lit(e["model_type"]).alias("model_type"),
                                   F.col(col).cast("double").alias("value")))
        long = df.select(*id_cols, "week_num", F.explode(F.array(*values)).alias("_p"))
        parts.append(long.select(*id_cols, "week_num", "_p.target", "_p.model_type", "_p.value"))
    out = empty
    for p in parts:
        out = out.unionByName(p)
    return out


def ensemble(preds: DataFrame, id_cols: list[str], rule: str = "by_target") -> DataFrame:
    """Combine non-null model outputs: max for n_week_high and total_range, mean for n_week_low,
    median otherwise (``rule='mean'`` uses the mean for all)."""
    g = preds.groupBy(*id_cols, "week_num", "target").agg(
        F.count("value").cast("int").alias("n_models"), F.max("value").alias("_max"), F.avg("value").alias("_mean"),
        F.percentile("value", 0.5).alias("_median"))
    if rule == "mean":
        value = F.col("_mean")
    else:
        t = F.col("target")
        value = F.when(t.isin("n_week_high", "total_range"), F.col("_max")).when(t == "n_week_low", F.col("_mean")).otherwise(F.col("_median"))
    return g.withColumn("ensemble", F.when(F.col("n_models") > 0, value)).drop("_max", "_mean", "_median")


def valid_manual(df: DataFrame) -> Column:
    """A manual request is usable when all eight values are finite and positive, highs are not
    below lows and the horizon is known."""
    vals = ["price_open", "price_high", "price_low", "price_close", "vix_open", "vix_high", "vix_low", "vix_close"]
    ok = F.col("week_num").isNotNull()
    for c in vals:
        x = F.col(c)
        ok = ok & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf) & (x > 0)
    return ok & (F.col("price_high") >= F.col("price_low")) & (F.col("vix_high") >= F.col("vix_low"))
