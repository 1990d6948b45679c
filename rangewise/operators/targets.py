"""Price targets of the coming expiries from an instrument's latest Monday."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangewise.functions.columns import pct_of
from rangewise.operators.models import BASIC_FEATURES

KEYS = ["symbol", "week_num", "mon_date"]
TARGETS = {"up_pct": "upside_pct", "down_pct": "downside_pct"}


def target_rows(windows: DataFrame, metrics: DataFrame, labels: DataFrame) -> DataFrame:
    """Windows with the values known on their Monday, what became of them, and ``latest`` on the rows to predict."""
    newest = F.max("mon_date").over(Window.partitionBy("symbol"))
    rows = windows.withColumns({"mon_1h_range": F.col("mon_1h_high") - F.col("mon_1h_low"), "latest": F.col("mon_date") == newest})
    # Levels differ between instruments, so prices enter as shares of the first-hour close.
    shares = {f: pct_of(f, "mon_1h_close") for f in BASIC_FEATURES if f.startswith("mon_1h") and f != "mon_1h_close"}
    rows = rows.select(*KEYS, "latest", F.col("mon_1h_close").alias("c"), *[s.alias(f) for f, s in shares.items()], *[f for f in BASIC_FEATURES if f.startswith("vix")], "exp_close")
    return rows.join(metrics.select(*KEYS, *TARGETS.values()), KEYS, "left").join(labels.select(*KEYS, F.col("up_close").cast("double").alias("up")), KEYS, "left")


def price_targets(rows: DataFrame, save_to: str, parallelism: int = 12) -> DataFrame:
    """Predicted high, low, expected close and direction of the latest rows.

    Per horizon, boosted trees learn the upside and downside in percent and a logistic regression
    the probability of a higher close, from the windows of all instruments whose expiry is known.
    The three models are saved under ``save_to``. Without a Monday VIX, or where training rows all
    closed on one side, there is no prediction.
    """
    features = [f for f in BASIC_FEATURES if f != "mon_1h_close"]
    rows = rows.checkpoint()
    training = rows.where("not latest and exp_close is not null and vix_mon_close is not null").dropna(subset=[*features, *TARGETS.values(), "up"]).checkpoint()
    sides = {r["week_num"]: r["n"] for r in training.groupBy("week_num").agg(F.count_distinct("up").alias("n")).collect()}
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    learners = {name: GBTRegressor(labelCol=label, predictionCol=name, maxIter=100, stepSize=0.05, maxDepth=3, seed=42) for name, label in TARGETS.items()}
    learners["p_up"] = LogisticRegression(labelCol="up", probabilityCol="p_up", predictionCol="side", rawPredictionCol="margin")

    def fit(job: tuple[int, str]) -> PipelineModel:
        week, name = job
        model = Pipeline(stages=[assembler, learners[name]]).fit(training.where(F.col("week_num") == week))
        model.write().overwrite().save(f"{save_to}/week_num={week}/{name}")
        return model

    jobs = [(week, name) for week, n in sorted(sides.items()) if n == 2 for name in learners]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:  # boosting runs many short jobs, which share the cluster
        fitted = dict(zip(jobs, pool.map(fit, jobs)))
    predicted = []
    for week in sorted(r[0] for r in rows.select("week_num").distinct().collect()):
        latest = rows.where(F.col("latest") & (F.col("week_num") == week))
        known = latest.dropna(subset=features).select(*KEYS, *features)
        if (week, "p_up") in fitted:
            for name in learners:
                known = fitted[week, name].transform(known).drop("features", "side", "margin")
            known = known.withColumn("p_up", vector_to_array("p_up")[1])
        else:
            known = known.withColumns({name: F.lit(None).cast("double") for name in (*TARGETS, "p_up")})
        predicted.append(latest.select(*KEYS, "c", "vix_mon_close").join(known.select(*KEYS, *TARGETS, "p_up"), KEYS, "left"))
    found = reduce(DataFrame.unionByName, predicted, rows.limit(0).select(*KEYS, "c", "vix_mon_close", *[F.lit(None).cast("double").alias(n) for n in (*TARGETS, "p_up")]))
    c, p_up = F.col("c"), F.col("p_up")
    return found.withColumns({"high": c * (1 + F.col("up_pct") / 100), "low": c * (1 - F.col("down_pct") / 100)}).select(
        *KEYS, "c", *TARGETS, "p_up", "high", "low",
        (c + ((F.col("high") + F.col("low")) / 2 - c) * (2 * p_up - 1)).alias("expected_close"),
        F.when(p_up > 0.5, "Higher").when(p_up.isNotNull(), "Lower").alias("direction"),
    )
