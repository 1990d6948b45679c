"""Cross-validation over time and parameter search for the range models.

The Mondays of a horizon are cut into equal stretches of time, the folds. Linear models are fitted
and scored from the moments of each fold, so any number of targets, feature sets and penalties
costs a single pass over the data. Only these moments, whose size depends on the number of features
and folds, reach the driver. Other MLlib estimators are fitted once per fold.
"""

from __future__ import annotations

import math
import random
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rangewise.operators.moments import Moments, moments

FOLDS = 5
SCORES = "week_num int, target string, model_type string, metric string, fold int, score double"
BEST = (
    "week_num int, target string, penalty double, features array<string>, score double, default_score double, "
    "tuned boolean, intercept double, coefficients map<string, double>"
)


def time_folds(rows: DataFrame, folds: int = FOLDS, by: str = "week_num", date: str = "mon_date") -> DataFrame:
    """Add ``fold``, 0 for the earliest dates of each group. All rows of a date share a fold.

    The window ranks distinct dates, whose number is bounded by the calendar.
    """
    dates = rows.select(by, date).distinct()
    order = Window.partitionBy(by).orderBy(date)
    place = (F.row_number().over(order) - 1) * folds / F.count(F.lit(1)).over(Window.partitionBy(by))
    return rows.join(dates.withColumn("fold", F.floor(place).cast("int")), [by, date])


def fold_moments(rows: DataFrame, columns: list[str]) -> dict[int, dict[int, Moments]]:
    """Moments of ``columns`` by horizon and fold."""
    found: dict[int, dict[int, Moments]] = {}
    for row in moments(rows, ["week_num", "fold"], columns).collect():
        found.setdefault(row["week_num"], {})[row["fold"]] = Moments.from_row(row)
    return found


def held_out_scores(parts: dict[int, Moments], x: list[int], y: int, penalty: float) -> dict[int, float | None]:
    """R2 on each fold of the linear model fitted on the others; None where there is no other fold or no variation."""
    scores: dict[int, float | None] = {}
    for fold, held_out in parts.items():
        others = [part for other, part in parts.items() if other != fold]
        spread = held_out.products[y, y]
        scores[fold] = None
        if others and spread > 0:
            error = held_out.squared_error(x, y, *reduce(Moments.__add__, others).fit(x, y, penalty))
            scores[fold] = float(1 - error / spread)
    return scores


def cross_validate_linear(rows: DataFrame, features: list[str], targets: list[str], penalties: dict[str, float]) -> DataFrame:
    """R2 of linear models (``penalties`` by name) per horizon, target and fold."""
    columns = [*features, *targets]
    x = list(range(len(features)))
    scores = [
        (week, target, name, "r2", fold, score)
        for week, parts in fold_moments(rows, columns).items()
        for y, target in enumerate(targets, len(features))
        for name, penalty in penalties.items()
        for fold, score in held_out_scores(parts, x, y, penalty).items()
    ]
    return rows.sparkSession.createDataFrame(scores, SCORES)


def cross_validate_labels(rows: DataFrame, features: list[str], labels: list[str], penalty: float = 1e-3) -> DataFrame:
    """Accuracy per horizon, label and fold of a linear discriminant: least squares on the label as 0 or 1, cut at one half."""
    numbers = {label: F.col(label).cast("double") for label in labels}
    rows = rows.select("week_num", "fold", *[F.col(f).cast("double").alias(f) for f in features], *[c.alias(label) for label, c in numbers.items()])
    rows = rows.dropna()
    x = list(range(len(features)))
    models = []
    for week, parts in fold_moments(rows, [*features, *labels]).items():
        for fold in parts:
            others = [part for other, part in parts.items() if other != fold]
            if others:
                fits = [reduce(Moments.__add__, others).fit(x, y, penalty) for y in range(len(features), len(features) + len(labels))]
                models.append((week, fold, [[float(v) for v in (intercept, *coefficients)] for coefficients, intercept in fits]))
    schema = f"week_num {dict(rows.dtypes)['week_num']}, fold int, models array<array<double>>"
    scored = rows.join(rows.sparkSession.createDataFrame(models, schema), ["week_num", "fold"])
    right = []
    for i, label in enumerate(labels):
        model = F.col("models")[i]
        value = reduce(lambda total, j: total + model[j + 1] * F.col(features[j]), x, model[0])
        right.append(F.struct(F.lit(label).alias("target"), F.avg(((value > 0.5) == (F.col(label) > 0.5)).cast("double")).alias("score")))
    found = scored.groupBy("week_num", "fold").agg(F.array(*right).alias("found")).select("week_num", "fold", F.inline("found"))
    return found.select(
        F.col("week_num").cast("int").alias("week_num"), "target", F.lit("discriminant").alias("model_type"), F.lit("accuracy").alias("metric"), "fold", "score"
    )


def cross_validate_estimator(rows: DataFrame, estimator: Estimator, name: str, features: list[str], target: str, parallelism: int = 8) -> DataFrame:
    """R2 per horizon and fold of an MLlib regressor that reads ``features`` and ``target`` and predicts ``prediction``."""
    data = VectorAssembler(inputCols=features, outputCol="features").transform(rows.dropna(subset=[*features, target]))
    data = data.select("week_num", "fold", "features", target).checkpoint()

    def score(part: tuple[int, int]) -> tuple | None:
        week, fold = part
        own = data.where(F.col("week_num") == week)
        training = own.where(F.col("fold") != fold)
        if training.isEmpty():
            return None
        predicted = estimator.fit(training).transform(own.where(F.col("fold") == fold))
        error = F.col("prediction") - F.col(target)
        sums = predicted.agg(F.sum(error * error).alias("error"), (F.var_pop(target) * F.count(F.lit(1))).alias("spread")).first()
        return week, target, name, "r2", fold, 1 - sums["error"] / sums["spread"] if sums["spread"] else None

    parts = [tuple(r) for r in data.select("week_num", "fold").distinct().collect()]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = [found for found in pool.map(score, sorted(parts)) if found]
    return rows.sparkSession.createDataFrame(scores, SCORES)


def with_mean(scores: DataFrame) -> DataFrame:
    """Add the mean over the folds, nulls left out."""
    return scores.withColumn("mean_score", F.avg("score").over(Window.partitionBy("week_num", "target", "model_type")))


def search_linear(
    rows: DataFrame, feature_sets: list[list[str]], targets: list[str], draws: int = 50, seed: int = 42, penalties: tuple[float, float] = (1e-6, 10.0)
) -> DataFrame:
    """The best of ``draws`` random feature sets and penalties per horizon and target, fitted again on all folds.

    Penalties are drawn evenly on a log scale. Candidates are ranked by their mean R2 over the
    folds. Where no candidate has one, as with a single fold, the default model (the first feature
    set without a penalty) is fitted and ``tuned`` is false.
    """
    features = sorted({f for chosen in feature_sets for f in chosen})
    place = {f: i for i, f in enumerate(features)}
    draw = random.Random(seed)
    low, high = map(math.log, penalties)
    candidates = [(draw.choice(feature_sets), math.exp(draw.uniform(low, high))) for _ in range(draws)]
    found = []
    for week, parts in fold_moments(rows, [*features, *targets]).items():
        whole = reduce(Moments.__add__, parts.values())
        for y, target in enumerate(targets, len(features)):

            def mean_score(candidate: tuple[list[str], float]) -> float:
                scores = [s for s in held_out_scores(parts, [place[f] for f in candidate[0]], y, candidate[1]).values() if s is not None]
                return sum(scores) / len(scores) if scores else -math.inf

            default = (feature_sets[0], 0.0)
            best = max([default, *candidates], key=mean_score)
            score, default_score = mean_score(best), mean_score(default)
            tuned = score > -math.inf
            coefficients, intercept = whole.fit([place[f] for f in best[0]], y, best[1])
            found.append((
                week, target, best[1], best[0], score if tuned else None, default_score if tuned else None, tuned, intercept,
                dict(zip(best[0], coefficients.tolist())),
            ))
    return rows.sparkSession.createDataFrame(found, BEST)
