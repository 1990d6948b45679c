"""Unsupervised regime models on standardised weekly windows: principal components, k-means and
Gaussian mixtures, each fitted per horizon (``week_num``).

The data never leaves the executors: principal components come from a covariance matrix that
Spark aggregates (one row of sums per horizon, a handful of features wide), and k-means and the
mixtures are MLlib estimators. Only fitted parameters (a few numbers per feature and cluster)
reach the driver, where the small eigen decompositions and model choices are made.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KEYS = ["symbol", "week_num", "mon_date"]


def _cov_sums(points: DataFrame, d: int) -> DataFrame:
    """Per week_num: n, sums of each coordinate and of each product of two coordinates."""
    v = F.col("vec")
    prods = [F.sum(v[i] * v[j]).alias(f"p_{i}_{j}") for i in range(d) for j in range(i, d)]
    return points.groupBy("week_num").agg(F.count(F.lit(1)).alias("n"), *[F.sum(v[i]).alias(f"s_{i}") for i in range(d)], *prods)


def _covariance(row, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, mean, population covariance) from one row of ``_cov_sums``."""
    n = int(row["n"])
    mean = np.array([row[f"s_{i}"] for i in range(d)], dtype=float) / n
    second = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            second[i, j] = second[j, i] = row[f"p_{i}_{j}"] / n
    return n, mean, second - np.outer(mean, mean)


def principal_components(points: DataFrame, features: list[str], share: float = 0.95):
    """Principal components of the ``vec`` column per week_num.

    Returns (components, loadings): components has (week_num, component, variance_share,
    cumulative, needed) with ``needed`` true on the fewest leading components whose cumulative
    share reaches ``share``; loadings has (week_num, component, feature, loading).
    """
    spark = points.sparkSession
    d = len(features)
    comp_rows, load_rows = [], []
    for row in _cov_sums(points, d).collect():
        _, _, cov = _covariance(row, d)
        vals, vecs = np.linalg.eigh(cov)
        order = np.argsort(vals)[::-1]
        vals = np.clip(vals[order], 0.0, None)
        vecs = vecs[:, order]
        total = float(vals.sum())
        shares = vals / total if total > 0 else np.full(d, np.nan)
        cum = np.cumsum(shares)
        reach = int(np.argmax(cum >= share - 1e-12)) + 1 if total > 0 and (cum >= share - 1e-12).any() else d
        wk = int(row["week_num"])
        for c in range(d):
            comp_rows.append((wk, c + 1, float(shares[c]), float(cum[c]), c < reach))
            load_rows.extend((wk, c + 1, features[f], float(vecs[f, c])) for f in range(d))
    components = spark.createDataFrame(comp_rows, "week_num int, component int, variance_share double, cumulative double, needed boolean")
    loadings = spark.createDataFrame(load_rows, "week_num int, component int, feature string, loading double")
    return components, loadings


def component_scores(points: DataFrame, loadings: DataFrame, n_components: int = 2) -> DataFrame:
    """Projection of each point onto its horizon's leading components: (keys, pc1, pc2, ...).

    The loadings table is (horizons x features x components) rows, fixed by the feature count,
    so it is broadcast to the points."""
    lead = loadings.filter(F.col("component") <= n_components).groupBy("week_num", "component").agg(
        F.sort_array(F.collect_list(F.struct("feature", "loading"))).alias("_l"))
    return points.select(*KEYS, "vec").join(F.broadcast(lead.select("week_num", "component", "_l")), on="week_num").groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("component") == c, F.col("_l"))).alias(f"_l{c}") for c in range(1, n_components + 1)],
        F.first("vec").alias("vec"),
    ).select(*KEYS, *[
        F.aggregate(F.zip_with("vec", F.col(f"_l{c}"), lambda x, l: x * l["loading"]), F.lit(0.0), lambda a, b: a + b).alias(f"pc{c}")
        for c in range(1, n_components + 1)
    ])


def _features_col(points: DataFrame) -> DataFrame:
    return points.withColumn("features", array_to_vector("vec"))


def kmeans_regimes(points: DataFrame, ks: range = range(2, 11), restarts: int = 10, seed: int = 42, parallelism: int = 8):
    """k-means per week_num for each k in ``ks`` with ``restarts`` seeds (lowest inertia kept),
    k chosen by the largest silhouette (MLlib's squared-Euclidean silhouette).

    Returns (labels, summary, centres): labels has (keys, k, cluster); summary has one row per
    (week_num, k) with inertia, silhouette and whether it was chosen; centres has the chosen
    model's centres in standardised units.
    """
    spark = points.sparkSession
    data = _features_col(points).select(*KEYS, "features").checkpoint()
    sizes = {r["week_num"]: r["count"] for r in data.groupBy("week_num").count().collect()}
    weeks = sorted(sizes)

    def fit(job):
        wk, k = job
        part = data.filter(F.col("week_num") == wk)
        best = None
        for r in range(restarts if sizes[wk] > k else 0):  # fewer points than clusters have no fit
            m = KMeans(k=k, seed=seed + r, maxIter=50, featuresCol="features", predictionCol="cluster").fit(part)
            cost = m.summary.trainingCost
            if best is None or cost < best[1]:
                best = (m, cost)
        if best is None:
            return wk, k, None, None, None
        sil = ClusteringEvaluator(featuresCol="features", predictionCol="cluster").evaluate(best[0].transform(part))
        return wk, k, best[0], float(best[1]), float(sil)

    jobs = [(wk, k) for wk in weeks for k in ks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(fit, jobs))
    chosen = {}
    for wk, k, m, cost, sil in fits:
        if m is not None and (wk not in chosen or sil > chosen[wk][2]):
            chosen[wk] = (k, m, sil)
    summary = spark.createDataFrame(
        [(wk, k, cost, sil, wk in chosen and chosen[wk][0] == k) for wk, k, m, cost, sil in fits],
        "week_num int, k int, inertia double, silhouette double, chosen boolean")
    labels = None
    for wk, (k, m, _) in sorted(chosen.items()):
        part = m.transform(data.filter(F.col("week_num") == wk)).select(*KEYS, F.lit(k).alias("k"), F.col("cluster").cast("int"))
        labels = part if labels is None else labels.unionByName(part)
    centres = spark.createDataFrame(
        [(wk, k, i, [float(x) for x in c]) for wk, (k, m, _) in sorted(chosen.items()) for i, c in enumerate(m.clusterCenters())],
        "week_num int, k int, cluster int, centre array<double>")
    return labels, summary, centres


def _single_gaussian_loglik(n: int, cov: np.ndarray) -> float:
    d = cov.shape[0]
    sign, logdet = np.linalg.slogdet(cov)
    if sign <= 0:
        return float("nan")
    return float(-0.5 * n * (d * math.log(2 * math.pi) + logdet + d))


def gaussian_mixture_regimes(points: DataFrame, ks: range = range(1, 11), seed: int = 42, parallelism: int = 8,
                             confident: float = 0.8):
    """Gaussian mixtures per week_num for each k in ``ks``, chosen by the lowest BIC.

    BIC = -2 log L + p ln n with p = k d + k d (d + 1) / 2 + (k - 1) free parameters (full
    covariances). One component is the single Gaussian with the sample mean and population
    covariance, whose likelihood is closed-form; larger k are MLlib fits. Returns (labels,
    summary): labels has (keys, k, component, top_probability); summary has per (week_num, k) the
    log-likelihood, BIC, whether chosen and, on the chosen k, the share of points whose top
    probability is below ``confident``.
    """
    spark = points.sparkSession
    data = _features_col(points).select(*KEYS, "vec", "features").checkpoint()
    d = len(data.select("vec").first()[0])
    moments = {int(r["week_num"]): _covariance(r, d) for r in _cov_sums(data, d).collect()}

    def n_params(k: int) -> int:
        return k * d + k * d * (d + 1) // 2 + (k - 1)

    def fit(job):
        wk, k = job
        n, _, cov = moments[wk]
        if k == 1:
            ll = _single_gaussian_loglik(n, cov)
            return wk, k, None, ll
        try:
            m = GaussianMixture(k=k, seed=seed, maxIter=100, featuresCol="features", predictionCol="component",
                                probabilityCol="probability").fit(data.filter(F.col("week_num") == wk))
            return wk, k, m, float(m.summary.logLikelihood)
        except Exception:
            return wk, k, None, None

    jobs = [(wk, k) for wk in sorted(moments) for k in ks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        fits = list(pool.map(fit, jobs))
    rows, chosen = [], {}
    for wk, k, m, ll in fits:
        n = moments[wk][0]
        bic = None if ll is None or not math.isfinite(ll) else -2 * ll + n_params(k) * math.log(n)
        rows.append((wk, k, ll, bic))
        if bic is not None and (wk not in chosen or bic < chosen[wk][2]):
            chosen[wk] = (k, m, bic)
    labels = None
    for wk, (k, m, _) in sorted(chosen.items()):
        part = data.filter(F.col("week_num") == wk)
        if m is None:
            lab = part.select(*KEYS, F.lit(k).alias("k"), F.lit(0).alias("component"), F.lit(1.0).alias("top_probability"))
        else:
            lab = m.transform(part).select(*KEYS, F.lit(k).alias("k"), F.col("component").cast("int"),
                                           F.array_max(vector_to_array("probability")).alias("top_probability"))
        labels = lab if labels is None else labels.unionByName(lab)
    low = labels.groupBy("week_num").agg(F.avg((F.col("top_probability") < confident).cast("double")).alias("share_uncertain"))
    picks = spark.createDataFrame([(wk, v[0]) for wk, v in chosen.items()], "week_num int, chosen_k int")
    summary = spark.createDataFrame(rows, "week_num int, k int, log_likelihood double, bic double").join(
        picks, on="week_num", how="left").join(low, on="week_num", how="left")
    chosen_col = F.coalesce(F.col("k") == F.col("chosen_k"), F.lit(False))
    summary = summary.select("week_num", "k", "log_likelihood", "bic", chosen_col.alias("chosen"),
                             F.when(chosen_col, F.col("share_uncertain")).alias("share_uncertain"))
    return labels, summary
