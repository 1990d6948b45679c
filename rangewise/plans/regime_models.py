"""Queries that fit regime models to standardised weekly windows: principal components, k-means,
Gaussian mixtures and direction classifiers. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.config import checkpoint_dir
from rangewise.operators import classifiers, clusters, features, models, neighbours, unsupervised
from rangewise.plans.inputs import Inputs

KEYS = ["symbol", "week_num", "mon_date"]
MOMENTUM = ["price_chg_1", "price_chg_3", "vix_chg_1", "vix_chg_3", "prev_range_pct", "prev_vix", "bar_range_pct", "close_over_vix"]
WINDOW_FEATURES = [c for c in features.FEATURE_OUTPUT if c not in KEYS]


def _pca_points(i: Inputs) -> tuple[DataFrame, list[str]]:
    """Window features joined to momentum features, complete rows, z-scored per horizon."""
    checkpoint_dir(i.spark)
    cols = WINDOW_FEATURES + MOMENTUM
    wf = i.features.select(*features.FEATURE_OUTPUT)
    mom = features.momentum_features(i.windows)
    table = wf.join(mom, on=KEYS, how="inner").dropna(subset=cols)
    return neighbours.zscore(table, cols, "week_num").select(*KEYS, "vec").checkpoint(), cols


def pca_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance share, cumulative share and the needed flag of every principal component."""
    points, cols = _pca_points(Inputs(spark, data_dir))
    components, _ = unsupervised.principal_components(points, cols)
    return components


def write_pca_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the components, their loadings and each window's 2-D scores as Parquet under ``out_dir``."""
    points, cols = _pca_points(Inputs(spark, data_dir))
    components, loadings = unsupervised.principal_components(points, cols)
    paths = {"components": f"{out_dir}/components", "loadings": f"{out_dir}/loadings", "scores": f"{out_dir}/scores"}
    components.write.mode("overwrite").parquet(paths["components"])
    loadings.write.mode("overwrite").parquet(paths["loadings"])
    unsupervised.component_scores(points, loadings, 2).write.mode("overwrite").parquet(paths["scores"])
    return paths


def _points(i: Inputs) -> DataFrame:
    """Window-feature rows with the N = 5 features z-scored per horizon (population std)."""
    checkpoint_dir(i.spark)
    table = i.features.select(*KEYS, *features.N5_FEATURES)
    return neighbours.zscore(table, features.N5_FEATURES, "week_num").select(*KEYS, "vec")


def kmeans_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """k-means label of each window for the k (2 to 10) with the best silhouette per horizon,
    with that model's inertia and silhouette."""
    labels, summary, _ = unsupervised.kmeans_regimes(_points(Inputs(spark, data_dir)))
    chosen = summary.filter("chosen").select("week_num", "inertia", "silhouette")
    return labels.join(F.broadcast(chosen), on="week_num", how="left")


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centres of the chosen k-means model per horizon, in standardised units."""
    _, _, centres = unsupervised.kmeans_regimes(_points(Inputs(spark, data_dir)))
    return centres


def gaussian_mixture_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixture component and top probability of each window for the BIC-chosen component count,
    with the share of windows whose top probability is below 0.8."""
    labels, summary = unsupervised.gaussian_mixture_regimes(_points(Inputs(spark, data_dir)))
    chosen = summary.filter("chosen").select("week_num", "bic", "share_uncertain")
    return labels.join(F.broadcast(chosen), on="week_num", how="left")


def direction_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy, precision, recall, F1 and AUC of four classifiers per horizon for the
    up-close and wide-range labels, trained on the earlier 80% of Mondays."""
    i = Inputs(spark, data_dir)
    checkpoint_dir(spark)
    table = i.features
    split = clusters.holdout_split(table)
    labels = features.range_labels(i.windows).select(*KEYS, "up_close", "wide")
    data = table.select(*KEYS, *models.MONDAY_FEATURES).join(split, on=KEYS).join(labels, on=KEYS, how="left")
    return classifiers.direction_classifiers(spark, data, models.MONDAY_FEATURES)
