"""Regimes that are fitted once, saved, and assigned to new weekly rows.

A saved regime model holds, per horizon, an MLlib pipeline (scaling, principal components, four
k-means clusters and four mixture components) and the isolation forest with its limit.
"""

from __future__ import annotations

import pickle
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import PCA, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rangewise.operators.isolation import Tree, grow_forest, isolation_scores

CLUSTERS = 4
COMPONENTS = 2


@dataclass
class RegimeModel:
    """One horizon's fitted regimes."""

    features: list[str]
    pipeline: PipelineModel
    forest: list[Tree]
    limit: float

    def save(self, spark: SparkSession, path: str) -> None:
        self.pipeline.write().overwrite().save(f"{path}/pipeline")
        state = spark.createDataFrame([(self.features, bytearray(pickle.dumps(self.forest)), self.limit)], "features array<string>, forest binary, limit double")
        state.write.mode("overwrite").parquet(f"{path}/anomalies")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RegimeModel:
        """Read a saved model. The forest is unpickled, so load only models from a folder that you trust."""
        row = spark.read.parquet(f"{path}/anomalies").first()
        return cls(row["features"], PipelineModel.load(f"{path}/pipeline"), pickle.loads(bytes(row["forest"])), row["limit"])

    def assign(self, rows: DataFrame) -> DataFrame:
        """Add ``cluster``, ``mixture`` with its ``confidence``, and ``anomaly``. Rows with a missing feature are left out."""
        found = self.pipeline.transform(rows.dropna(subset=self.features))
        found = found.withColumn("confidence", F.array_max(vector_to_array("probability")))
        found = found.select(*rows.columns, "cluster", "mixture", "confidence")
        return isolation_scores(found, self.features, self.forest).withColumn("anomaly", F.col("isolation") > self.limit).drop("isolation")


def fit_regimes(rows: DataFrame, features: list[str], share: float = 0.05, seed: int = 42) -> RegimeModel:
    """Fit regimes to the complete rows of one horizon; ``share`` of them count as anomalous. Needs more rows than clusters."""
    rows = rows.dropna(subset=features)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="assembled"),
        StandardScaler(inputCol="assembled", outputCol="scaled", withMean=True),
        PCA(k=min(COMPONENTS, len(features)), inputCol="scaled", outputCol="projected"),
        KMeans(k=CLUSTERS, seed=seed, featuresCol="projected", predictionCol="cluster"),
        GaussianMixture(k=CLUSTERS, seed=seed, featuresCol="projected", predictionCol="mixture", probabilityCol="probability"),
    ])
    forest = grow_forest(rows, features, seed=seed)
    limit = isolation_scores(rows, features, forest).agg(F.percentile("isolation", 1 - share)).first()[0]
    return RegimeModel(features, pipeline.fit(rows), forest, limit)
