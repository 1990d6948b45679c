"""k-means and Gaussian-mixture model choice on points with a known structure: three tight,
well-separated blobs built by the test, so the chosen k must be 3 and each blob one label."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from rangewise.operators import unsupervised


def _blobs(spark):
    rng = np.random.default_rng(11)
    centres = np.array([[0.0, 0.0], [8.0, 8.0], [-8.0, 8.0]])
    rows = []
    for b, c in enumerate(centres):
        for j in range(30):
            p = c + rng.normal(scale=0.3, size=2)
            rows.append((f"B{b}", 1, dt.date(2020, 1, 6) + dt.timedelta(weeks=j), [float(x) for x in p]))
    return spark.createDataFrame(rows, "symbol string, week_num int, mon_date date, vec array<double>")


def test_kmeans_picks_three_blobs(spark):
    labels, summary, centres = unsupervised.kmeans_regimes(_blobs(spark), ks=range(2, 6), restarts=2, parallelism=4)
    chosen = summary.filter("chosen").collect()
    assert [r["k"] for r in chosen] == [3]
    per_blob = labels.groupBy("symbol").agg(F.countDistinct("cluster")).collect()
    assert all(r[1] == 1 for r in per_blob)
    assert labels.select("cluster").distinct().count() == 3
    assert centres.count() == 3


def test_mixture_picks_three_blobs(spark):
    labels, summary = unsupervised.gaussian_mixture_regimes(_blobs(spark), ks=range(1, 6), parallelism=4)
    chosen = summary.filter("chosen").collect()
    assert [r["k"] for r in chosen] == [3]
    assert labels.select("component").distinct().count() == 3
    assert labels.filter("top_probability < 0.8").count() == 0
    assert chosen[0]["share_uncertain"] == 0.0
