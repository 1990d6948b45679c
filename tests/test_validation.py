"""Cross-validation, parameter search, unit-root tests and anomalies against direct NumPy fits. All rows are made up."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression

from rangewise.operators import assignment, isolation, stationarity, validation
from rangewise.operators.moments import Moments

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def frame():
    draw = np.random.default_rng(1)
    dates = pd.date_range("2020-01-06", periods=60, freq="7D").date
    rows = pd.DataFrame({"week_num": np.repeat([1, 2], 600), "mon_date": np.tile(np.repeat(dates, 10), 2)})
    for f in FEATURES:
        rows[f] = draw.normal(20_000, 50, len(rows))  # levels like prices, far from 0
    rows["y"] = 3 * rows.a - 2 * rows.b * rows.week_num + draw.normal(0, 60, len(rows))
    rows["up"] = rows.y > rows.groupby("week_num").y.transform("mean")
    return rows


@pytest.fixture(scope="module")
def rows(spark, frame):
    return validation.time_folds(spark.createDataFrame(frame).repartition(5)).checkpoint()


def direct(train, test, features, target="y"):
    design = lambda d: np.column_stack([np.ones(len(d)), (d[features] - 20_000) / 50])
    return design(test) @ np.linalg.lstsq(design(train), train[target].astype(float), rcond=None)[0]


def test_folds_are_stretches_of_time(rows):
    folds = rows.select("week_num", "mon_date", "fold").distinct().toPandas()
    for _, own in folds.groupby("week_num"):
        assert own.sort_values("mon_date").fold.tolist() == np.repeat(range(5), 12).tolist()


def test_linear_scores_match_direct_fits(spark, rows, frame):
    frame = rows.toPandas()
    found = validation.with_mean(validation.cross_validate_linear(rows, FEATURES, ["y"], {"linear": 0.0})).toPandas()
    labels = validation.cross_validate_labels(rows, FEATURES, ["up"], penalty=0.0).toPandas().set_index(["week_num", "fold"]).score
    assert len(found) == 10 and len(labels) == 10
    for r in found.itertuples():
        own = frame[frame.week_num == r.week_num]
        test, train = own[own.fold == r.fold], own[own.fold != r.fold]
        error = test.y - direct(train, test, FEATURES)
        assert r.score == pytest.approx(1 - (error**2).sum() / ((test.y - test.y.mean()) ** 2).sum(), abs=1e-8)
        assert labels[r.week_num, r.fold] == pytest.approx(((direct(train, test, FEATURES, "up") > 0.5) == test.up).mean())
    fitted = validation.cross_validate_estimator(rows.where("week_num = 1"), LinearRegression(labelCol="y"), "mllib", FEATURES, "y").toPandas()
    assert fitted.score.tolist() == pytest.approx(found[found.week_num == 1].sort_values("fold").score.tolist(), abs=1e-6)


def test_search_finds_the_features_that_matter(rows):
    found = validation.search_linear(rows, [["c"], ["a", "b"]], ["y"], draws=20).collect()
    for r in found:
        assert r["tuned"] and r["features"] == ["a", "b"] and r["score"] > r["default_score"]
        assert r["coefficients"]["a"] == pytest.approx(3, abs=0.3)
    again = validation.search_linear(rows, [["c"], ["a", "b"]], ["y"], draws=20).collect()
    assert {r["week_num"]: r["penalty"] for r in again} == {r["week_num"]: r["penalty"] for r in found}
    single = validation.search_linear(rows.where("fold = 0"), [["a", "b"]], ["y"], draws=5).collect()
    assert not any(r["tuned"] for r in single) and all(r["penalty"] == 0 for r in single)


def test_constant_and_collinear_columns():
    x = np.random.default_rng(0).normal(size=(50, 1))
    values = np.hstack([x, 2 * x, np.ones_like(x), 5 * x + 1])
    coefficients, intercept = Moments.of(values).fit([0, 1, 2], 3)
    assert values[:, :3] @ coefficients + intercept == pytest.approx(values[:, 3])


def test_unit_root_statistic_matches_a_regression(spark):
    draw = np.random.default_rng(2)
    walk, noise = np.cumsum(draw.normal(size=600)), draw.normal(size=600)
    made = [(name, i, float(v)) for name, s in {"walk": walk, "noise": noise, "flat": np.ones(50), "short": noise[:3]}.items() for i, v in enumerate(s)]
    series = spark.createDataFrame([*made, ("noise", 1000, None)], "symbol string, at int, v double").repartition(3)
    found = {r["symbol"]: r for r in stationarity.unit_root_test(series, ["symbol"], "at", "v", lags=4).collect()}
    assert found["noise"]["stationary"] and not found["walk"]["stationary"]
    assert found["flat"]["statistic"] is None and found["short"]["statistic"] is None and len(found) == 4
    for name, values in (("walk", walk), ("noise", noise)):
        k, change = found[name]["lags"], np.diff(values)
        y = change[4:]
        x = np.column_stack([np.ones(len(y)), values[4:-1], *[change[4 - i : -i] for i in range(1, k + 1)]])
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = ((y - x @ b) ** 2).sum() / (len(y) - x.shape[1]) * np.linalg.inv(x.T @ x)
        assert found[name]["statistic"] == pytest.approx(b[1] / np.sqrt(variance[1, 1]), rel=1e-6)
    assert stationarity.p_value(-2.86154) == pytest.approx(0.05, abs=1e-3) and stationarity.p_value(-3.43035) == pytest.approx(0.01, abs=1e-3)


def test_planted_outliers_are_flagged_and_regimes_survive_saving(spark, scratch_dir):
    draw = np.random.default_rng(3)
    points = np.vstack([draw.normal(size=(950, 3)), draw.normal(0, 1, (50, 3)) + draw.choice([-9, 9], (50, 3))])
    frame = pd.DataFrame(points, columns=FEATURES).assign(week_num=1, id=range(1000))
    rows = spark.createDataFrame(frame).repartition(3)
    flagged = isolation.flag_anomalies(isolation.isolation_scores(rows, FEATURES, isolation.grow_forest(rows, FEATURES)), "week_num").toPandas()
    assert (flagged.flag == -1).sum() == 50 and (flagged[flagged.flag == -1].id >= 950).mean() > 0.9
    assert flagged.score.min() == 0 and flagged.score.max() == 1
    model = assignment.fit_regimes(rows, FEATURES)
    model.save(spark, f"{scratch_dir}/regimes")
    before = model.assign(rows).toPandas().sort_values("id").reset_index(drop=True)
    after = assignment.RegimeModel.load(spark, f"{scratch_dir}/regimes").assign(rows).toPandas().sort_values("id").reset_index(drop=True)
    pd.testing.assert_frame_equal(before, after)
    assert before.cluster.nunique() == 4 and before.anomaly.sum() == 50 and before.confidence.between(0.25, 1).all()
