"""Rolling frames, ranks across partitions, splits, confusion counts, payoffs and forecasts on small made-up rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rangewise.operators import clusters, features, forecasts, models, stats
from rangewise.operators.windows import WINDOW_COLUMNS

MONDAY = dt.date(2024, 1, 1)


def test_missing_vix_value_keeps_the_later_rows(spark):
    rows = spark.range(20).select(
        F.lit("A").alias("symbol"), F.lit(1).alias("week_num"), F.date_add(F.lit(MONDAY), (F.col("id") * 7).cast("int")).alias("mon_date"),
        *[(F.lit(100.0) + F.col("id")).alias(c) for c in WINDOW_COLUMNS if c not in ("symbol", "week_num", "mon_date", "vix_mon_close")],
        F.when(F.col("id") != 12, F.lit(10.0) + F.col("id") % 3).alias("vix_mon_close"))
    found = {r["mon_date"] for r in features.rolling_features(rows).select("mon_date").collect()}
    # Momentum over 11 rows begins with row 11; only the row without a value itself is missing after it.
    assert found == {MONDAY + dt.timedelta(weeks=i) for i in range(11, 20) if i != 12}


def test_random_split_has_exact_shares_and_ignores_order(spark):
    rows = spark.range(1001).select((F.col("id") % 2).alias("week_num"), "id")
    first = {r["id"]: r["split"] for r in clusters.random_split(rows, "week_num").collect()}
    again = {r["id"]: r["split"] for r in clusters.random_split(rows.orderBy(F.desc("id")), "week_num").collect()}
    other = {r["id"]: r["split"] for r in clusters.random_split(rows, "week_num", seed=7).collect()}
    assert first == again != other
    assert sum(s == "test" for i, s in first.items() if i % 2 == 0) == 101  # 0.2 x 501, rounded up
    assert sum(s == "test" for i, s in first.items() if i % 2) == 100


def test_confusion_lists_all_pairs(spark):
    rows = spark.createDataFrame([(1, "a", "a"), (1, "a", "b"), (1, "a", "b")], "week_num int, actual string, predicted string")
    got = {(r["actual"], r["predicted"]): (r["n"], r["share"]) for r in clusters.confusion(rows, "week_num", ["a", "b"]).collect()}
    assert got == {("a", "a"): (1, 1 / 3), ("a", "b"): (2, 2 / 3), ("b", "a"): (0, None), ("b", "b"): (0, None)}


def test_forecast_path_starts_at_the_spot_price(spark):
    grid = spark.sql("select 'A' symbol, timestamp_ntz'2026-01-05 09:15:00' + make_dt_interval(0, id) ts from range(3)")
    spot = spark.createDataFrame([("A", 50.0)], "symbol string, spot double")
    hours = spark.sql("select 'A' symbol, id hour, cast(id % 2 as double) ret_pct from range(40)")
    bands = forecasts.forecast_bands(grid, spot, hours)
    row = bands.first()
    assert row["yhat"] == pytest.approx(50) and row["lower"] * row["upper"] == pytest.approx(2500)
    worthless = forecasts.forecast_bands(grid, spot.withColumn("spot", F.lit(0.0)), hours)
    assert worthless.count() == bands.count() and worthless.where("yhat is not null or upper is not null").count() == 0
    moved = forecasts.rebase(bands, spark.createDataFrame([("A", 60.0)], "symbol string, spot double")).orderBy("ts").first()
    assert moved["yhat"] == pytest.approx(60) and moved["lower"] == pytest.approx(row["lower"] * 1.2)
    week = forecasts.weekly_envelope(bands).first()
    assert (week["iso_year"], week["iso_week"]) == (2026, 2) and week["range"] == pytest.approx(row["upper"] - row["lower"])


def test_payoffs_of_a_five_percent_range(spark):
    rows = spark.createDataFrame([("A", 1, MONDAY, 5.0)], "symbol string, week_num int, mon_date date, total_pct double")
    got = {r["strategy"]: r["mean"] for r in stats.option_payoffs(rows).filter("premium = 2").collect()}
    assert got == {"long": 1.0, "short": -1.0, "condor": 2.0}


def test_profile_has_interpolated_quartiles(spark):
    rows = spark.createDataFrame([(1, 4.0, None), (1, 1.0, None), (1, None, None), (1, 2.0, None), (1, 10.0, None), (2, 7.0, 3.0)], "week_num int, x double, y double")
    found = {(r["week_num"], r["column"]): r for r in stats.column_profile(rows).collect()}
    assert set(found) == {(1, "x"), (1, "y"), (2, "x"), (2, "y")}
    x = found[1, "x"]
    assert (x["count"], x["nulls"], x["min"], x["p25"], x["p50"], x["p75"], x["max"]) == (4, 1, 1.0, 1.75, 3.0, 5.5, 10.0)
    assert found[1, "y"]["p50"] is None and found[1, "y"]["nulls"] == 5
    assert found[2, "x"]["p25"] == found[2, "x"]["p75"] == 7.0


def test_errors_of_predictions(spark):
    rows = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 4.0)], "y double, prediction double")
    found = models.errors(rows, "y")
    assert found["n"] == 3 and found["mae"] == pytest.approx(2 / 3) and found["r2"] == pytest.approx(0.75)
    assert models.errors(rows.limit(0), "y") == {"n": 0, "rmse": None, "mae": None, "r2": None}


def test_density_equals_a_direct_sum(spark):
    values = np.random.default_rng(5).gamma(3, 1, 60)
    rows = [("A", 1, float(v)) for v in values] + [("A", 1, None), ("A", 1, float("nan")), ("B", 1, 2.0), ("B", 1, 2.0)]
    found = stats.range_density(spark.createDataFrame(rows, "symbol string, week_num int, total_pct double")).orderBy("point").toPandas()
    x, width = np.linspace(values.min(), values.max(), 200), values.std(ddof=1) * 60**-0.2
    direct = np.exp(-(((x[:, None] - values) / width) ** 2) / 2).mean(1) / width / np.sqrt(2 * np.pi)
    assert found.symbol.unique().tolist() == ["A"] and found.x.to_numpy() == pytest.approx(x) and found.density.to_numpy() == pytest.approx(direct)
