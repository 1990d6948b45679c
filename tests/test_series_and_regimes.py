"""Autocorrelation, partial autocorrelation and principal components against direct numpy
computations on small hand-built series, including odd rows (nulls, NaN, short series)."""

import datetime as dt
import math

import numpy as np

from rangewise.operators import series, unsupervised


def _acf(x, k):
    m = x.mean()
    d = x - m
    return float((d[:-k] * d[k:]).sum() / (d * d).sum()) if len(x) > k else None


def _pacf_by_solve(r, k):
    """Partial autocorrelation at lag k: last coefficient of the order-k Yule-Walker system."""
    full = [1.0] + list(r)
    toeplitz = np.array([[full[abs(i - j)] for j in range(k)] for i in range(k)])
    return float(np.linalg.solve(toeplitz, np.array(r[:k]))[-1])


def test_autocorrelation_matches_direct_sums(spark):
    rng = np.random.default_rng(7)
    t0 = dt.datetime(2024, 1, 1)
    rows, series_by_symbol = [], {}
    for sym, n in (("AAA", 60), ("BBB", 30), ("CCC", 3)):
        x = np.cumsum(rng.normal(size=n)) * 0.1 + rng.normal(size=n)
        series_by_symbol[sym] = x
        rows += [(sym, t0 + dt.timedelta(hours=h), float(v)) for h, v in enumerate(x)]
    # Odd rows: a null and a NaN return are ignored, as if the hour were absent.
    rows += [("AAA", t0 + dt.timedelta(hours=500), None), ("BBB", t0 + dt.timedelta(hours=500), float("nan"))]
    df = spark.createDataFrame(rows, "symbol string, hour timestamp_ntz, ret_pct double")
    got = {(r["symbol"], r["lag"]): r for r in series.autocorrelation(df, max_lag=5).collect()}
    assert len(got) == 15
    for sym, x in series_by_symbol.items():
        r = [_acf(x, k) for k in range(1, 6)]
        for k in range(1, 6):
            row = got[(sym, k)]
            if r[k - 1] is None:
                assert row["acf"] is None and row["pacf"] is None
                continue
            assert math.isclose(row["acf"], r[k - 1], rel_tol=1e-9, abs_tol=1e-12)
            assert math.isclose(row["pacf"], _pacf_by_solve(r, k), rel_tol=1e-7, abs_tol=1e-10)


def test_durbin_levinson_stops_at_missing_lag():
    assert series.durbin_levinson([0.5, None, 0.1]) == [0.5, None, None]


def test_principal_components_match_numpy(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(40, 3))
    pts = np.column_stack([base[:, 0], base[:, 0] * 0.9 + base[:, 1] * 0.1, base[:, 2]])
    rows = [("S", 1, dt.date(2020, 1, 6) + dt.timedelta(weeks=i), [float(v) for v in p]) for i, p in enumerate(pts)]
    df = spark.createDataFrame(rows, "symbol string, week_num int, mon_date date, vec array<double>")
    comps, loads = unsupervised.principal_components(df, ["a", "b", "c"])
    got = comps.orderBy("component").collect()
    vals = np.sort(np.linalg.eigvalsh(np.cov(pts.T, bias=True)))[::-1]
    shares = vals / vals.sum()
    assert [round(r["variance_share"], 9) for r in got] == [round(float(s), 9) for s in shares]
    need = int(np.argmax(np.cumsum(shares) >= 0.95)) + 1
    assert [r["needed"] for r in got] == [c < need for c in range(3)]
    assert loads.count() == 9
    scores = unsupervised.component_scores(df, loads, 2).collect()
    assert len(scores) == 40
