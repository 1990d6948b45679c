"""Bootstrap intervals of band residuals."""

import datetime as dt

import numpy as np

from rangewise.operators import bands


def test_draws_are_never_joined_and_widths_follow_the_residuals(spark):
    rng = np.random.default_rng(3)
    rows = [("AAA", 1, dt.date(2021, 1, 4) + dt.timedelta(weeks=w), 100.0, 90.0, 100.0 + float(x), 95.0)
            for w, x in enumerate(rng.normal(0, 4, 200))]
    rows.append(("BBB", 2, dt.date(2019, 1, 7), 100.0, 90.0, 103.0, 95.0))
    table = spark.createDataFrame(rows, "symbol string, week_num int, mon_date date, upper double, lower double, n_week_high double, n_week_low double")
    found = bands.bootstrap_intervals(table)
    # A join would hold draws x rows, which the planner takes for a small table and broadcasts.
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    widths = {r["symbol"]: (r["era"], r["n"], r["mean_width"]) for r in found.collect()}
    exact = np.subtract(*np.quantile([r[5] - r[3] for r in rows[:200]], [0.975, 0.025]))
    assert widths["AAA"][:2] == ("after", 200) and abs(widths["AAA"][2] / exact - 1) < 0.15
    assert widths["BBB"] == ("before", 1, 0.0)
