"""Rolling-window assignment against a brute-force listing of every window that holds a date."""

import datetime as dt

from rangewise.operators import stats


def test_assign_windows_matches_brute_force(spark):
    base = dt.date(2020, 1, 6)
    # Irregular dates, a repeated date and a second group with its own origin.
    offsets = {1: [0, 7, 14, 35, 90, 91, 92, 181, 182, 183, 300, 300], 2: [20, 27, 200]}
    rows = [(g, base + dt.timedelta(days=o), i) for g, offs in offsets.items() for i, o in enumerate(offs)]
    df = spark.createDataFrame(rows, "g int, d date, i int")
    got = sorted((r["g"], r["i"], r["window"], r["window_start"]) for r in stats.assign_windows(df, "d", "g", 182, 91).collect())
    want = []
    for g, offs in offsets.items():
        origin = min(offs)
        for i, o in enumerate(offs):
            for k in range(0, 10):
                start = origin + k * 91
                if start <= o < start + 182:
                    want.append((g, i, k, base + dt.timedelta(days=start)))
    assert got == sorted(want)
