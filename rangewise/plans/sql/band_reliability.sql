-- Implied-volatility band and reliability score per window (after the window table).
b AS (
  SELECT symbol, week_num, mon_date,
    mon_1h_close - mon_1h_close * vix_mon_close / 100 * sqrt(week_num * 7 / 365.0) AS lower,
    mon_1h_close + mon_1h_close * vix_mon_close / 100 * sqrt(week_num * 7 / 365.0) AS upper,
    n_week_high AS hi, n_week_low AS lo, exp_close AS c
  FROM expiry_windows
),
s AS (
  SELECT *, CAST(CASE
    WHEN upper IS NULL OR lower IS NULL OR hi IS NULL OR lo IS NULL OR c IS NULL THEN NULL
    WHEN (hi > upper AND c > upper) OR (lo < lower AND c < lower) THEN -2
    ELSE 1 - CAST(hi > upper AS INTEGER) - CAST(lo < lower AS INTEGER) END AS INTEGER) AS score
  FROM b
)
SELECT symbol, week_num, mon_date, lower, upper, score,
  CAST(sum(coalesce(score, 0)) OVER (PARTITION BY symbol, week_num ORDER BY mon_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_score
FROM s
