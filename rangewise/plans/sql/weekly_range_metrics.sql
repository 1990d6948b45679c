-- Window moves in points and percent (after the window table).
m AS (SELECT symbol, week_num, mon_date, n_week_high - n_week_low AS total, n_week_high - mon_1h_close AS upside,
             mon_1h_close - n_week_low AS downside, mon_1h_close AS c FROM expiry_windows)
SELECT symbol, week_num, mon_date, total, upside, downside,
  CASE WHEN c <> 0 THEN total / c * 100 END AS total_pct, CASE WHEN c <> 0 THEN upside / c * 100 END AS upside_pct,
  CASE WHEN c <> 0 THEN downside / c * 100 END AS downside_pct, upside > 0 AS up_flag, downside > 0 AS down_flag
FROM m
