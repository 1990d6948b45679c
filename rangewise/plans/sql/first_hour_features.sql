-- Point-in-time first-hour features per request (after clean_bars.sql and day_summary.sql).
f AS (
  SELECT b.test_id, b.symbol,
    (SELECT max(p.trade_date) FROM pday p WHERE p.symbol = b.symbol AND p.trade_date <= b.test_date) AS feature_date
  FROM backtest_dates b
),
j AS (
  SELECT f.*, p.h1_n, p.h1_open AS po, p.h1_high AS ph, p.h1_low AS pl, p.h1_close AS pc,
         v.h1_open AS vo, v.h1_high AS vh, v.h1_low AS vl, v.h1_close AS vc,
         f.feature_date IS NOT NULL AND coalesce(p.h1_n, 0) > 0 AS ok
  FROM f LEFT JOIN pday p ON p.symbol = f.symbol AND p.trade_date = f.feature_date
  LEFT JOIN vday v ON v.symbol = f.symbol AND v.trade_date = f.feature_date
)
SELECT test_id, symbol, feature_date,
  CASE WHEN ok THEN po END AS price_open, CASE WHEN ok THEN ph END AS price_high,
  CASE WHEN ok THEN pl END AS price_low, CASE WHEN ok THEN pc END AS price_close,
  CASE WHEN ok THEN vo END AS vix_open, CASE WHEN ok THEN vh END AS vix_high,
  CASE WHEN ok THEN vl END AS vix_low, CASE WHEN ok THEN vc END AS vix_close, ok
FROM j
