-- Nearest trading day on or after and on or before each request (after clean_bars.sql).
tdays AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS d FROM clean_price)
SELECT b.test_id,
  (SELECT min(t.d) FROM tdays t WHERE t.symbol = b.symbol AND t.d >= b.test_date) AS next_day,
  (SELECT max(t.d) FROM tdays t WHERE t.symbol = b.symbol AND t.d <= b.test_date) AS prev_day
FROM backtest_dates b
