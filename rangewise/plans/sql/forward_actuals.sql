-- Realised outcomes after each request date (after clean_bars.sql).
dd AS (SELECT symbol, CAST(ts AS DATE) AS d, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close FROM clean_price GROUP BY ALL),
req AS (
  SELECT b.test_id, b.symbol, b.test_date,
    (SELECT min(t.d) FROM dd t WHERE t.symbol = b.symbol AND t.d >= b.test_date + 1) AS s,
    (SELECT max(t.d) FROM dd t WHERE t.symbol = b.symbol AND t.d <= b.test_date + 7 * b.week_num) AS e
  FROM backtest_dates b WHERE b.week_num IS NOT NULL
),
ok AS (SELECT *, CASE WHEN s IS NOT NULL AND e IS NOT NULL AND s <= e THEN s END AS start_date,
              CASE WHEN s IS NOT NULL AND e IS NOT NULL AND s <= e THEN e END AS end_date FROM req),
ext AS (SELECT o.test_id, max(x.high) AS actual_high, min(x.low) AS actual_low
        FROM ok o JOIN dd x ON x.symbol = o.symbol AND x.d BETWEEN o.start_date AND o.end_date GROUP BY ALL)
SELECT o.test_id, o.start_date, o.end_date, e.actual_high, e.actual_low, e.actual_high - e.actual_low AS actual_total_range,
  ec.close AS actual_close, ec.close - tc.close AS actual_close_diff
FROM ok o LEFT JOIN ext e USING (test_id)
LEFT JOIN dd ec ON ec.symbol = o.symbol AND ec.d = o.end_date
LEFT JOIN dd tc ON tc.symbol = o.symbol AND tc.d = o.test_date
