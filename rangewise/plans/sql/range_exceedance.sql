-- Share of weeks whose move reached each threshold (after the window table).
m AS (SELECT symbol, week_num, (n_week_high - mon_1h_close) / mon_1h_close * 100 AS up, (mon_1h_close - n_week_low) / mon_1h_close * 100 AS dn
      FROM expiry_windows WHERE mon_1h_close <> 0 AND n_week_high IS NOT NULL AND n_week_low IS NOT NULL)
SELECT symbol, week_num, CAST(t AS INTEGER) AS threshold, count(*) AS n,
  avg(CASE WHEN up >= t THEN 1.0 ELSE 0.0 END) * 100 AS up_pct, avg(CASE WHEN dn >= t THEN 1.0 ELSE 0.0 END) * 100 AS down_pct,
  avg(CASE WHEN up >= t OR dn >= t THEN 1.0 ELSE 0.0 END) * 100 AS either_pct,
  avg(CASE WHEN up >= t AND dn >= t THEN 1.0 ELSE 0.0 END) * 100 AS both_pct
FROM m CROSS JOIN (SELECT unnest(range(1, 11)) AS t) ts GROUP BY ALL
