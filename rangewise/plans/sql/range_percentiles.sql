-- Percentiles of range, upside and downside percent (after the window table).
m AS (SELECT symbol, week_num, CASE WHEN mon_1h_close <> 0 THEN (n_week_high - n_week_low) / mon_1h_close * 100 END AS total_pct,
             CASE WHEN mon_1h_close <> 0 THEN (n_week_high - mon_1h_close) / mon_1h_close * 100 END AS upside_pct,
             CASE WHEN mon_1h_close <> 0 THEN (mon_1h_close - n_week_low) / mon_1h_close * 100 END AS downside_pct FROM expiry_windows),
l AS (UNPIVOT m ON total_pct, upside_pct, downside_pct INTO NAME metric VALUE v),
g AS (SELECT DISTINCT symbol, week_num, metric FROM (SELECT symbol, week_num, unnest(['total_pct', 'upside_pct', 'downside_pct']) AS metric FROM m))
SELECT g.symbol, g.week_num, g.metric, count(l.v) AS n,
  quantile_cont(l.v, 0.10) AS p10, quantile_cont(l.v, 0.25) AS p25, quantile_cont(l.v, 0.50) AS p50,
  quantile_cont(l.v, 0.75) AS p75, quantile_cont(l.v, 0.90) AS p90, quantile_cont(l.v, 0.95) AS p95
FROM g LEFT JOIN l USING (symbol, week_num, metric) GROUP BY ALL
