-- Daily OHLC per instrument with first and mean VIX.
d AS (
  SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low,
         arg_max(close, ts) AS close, sum(volume) AS volume
  FROM clean_price GROUP BY ALL
),
v AS (
  SELECT i.symbol, CAST(c.ts AS DATE) AS trade_date, arg_min(c.open, c.ts) AS vix_first, avg(c.close) AS vix_mean
  FROM clean_vix c JOIN instruments i ON i.vol_symbol = c.vol_symbol GROUP BY ALL
)
SELECT d.*, v.vix_first, v.vix_mean, d.high - d.low AS range,
       CASE WHEN d.close <> 0 THEN (d.high - d.low) / d.close * 100 END AS range_pct
FROM d LEFT JOIN v USING (symbol, trade_date)
