-- Compounded daily return (after clean_bars.sql).
d AS (SELECT symbol, CAST(ts AS DATE) AS trade_date, arg_max(close, ts) AS close FROM clean_price GROUP BY ALL),
r AS (SELECT symbol, trade_date,
        (close / nullif(lag(close) OVER (PARTITION BY symbol ORDER BY trade_date), 0) - 1) * 100 AS r FROM d)
SELECT symbol, trade_date, r,
  CASE WHEN r IS NOT NULL THEN exp(sum(ln(1 + r / 100)) OVER (PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) - 1 END AS cum
FROM r
