-- Weekday calendar per exchange.
per_day AS (SELECT exchange, CAST(ts AS DATE) AS cal_date, count(DISTINCT symbol) AS n_symbols FROM clean_price GROUP BY ALL),
bounds AS (SELECT exchange, min(cal_date) AS d0, max(cal_date) AS d1 FROM per_day GROUP BY ALL),
days AS (SELECT exchange, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS cal_date FROM bounds)
SELECT d.exchange, d.cal_date, CAST(isodow(d.cal_date) - 1 AS INTEGER) AS weekday, p.n_symbols IS NOT NULL AS is_trading,
       CAST(coalesce(p.n_symbols, 0) AS BIGINT) AS n_symbols
FROM days d LEFT JOIN per_day p USING (exchange, cal_date)
WHERE isodow(d.cal_date) <= 5
