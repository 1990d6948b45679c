-- Nominal and used expiry per Monday and horizon.
tdays AS (SELECT DISTINCT symbol, CAST(ts AS DATE) AS d FROM clean_price),
bounds AS (SELECT symbol, min(d) AS d0, max(d) AS d1 FROM tdays GROUP BY ALL),
mondays AS (
  SELECT symbol, CAST(unnest(generate_series(CAST(d0 + CAST((7 - (isodow(d0) - 1)) % 7 AS INTEGER) AS DATE), d1, INTERVAL 7 DAY)) AS DATE) AS mon_date
  FROM bounds
),
w AS (SELECT m.*, h.week_num, CAST(m.mon_date + 3 + 7 * (h.week_num - 1) AS DATE) AS nominal
      FROM mondays m CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS week_num) h)
SELECT w.symbol, w.mon_date, CAST(w.week_num AS INTEGER) AS week_num, w.nominal,
  CASE WHEN t0.d IS NOT NULL THEN w.nominal WHEN t1.d IS NOT NULL THEN CAST(w.nominal - 1 AS DATE) END AS used,
  coalesce((CASE WHEN t0.d IS NOT NULL THEN w.nominal WHEN t1.d IS NOT NULL THEN CAST(w.nominal - 1 AS DATE) END) <> w.nominal, true) AS moved
FROM w LEFT JOIN tdays t0 ON t0.symbol = w.symbol AND t0.d = w.nominal
LEFT JOIN tdays t1 ON t1.symbol = w.symbol AND t1.d = w.nominal - 1
