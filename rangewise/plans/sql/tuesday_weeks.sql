-- Tuesday-to-Monday weeks labelled by their Monday.
p AS (SELECT *, CAST(CAST(ts AS DATE) + CAST((7 - (isodow(CAST(ts AS DATE)) - 1)) % 7 AS INTEGER) AS DATE) AS week_end FROM clean_price),
w AS (SELECT symbol, week_end, arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close FROM p GROUP BY ALL),
v AS (
  SELECT i.symbol, CAST(CAST(c.ts AS DATE) + CAST((7 - (isodow(CAST(c.ts AS DATE)) - 1)) % 7 AS INTEGER) AS DATE) AS week_end, arg_max(c.close, c.ts) AS vix_last
  FROM clean_vix c JOIN instruments i ON i.vol_symbol = c.vol_symbol GROUP BY ALL
)
SELECT w.*, v.vix_last FROM w LEFT JOIN v USING (symbol, week_end)
