-- Per-day summaries of clean price bars (pday) and of VIX bars re-keyed to instruments (vday).
pbar AS (
  SELECT *, CAST(ts AS DATE) AS trade_date,
         hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS tod
  FROM clean_price
),
pday AS (
  SELECT symbol, trade_date,
    arg_min(open, ts) AS open, max(high) AS high, min(low) AS low, arg_max(close, ts) AS close,
    count(*) AS n_bars,
    count(*) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_n,
    arg_min(open, ts) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_open,
    max(high) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_high,
    min(low) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_low,
    arg_max(close, ts) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_close,
    arg_max(close, ts) FILTER (WHERE tod >= 52200 AND tod <= 55800) AS lh_close,
    max(high) FILTER (WHERE tod >= 33300) AS open_high,
    min(low) FILTER (WHERE tod >= 33300) AS open_low,
    max(high) FILTER (WHERE tod <= 55800) AS close_high,
    min(low) FILTER (WHERE tod <= 55800) AS close_low
  FROM pbar GROUP BY symbol, trade_date
),
vbar AS (
  SELECT *, CAST(ts AS DATE) AS trade_date,
         hour(ts) * 3600 + minute(ts) * 60 + second(ts) AS tod
  FROM clean_vix
),
vday0 AS (
  SELECT vol_symbol, trade_date,
    arg_min(open, ts) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_open,
    max(high) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_high,
    min(low) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_low,
    arg_max(close, ts) FILTER (WHERE tod >= 33300 AND tod < 36900) AS h1_close,
    arg_min(open, ts) FILTER (WHERE tod >= 52200 AND tod <= 55800) AS lh_open,
    max(high) FILTER (WHERE tod >= 52200 AND tod <= 55800) AS lh_high,
    min(low) FILTER (WHERE tod >= 52200 AND tod <= 55800) AS lh_low,
    arg_max(close, ts) FILTER (WHERE tod >= 52200 AND tod <= 55800) AS lh_close
  FROM vbar GROUP BY vol_symbol, trade_date
),
vday AS (
  SELECT i.symbol, v.* EXCLUDE (vol_symbol)
  FROM instruments i JOIN vday0 v ON v.vol_symbol = i.vol_symbol
),
