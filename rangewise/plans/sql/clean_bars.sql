-- Clean price and VIX bars in exchange wall time, latest delivery per bar (DuckDB dialect).
-- Defines the CTEs clean_price and clean_vix; a query body follows it.
WITH
offsets AS (
  SELECT symbol, vol_symbol,
         (CASE WHEN substr(utc_offset, 1, 1) = '-' THEN -1 ELSE 1 END)
           * (CAST(substr(utc_offset, 2, 2) AS INTEGER) * 60 + CAST(substr(utc_offset, 5, 2) AS INTEGER)) AS off_min
  FROM instruments
),
vol_offsets AS (
  SELECT vol_symbol, min(off_min) AS off_min FROM offsets WHERE vol_symbol IS NOT NULL GROUP BY vol_symbol
),
parsed_price AS (
  SELECT b.*,
    CASE
      WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN try_strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND o.off_min IS NOT NULL
        THEN try_strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_minutes(o.off_min)
    END AS ts
  FROM price_bars b LEFT JOIN offsets o USING (symbol)
),
clean_price AS (
  SELECT symbol, exchange, ts, open, high, low, close,
         CASE WHEN isnan(volume) THEN NULL ELSE volume END AS volume, received_at
  FROM parsed_price
  WHERE ts IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  QUALIFY row_number() OVER (PARTITION BY symbol, ts ORDER BY received_at DESC, close DESC, open DESC, high DESC, low DESC, volume DESC) = 1
),
parsed_vix AS (
  SELECT b.*,
    CASE
      WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
        THEN try_strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S')
      WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
        THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S')
      WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z') AND o.off_min IS NOT NULL
        THEN try_strptime(substr(datetime, 1, 19), '%Y-%m-%dT%H:%M:%S') + to_minutes(o.off_min)
    END AS ts
  FROM vol_bars b LEFT JOIN vol_offsets o USING (vol_symbol)
),
clean_vix AS (
  SELECT vol_symbol, ts, open, high, low, close, received_at
  FROM parsed_vix
  WHERE ts IS NOT NULL
    AND open IS NOT NULL AND NOT isnan(open) AND high IS NOT NULL AND NOT isnan(high)
    AND low IS NOT NULL AND NOT isnan(low) AND close IS NOT NULL AND NOT isnan(close)
  QUALIFY row_number() OVER (PARTITION BY vol_symbol, ts ORDER BY received_at DESC, close DESC, open DESC, high DESC, low DESC) = 1
),
