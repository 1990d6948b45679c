-- Manual requests under the drop, zero and mean policies.
WITH c AS (
  SELECT request_id,
    CASE WHEN isnan(price_open) OR isinf(price_open) THEN NULL ELSE price_open END AS price_open,
    CASE WHEN isnan(price_high) OR isinf(price_high) THEN NULL ELSE price_high END AS price_high,
    CASE WHEN isnan(price_low) OR isinf(price_low) THEN NULL ELSE price_low END AS price_low,
    CASE WHEN isnan(price_close) OR isinf(price_close) THEN NULL ELSE price_close END AS price_close,
    CASE WHEN isnan(vix_open) OR isinf(vix_open) THEN NULL ELSE vix_open END AS vix_open,
    CASE WHEN isnan(vix_high) OR isinf(vix_high) THEN NULL ELSE vix_high END AS vix_high,
    CASE WHEN isnan(vix_low) OR isinf(vix_low) THEN NULL ELSE vix_low END AS vix_low,
    CASE WHEN isnan(vix_close) OR isinf(vix_close) THEN NULL ELSE vix_close END AS vix_close
  FROM manual_features
),
m AS (SELECT avg(price_open) a1, avg(price_high) a2, avg(price_low) a3, avg(price_close) a4,
             avg(vix_open) a5, avg(vix_high) a6, avg(vix_low) a7, avg(vix_close) a8 FROM c)
SELECT request_id, 'drop' AS policy, price_open, price_high, price_low, price_close, vix_open, vix_high, vix_low, vix_close
FROM c WHERE price_open IS NOT NULL AND price_high IS NOT NULL AND price_low IS NOT NULL AND price_close IS NOT NULL
  AND vix_open IS NOT NULL AND vix_high IS NOT NULL AND vix_low IS NOT NULL AND vix_close IS NOT NULL
UNION ALL
SELECT request_id, 'zero', coalesce(price_open, 0), coalesce(price_high, 0), coalesce(price_low, 0), coalesce(price_close, 0),
  coalesce(vix_open, 0), coalesce(vix_high, 0), coalesce(vix_low, 0), coalesce(vix_close, 0) FROM c
UNION ALL
SELECT request_id, 'mean', coalesce(price_open, a1), coalesce(price_high, a2), coalesce(price_low, a3), coalesce(price_close, a4),
  coalesce(vix_open, a5), coalesce(vix_high, a6), coalesce(vix_low, a7), coalesce(vix_close, a8) FROM c, m
