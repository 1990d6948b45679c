-- Clean price bars.
SELECT symbol, exchange, ts, open, high, low, close, volume, received_at FROM clean_price
