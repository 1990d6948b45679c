-- Clean VIX bars.
SELECT vol_symbol, ts, open, high, low, close, received_at FROM clean_vix
