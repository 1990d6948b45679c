-- Expiry window table as the CTE expiry_windows (after clean_bars.sql and day_summary.sql).
starts AS (
  SELECT m.symbol, m.trade_date AS mon_date,
    CASE WHEN m.h1_n > 0 THEN m.trade_date ELSE t.trade_date END AS actual_start_date,
    CASE WHEN m.h1_n > 0 THEN m.h1_open ELSE t.h1_open END AS mon_1h_open,
    CASE WHEN m.h1_n > 0 THEN m.h1_high ELSE t.h1_high END AS mon_1h_high,
    CASE WHEN m.h1_n > 0 THEN m.h1_low ELSE t.h1_low END AS mon_1h_low,
    CASE WHEN m.h1_n > 0 THEN m.h1_close ELSE t.h1_close END AS mon_1h_close
  FROM pday m LEFT JOIN pday t ON t.symbol = m.symbol AND t.trade_date = m.trade_date + 1
  WHERE isodow(m.trade_date) = 1 AND (m.h1_n > 0 OR coalesce(t.h1_n, 0) > 0)
),
wins AS (
  SELECT s.*, h.week_num, CAST(s.mon_date + 3 + 7 * (h.week_num - 1) AS DATE) AS nominal
  FROM starts s CROSS JOIN (SELECT unnest([1, 2, 3, 4]) AS week_num) h
),
resolved AS (
  SELECT w.*,
    CASE WHEN e0.symbol IS NOT NULL THEN w.nominal WHEN e1.symbol IS NOT NULL THEN CAST(w.nominal - 1 AS DATE) ELSE w.nominal END AS exp_date,
    (e0.symbol IS NOT NULL OR e1.symbol IS NOT NULL) AS has_exp,
    coalesce(e0.open, e1.open) AS exp_open, coalesce(e0.high, e1.high) AS exp_high,
    coalesce(e0.low, e1.low) AS exp_low, coalesce(e0.close, e1.close) AS exp_close,
    CASE WHEN e0.symbol IS NOT NULL THEN e0.lh_close ELSE e1.lh_close END AS exp_lh_close
  FROM wins w
  LEFT JOIN pday e0 ON e0.symbol = w.symbol AND e0.trade_date = w.nominal
  LEFT JOIN pday e1 ON e1.symbol = w.symbol AND e1.trade_date = w.nominal - 1
),
extremes AS (
  SELECT r.symbol, r.mon_date, r.week_num,
    max(CASE WHEN d.trade_date = r.actual_start_date THEN d.open_high WHEN d.trade_date = r.exp_date THEN d.close_high ELSE d.high END) AS range_high,
    min(CASE WHEN d.trade_date = r.actual_start_date THEN d.open_low WHEN d.trade_date = r.exp_date THEN d.close_low ELSE d.low END) AS range_low
  FROM resolved r JOIN pday d ON d.symbol = r.symbol AND d.trade_date BETWEEN r.actual_start_date AND r.exp_date
  GROUP BY ALL
),
expiry_windows AS (
  SELECT r.symbol, CAST(r.week_num AS INTEGER) AS week_num, r.mon_date, r.actual_start_date, r.exp_date,
    r.mon_1h_open, r.mon_1h_high, r.mon_1h_low, r.mon_1h_close,
    vm.h1_open AS vix_mon_open, vm.h1_high AS vix_mon_high, vm.h1_low AS vix_mon_low, vm.h1_close AS vix_mon_close,
    r.exp_open, r.exp_high, r.exp_low, r.exp_close,
    CASE WHEN r.has_exp THEN ve.lh_open END AS vix_exp_open,
    CASE WHEN r.has_exp THEN ve.lh_high END AS vix_exp_high,
    CASE WHEN r.has_exp THEN ve.lh_low END AS vix_exp_low,
    CASE WHEN r.has_exp THEN ve.lh_close END AS vix_exp_close,
    x.range_high, x.range_low, x.range_high AS n_week_high, x.range_low AS n_week_low,
    x.range_high - x.range_low AS total_range,
    r.mon_1h_close - coalesce(r.exp_lh_close, r.exp_close) AS mon_close_minus_exp_close,
    x.range_high - r.mon_1h_close AS n_week_high_minus_mon_close,
    x.range_low - r.mon_1h_close AS n_week_low_minus_mon_close,
    x.range_high - r.exp_close AS n_week_high_minus_thursday_close,
    x.range_low - r.exp_close AS n_week_low_minus_thursday_close
  FROM resolved r
  LEFT JOIN extremes x USING (symbol, mon_date, week_num)
  LEFT JOIN vday vm ON vm.symbol = r.symbol AND vm.trade_date = r.actual_start_date
  LEFT JOIN vday ve ON ve.symbol = r.symbol AND ve.trade_date = r.exp_date
),
