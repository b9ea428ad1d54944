SELECT symbol_a, symbol_b, trade_date, min(trade_date) OVER recent AS from_date,
       CASE WHEN min(x) OVER recent < max(x) OVER recent AND min(y) OVER recent < max(y) OVER recent
            THEN corr(x, y) OVER recent END AS correlation
FROM pair_days
WINDOW recent AS (PARTITION BY symbol_a, symbol_b ORDER BY trade_date ROWS 29 PRECEDING)
QUALIFY count(*) OVER recent = 30
