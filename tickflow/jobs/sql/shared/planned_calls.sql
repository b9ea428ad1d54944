SELECT account_id, symbol, last_date,
       (row_number() OVER (PARTITION BY account_id ORDER BY last_date NULLS FIRST, symbol))::INT AS call_no,
       ((call_no - 1) // 25 + 1)::INT AS plan_day,
       len(list_filter(range(1, DATE '2026-03-17' - last_date + 1), lambda n: isodow(last_date + n::INT) <= 5))::INT
           AS weekdays_behind,
       coalesce(weekdays_behind > 100, true) AS needs_history
FROM (SELECT DISTINCT account_id, symbol FROM watchlist WHERE symbol IS NOT NULL)
LEFT JOIN (
    SELECT symbol, max(trade_date) AS last_date FROM good_bars WHERE trade_date <= DATE '2026-03-17' GROUP BY symbol
) USING (symbol)
WHERE last_date IS NULL OR last_date < DATE '2026-03-17'
