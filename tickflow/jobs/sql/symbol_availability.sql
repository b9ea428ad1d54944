SELECT symbol, count(request_id) AS n_requests, count(*) FILTER (status = 'ok') AS n_accepted,
       bool_or(status = 'ok') AS available, max(n_days) AS max_days,
       max(requested_at) FILTER (status = 'ok') AS last_accepted_at
FROM (SELECT DISTINCT symbol FROM watchlist WHERE symbol IS NOT NULL)
LEFT JOIN daily_replies USING (symbol)
GROUP BY symbol
