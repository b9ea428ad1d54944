SELECT run_id, min(requested_at) AS started_at, max(requested_at) AS ended_at, count(*) AS n_requests,
       count(*) FILTER (status = 'ok') AS n_saved,
       count(*) FILTER (status = 'ok' AND n_days = 0) AS n_empty,
       coalesce(list(symbol ORDER BY requested_at, request_id) FILTER (status <> 'ok'), []) AS failed_symbols
FROM daily_replies
GROUP BY run_id
