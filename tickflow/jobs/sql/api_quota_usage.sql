SELECT account_id, (requested_at AT TIME ZONE 'UTC')::DATE AS call_date, count(*) AS n_calls,
       greatest(count(*) - 25, 0) AS n_over_quota,
       list(requested_at ORDER BY requested_at)[25] AS quota_reached_at,
       count(*) - count(DISTINCT (endpoint, symbol)) AS n_repeated,
       count(*) FILTER (status = 'rate_limited') AS n_rate_limited
FROM replies
GROUP BY ALL
