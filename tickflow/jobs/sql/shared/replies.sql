SELECT * EXCLUDE (body, series_type),
       CASE
           WHEN transport_error IS NOT NULL THEN 'transport_error'
           WHEN http_status BETWEEN 400 AND 599 THEN 'http_error'
           WHEN body IS NULL THEN 'bad_payload'
           WHEN list_contains(json_keys(body), 'Error Message') THEN 'api_error'
           WHEN list_contains(json_keys(body), 'Note') THEN 'rate_limited'
           WHEN endpoint = 'TIME_SERIES_DAILY' AND series_type NOT IN ('OBJECT', 'ARRAY', 'VARCHAR') THEN 'bad_payload'
           ELSE 'ok'
       END AS status,
       CASE
           WHEN status = 'api_error' AND json_type(body, '/Error Message') = 'VARCHAR' THEN body ->> '/Error Message'
           WHEN status = 'rate_limited' AND json_type(body, '/Note') = 'VARCHAR' THEN body ->> '/Note'
       END AS message,
       CASE WHEN status = 'ok' THEN
           CASE series_type
               WHEN 'OBJECT' THEN len(list_distinct(json_keys(body, '/Time Series (Daily)')))
               WHEN 'ARRAY' THEN json_array_length(body, '/Time Series (Daily)')
               WHEN 'VARCHAR' THEN length(body ->> '/Time Series (Daily)')
               ELSE 0
           END
       END::INT AS n_days
FROM (
    SELECT *,
           CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS body,
           json_type(body, '/Time Series (Daily)') AS series_type
    FROM api_responses
)
