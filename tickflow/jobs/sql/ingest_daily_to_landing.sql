SELECT request_id, symbol, status, message, n_days,
       CASE WHEN status = 'ok' THEN
           'stocks/ingest_date=' || strftime(requested_at AT TIME ZONE 'UTC', '%Y-%m-%d') || '/'
           || symbol || strftime(requested_at AT TIME ZONE 'UTC', '_%Y%m%d_%H%M%S.json')
       END AS source_file
FROM daily_replies
