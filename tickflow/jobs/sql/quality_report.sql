SELECT feed, rule, count(*) FILTER (passed) AS n_passed, count(*) FILTER (NOT passed) AS n_failed,
       n_failed / nullif(n_passed + n_failed, 0) AS fail_rate
FROM (
    SELECT feed, rule,
           CASE WHEN ingest_date IS NOT NULL THEN
               CASE rule
                   WHEN 'price_positive' THEN coalesce(price > 0, false)
                   WHEN 'volume_present' THEN volume IS NOT NULL
                   WHEN 'symbol_present' THEN symbol IS NOT NULL
                   ELSE has_time
               END
           END AS passed
    FROM (SELECT unnest(['stocks', 'batch', 'api', 'streaming']) AS feed)
    LEFT JOIN all_records USING (feed),
    unnest(['price_positive', 'volume_present', 'symbol_present', 'time_present']) AS rules(rule)
)
GROUP BY feed, rule
