SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, domain, count(*)::BIGINT AS page_count
FROM page_log GROUP BY 1, 2
