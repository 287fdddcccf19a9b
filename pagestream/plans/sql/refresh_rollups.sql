SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, domain, count(*)::BIGINT AS page_count
FROM page_log
WHERE created_at >= TIMESTAMPTZ '2026-02-04 05:00:00+00' AND created_at < TIMESTAMPTZ '2026-02-04 11:00:00+00'
GROUP BY 1, 2
