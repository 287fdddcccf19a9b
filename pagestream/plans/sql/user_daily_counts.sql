SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dt, user_id, count(*)::BIGINT AS page_count
FROM page_log WHERE user_id IS NOT NULL GROUP BY 1, 2
