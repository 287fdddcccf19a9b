SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, user_id, user_name,
       count(*)::BIGINT AS page_count, list(page_title ORDER BY id) AS page_titles
FROM page_log WHERE user_name IS NOT NULL GROUP BY 1, 2, 3
