SELECT user_id, count(*)::BIGINT AS page_count, min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS first_day
FROM page_log
WHERE user_id IS NOT NULL
  AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-02-03' AND DATE '2026-02-04'
GROUP BY user_id
