WITH totals AS (
  SELECT user_id, count(*)::BIGINT AS page_count, min(CAST(created_at AT TIME ZONE 'UTC' AS DATE)) AS first_day
  FROM page_log
  WHERE user_id IS NOT NULL
    AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2026-02-03' AND DATE '2026-02-04'
  GROUP BY user_id
), names AS (
  SELECT user_id, user_name FROM page_log WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1
)
SELECT t.user_id, coalesce(n.user_name, 'Unknown') AS user_name, t.page_count,
       row_number() OVER (ORDER BY t.page_count DESC, t.first_day, t.user_id)::BIGINT AS position
FROM totals t LEFT JOIN names n USING (user_id)
