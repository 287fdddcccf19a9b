WITH hours AS (
  SELECT TIMESTAMPTZ '2026-02-04 05:00:00+00' + INTERVAL (h) HOUR AS time_start FROM range(6) t(h)
), g AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, user_id, user_name,
         count(*)::BIGINT AS page_count, list(page_title ORDER BY id) AS page_titles
  FROM page_log
  WHERE user_name IS NOT NULL
    AND created_at >= TIMESTAMPTZ '2026-02-04 05:00:00+00' AND created_at < TIMESTAMPTZ '2026-02-04 11:00:00+00'
  GROUP BY 1, 2, 3
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY time_start ORDER BY page_count DESC, user_id, user_name) AS rank FROM g
), nested AS (
  SELECT time_start, list({'user_id': user_id, 'user_name': user_name, 'page_count': page_count,
                           'page_titles': page_titles} ORDER BY rank) AS users
  FROM ranked WHERE rank <= 20 GROUP BY time_start
)
SELECT strftime(h.time_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS time_start,
       strftime((h.time_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS time_end,
       coalesce(n.users, []) AS users
FROM hours h LEFT JOIN nested n USING (time_start) ORDER BY 1
