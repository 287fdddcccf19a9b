WITH bounds AS (
  SELECT time_bucket(INTERVAL 1 HOUR, min(created_at)) AS lo, time_bucket(INTERVAL 1 HOUR, max(created_at)) AS hi
  FROM page_log
), hours AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS time_start FROM bounds WHERE lo IS NOT NULL
), counts AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, domain, count(*)::BIGINT AS page_count
  FROM page_log GROUP BY 1, 2
), nested AS (
  SELECT time_start, list({'domain': domain, 'page_count': page_count} ORDER BY domain) AS statistics
  FROM counts GROUP BY time_start
)
SELECT strftime(h.time_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS time_start,
       strftime((h.time_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS time_end,
       coalesce(n.statistics, []) AS statistics
FROM hours h LEFT JOIN nested n USING (time_start) ORDER BY 1
