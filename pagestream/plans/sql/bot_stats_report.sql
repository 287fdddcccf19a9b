WITH hours AS (
  SELECT TIMESTAMPTZ '2026-02-04 05:00:00+00' + INTERVAL (h) HOUR AS time_start FROM range(6) t(h)
), counts AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, domain, count(*)::BIGINT AS created_by_bots
  FROM page_log
  WHERE user_is_bot AND created_at >= TIMESTAMPTZ '2026-02-04 05:00:00+00'
    AND created_at < TIMESTAMPTZ '2026-02-04 11:00:00+00'
  GROUP BY 1, 2
), nested AS (
  SELECT time_start, list({'domain': domain, 'created_by_bots': created_by_bots} ORDER BY domain) AS statistics
  FROM counts GROUP BY time_start
)
SELECT strftime(h.time_start AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS time_start,
       strftime((h.time_start + INTERVAL 1 HOUR) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS time_end,
       coalesce(n.statistics, []) AS statistics
FROM hours h LEFT JOIN nested n USING (time_start) ORDER BY 1
