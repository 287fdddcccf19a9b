WITH g AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS h, user_id, user_name FROM page_log
  WHERE user_name IS NOT NULL GROUP BY 1, 2, 3
), r AS (
  SELECT h, least(count(*), 20) AS ranked FROM g GROUP BY h
), e AS (
  SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS h, count(*)::BIGINT AS events,
         count(*) FILTER (WHERE user_is_bot)::BIGINT AS bot_events,
         count(DISTINCT domain)::BIGINT AS domains
  FROM page_log GROUP BY 1
)
SELECT e.h AS time_start, events, bot_events, domains, coalesce(ranked, 0)::BIGINT AS ranked_users
FROM e LEFT JOIN r USING (h)
