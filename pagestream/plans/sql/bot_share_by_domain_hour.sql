SELECT time_bucket(INTERVAL 1 HOUR, created_at) AS time_start, domain, count(*)::BIGINT AS page_count,
       count(*) FILTER (WHERE user_is_bot)::BIGINT AS created_by_bots,
       (count(*) FILTER (WHERE user_is_bot))::DOUBLE / count(*) AS bot_share
FROM page_log GROUP BY 1, 2
