WITH d AS (
  SELECT coalesce(s.dt, l.dt) AS dt, coalesce(s.user_id, l.user_id) AS user_id,
         coalesce(s.n, 0)::BIGINT AS stored_count, coalesce(l.n, 0)::BIGINT AS log_count
  FROM (SELECT dt, user_id, max(page_count) AS n FROM user_day_tallies GROUP BY 1, 2) s
  FULL JOIN (SELECT created_at::DATE AS dt, user_id, count(*) AS n FROM page_log WHERE user_id IS NOT NULL GROUP BY 1, 2) l
    ON s.dt = l.dt AND s.user_id = l.user_id
), n AS (
  SELECT coalesce(s.domain, l.domain) AS domain, coalesce(s.n, 0)::BIGINT AS stored_count, coalesce(l.n, 0)::BIGINT AS log_count
  FROM (SELECT domain, max(page_count) AS n FROM domain_tallies GROUP BY 1) s
  FULL JOIN (SELECT domain, count(*) AS n FROM page_log WHERE domain IS NOT NULL GROUP BY 1) l ON s.domain = l.domain
)
SELECT 'user_day_tallies' AS table_name, dt, user_id, NULL::VARCHAR AS domain, stored_count, log_count FROM d WHERE stored_count <> log_count
UNION ALL
SELECT 'domain_tallies', NULL, NULL, domain, stored_count, log_count FROM n WHERE stored_count <> log_count
