WITH hit AS (
  SELECT page_title, domain, date_trunc('millisecond', created_at) AS ms FROM page_log
  WHERE page_id = 10000000100 ORDER BY id DESC LIMIT 1
)
SELECT 10000000100::BIGINT AS page_id,
       coalesce((SELECT page_title FROM hit), CASE WHEN (SELECT count(*) FROM hit) = 0 THEN 'Not found' END) AS page_title,
       coalesce((SELECT domain FROM hit), CASE WHEN (SELECT count(*) FROM hit) = 0 THEN '' END) AS domain,
       CASE WHEN (SELECT count(*) FROM hit) = 0 THEN 'N/A'
            WHEN (SELECT epoch_us(ms) FROM hit) % 1000000 = 0
              THEN strftime((SELECT ms FROM hit) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime((SELECT ms FROM hit) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS dt
