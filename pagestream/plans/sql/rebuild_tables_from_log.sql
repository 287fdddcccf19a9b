SELECT 'pages_by_user' AS table_name,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, page_id FROM page_log
                              WHERE user_id IS NOT NULL AND page_id IS NOT NULL))::BIGINT AS row_count
UNION ALL SELECT 'pages_by_id', (SELECT count(DISTINCT page_id) FROM page_log)::BIGINT
UNION ALL SELECT 'domains_created', (SELECT count(DISTINCT domain) FROM page_log)::BIGINT
UNION ALL SELECT 'domain_page_counts', (SELECT count(DISTINCT domain) FROM page_log)::BIGINT
UNION ALL SELECT 'user_page_counts_by_date',
       (SELECT count(*) FROM (SELECT DISTINCT CAST(created_at AT TIME ZONE 'UTC' AS DATE), user_id
                              FROM page_log WHERE user_id IS NOT NULL))::BIGINT
UNION ALL SELECT 'users', (SELECT count(DISTINCT user_id) FROM page_log)::BIGINT
