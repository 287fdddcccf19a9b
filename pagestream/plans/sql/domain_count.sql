SELECT 'facts.datahub.example' AS domain, count(*)::BIGINT AS page_count
FROM page_log WHERE domain = 'facts.datahub.example'
