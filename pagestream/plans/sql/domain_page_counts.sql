SELECT domain, count(*)::BIGINT AS page_count FROM page_log WHERE domain IS NOT NULL GROUP BY domain
