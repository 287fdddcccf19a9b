SELECT domain, row_number() OVER (ORDER BY domain)::BIGINT AS position
FROM (SELECT DISTINCT domain FROM page_log WHERE domain IS NOT NULL AND domain <> '')
