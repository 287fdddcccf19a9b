SELECT page_id, list(DISTINCT domain ORDER BY domain) FILTER (WHERE domain IS NOT NULL) AS domains,
       count(*)::BIGINT AS events
FROM page_log WHERE page_id IS NOT NULL GROUP BY page_id
HAVING count(DISTINCT domain) >= 2
