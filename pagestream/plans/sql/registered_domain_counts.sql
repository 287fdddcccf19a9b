SELECT f.domain, coalesce(c.n, 0)::BIGINT AS page_count
FROM domain_firsts f
LEFT JOIN (SELECT domain, count(*) AS n FROM page_log GROUP BY domain) c ON c.domain = f.domain
