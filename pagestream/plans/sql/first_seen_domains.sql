SELECT domain, created_at FROM page_log WHERE domain IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY id) = 1
