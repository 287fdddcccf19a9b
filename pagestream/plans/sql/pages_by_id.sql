SELECT page_id, page_title, domain, created_at AS dt FROM page_log WHERE page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY id DESC) = 1
