SELECT page_id, created_at AS dt FROM page_log WHERE user_id = 4112775 AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY id DESC) = 1
