SELECT user_id, page_id, created_at AS dt FROM page_log
WHERE user_id IS NOT NULL AND page_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, page_id ORDER BY id DESC) = 1
