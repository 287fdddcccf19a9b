SELECT user_id, user_name FROM page_log WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id DESC) = 1
