SELECT id, domain, created_at, user_id, user_name, page_title, comment, user_is_bot FROM page_log
WHERE user_is_bot
