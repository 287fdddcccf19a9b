SELECT min(id) AS id, domain, created_at, page_id, page_title, user_id, user_name, comment, user_is_bot
FROM page_log GROUP BY ALL
