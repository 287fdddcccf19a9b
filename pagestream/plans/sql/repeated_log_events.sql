SELECT min(id) AS first_id, count(*)::BIGINT AS copies FROM page_log
GROUP BY domain, created_at, page_id, page_title, user_id, user_name, comment, user_is_bot
HAVING count(*) >= 2
