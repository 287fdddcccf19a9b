SELECT row_number() OVER (ORDER BY created_at DESC, id DESC)::BIGINT AS position,
       id, domain, created_at, page_id, page_title, user_id, user_name, user_is_bot
FROM page_log ORDER BY created_at DESC, id DESC LIMIT 10
