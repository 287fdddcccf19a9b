SELECT id, domain, created_at, user_id, user_name, page_title, comment, user_is_bot FROM page_log
WHERE created_at >= TIMESTAMPTZ '2026-02-03 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-02-04 00:00:00+00'
