SELECT dt, user_id, page_count FROM user_day_tallies
WHERE dt BETWEEN DATE '2026-01-25' AND DATE '2026-02-01'
