WITH u AS (
  SELECT user_id, count(*)::BIGINT AS page_count, avg(user_is_bot::INTEGER)::DOUBLE AS bot_share,
         arg_max_null(user_name, id) AS user_name
  FROM page_log WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT rank::INTEGER AS rank, user_id, user_name, page_count, bot_share FROM (
  SELECT *, row_number() OVER (ORDER BY page_count DESC, user_id) AS rank FROM u) WHERE rank <= 20
