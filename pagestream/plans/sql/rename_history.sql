WITH pairs AS (
  SELECT user_id, user_name, min(id) AS first_id FROM page_log
  WHERE user_id IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2
), cur AS (
  SELECT user_id, arg_max_null(user_name, id) AS current_name FROM page_log WHERE user_id IS NOT NULL GROUP BY 1
)
SELECT p.user_id, list(p.user_name ORDER BY p.first_id) AS names, any_value(c.current_name) AS current_name
FROM pairs p JOIN cur c USING (user_id) GROUP BY p.user_id HAVING count(*) >= 2
