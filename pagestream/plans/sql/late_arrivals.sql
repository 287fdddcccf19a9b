SELECT id, created_at, ((epoch_us(peak) - epoch_us(created_at)) // 1000000)::BIGINT AS lateness_seconds FROM (
  SELECT id, created_at,
         max(created_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak
  FROM page_log)
WHERE peak > created_at
