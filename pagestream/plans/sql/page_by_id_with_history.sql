WITH m AS (
  SELECT msg_partition, msg_offset, msg_time, decode(value) AS raw FROM clean_events
), j AS (
  SELECT *, CASE WHEN json_valid(raw) THEN raw END AS js FROM m
), o AS (
  SELECT *, coalesce(json_type(js) = 'OBJECT', false) AS is_object FROM j
), p AS (
  SELECT msg_partition, msg_offset, msg_time, raw, is_object,
    CASE WHEN is_object AND json_type(js, '$.domain') = 'VARCHAR' THEN json_extract_string(js, '$.domain') END AS domain,
    CASE WHEN is_object AND json_type(js, '$.created_at') = 'VARCHAR' THEN json_extract_string(js, '$.created_at') END AS created_at,
    CASE WHEN is_object AND json_type(js, '$.page_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.page_id') AS BIGINT) END AS page_id,
    CASE WHEN is_object AND json_type(js, '$.page_title') = 'VARCHAR' THEN json_extract_string(js, '$.page_title') END AS page_title,
    CASE WHEN is_object AND json_type(js, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(js, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN is_object AND json_type(js, '$.user_name') = 'VARCHAR' THEN json_extract_string(js, '$.user_name') END AS user_name,
    CASE WHEN is_object AND json_type(js, '$.comment') = 'VARCHAR' THEN json_extract_string(js, '$.comment') END AS comment,
    CASE WHEN is_object AND json_type(js, '$.user_is_bot') IN ('VARCHAR', 'BOOLEAN') THEN json_extract_string(js, '$.user_is_bot') END AS user_is_bot
  FROM o
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(created_at, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$')
         THEN TRY_CAST(created_at AS TIMESTAMPTZ) END AS instant
  FROM p
), c AS (
  SELECT *,
    CASE WHEN domain IS NULL OR created_at IS NULL OR page_id IS NULL OR page_title IS NULL OR user_id IS NULL
           THEN CASE WHEN is_object THEN 'missing_field' ELSE 'bad_json' END
         WHEN instant IS NULL THEN 'bad_time' END AS reason
  FROM t
), ev AS (
  SELECT msg_partition, msg_offset, msg_time, domain, instant AS created_at,
         CAST(substr(created_at, 1, 10) AS DATE) AS event_date, page_id, page_title, user_id, user_name,
         coalesce(comment, '') AS comment, coalesce(lower(user_is_bot) = 'true', false) AS user_is_bot
  FROM c WHERE reason IS NULL
)
, merged AS (
  SELECT page_id, arg_max_null({'page_title': page_title, 'domain': domain, 'dt': dt}, k) AS w FROM (
    SELECT page_id, page_title, domain, dt, (0, NULL::TIMESTAMPTZ, NULL::INTEGER, NULL::BIGINT) AS k FROM known_pages
    UNION ALL SELECT page_id, page_title, domain, created_at, (1, msg_time, msg_partition, msg_offset) FROM ev)
  GROUP BY page_id
), hit AS (SELECT w.page_title AS page_title, w.domain AS domain, date_trunc('millisecond', w.dt) AS ms FROM merged WHERE page_id = 10000000005)
SELECT 10000000005::BIGINT AS page_id,
       CASE WHEN (SELECT count(*) FROM hit) = 0 THEN 'Not found' ELSE (SELECT page_title FROM hit) END AS page_title,
       CASE WHEN (SELECT count(*) FROM hit) = 0 THEN '' ELSE (SELECT domain FROM hit) END AS domain,
       CASE WHEN (SELECT count(*) FROM hit) = 0 THEN 'N/A'
            WHEN (SELECT ms FROM hit) IS NULL THEN NULL
            WHEN (SELECT epoch_us(ms) FROM hit) % 1000000 = 0
              THEN strftime((SELECT ms FROM hit) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime((SELECT ms FROM hit) AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS dt
