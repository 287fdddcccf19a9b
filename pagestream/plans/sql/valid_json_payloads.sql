WITH m AS (SELECT msg_partition, msg_offset, decode(value) AS s FROM raw_events)
SELECT msg_partition, msg_offset, json_type(s) = 'OBJECT' AS is_object
FROM m WHERE s IS NOT NULL AND json_valid(s)
