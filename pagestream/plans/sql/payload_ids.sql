WITH m AS (SELECT msg_partition, msg_offset, decode(value) AS s FROM raw_events)
SELECT msg_partition, msg_offset,
       CASE WHEN s IS NOT NULL AND json_valid(s) AND json_type(s) = 'OBJECT'
                 AND json_type(s, '$.meta') = 'OBJECT' AND json_type(s, '$.meta.id') = 'VARCHAR'
            THEN json_extract_string(s, '$.meta.id') ELSE 'no_id' END AS meta_id
FROM m
