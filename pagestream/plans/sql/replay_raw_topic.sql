SELECT msg_partition, msg_offset, msg_time, decode(value) AS text,
       row_number() OVER (ORDER BY msg_time, msg_partition, msg_offset)::BIGINT AS position
FROM raw_events
