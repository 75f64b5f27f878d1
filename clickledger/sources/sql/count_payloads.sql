-- Each count message with its payload, which is null unless it is an object of 64-bit integers.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                 AND NOT regexp_matches(msg_value, ',\s*\}\s*$') THEN msg_value END AS object
    FROM count_messages
    WHERE msg_key = 'event_type_agg'
)
SELECT msg_partition, msg_offset, arrived_at,
       epoch_us(arrived_at) // 1000 AS received_ms,
       CASE WHEN len([member FOR member IN json_extract(object, '$.*')
                      IF try_cast(regexp_extract(member::VARCHAR, '^-?\d+$') AS BIGINT) IS NULL
                     ]) = 0
            THEN object END AS payload
FROM objects
