-- Each event message with its payload, which is null unless it is a strict JSON object.
-- DuckDB tolerates trailing commas, NaN and Infinity, so these are looked for outside strings.
WITH objects AS (
    SELECT *,
           CASE WHEN json_valid(msg_value) AND regexp_matches(msg_value, '^\s*\{')
                 AND NOT regexp_matches(regexp_replace(msg_value, '"([^"\\]|\\.)*"', '0', 'g'),
                                        '(?i),\s*[\]}]|nan|inf')
                THEN msg_value END AS payload
    FROM event_messages
), members AS (
    SELECT *,
           payload ->> 'event_time' AS event_time,
           payload ->> 'event_type' AS event_type,
           try_strptime(payload ->> 'event_time', '%Y-%m-%d %H:%M:%S UTC') AS happened_at
    FROM objects
)
SELECT *,
       epoch_us(arrived_at) // 1000 AS arrived_ms,
       CASE WHEN strftime(happened_at, '%Y-%m-%d %H:%M:%S UTC') = event_time
             AND year(happened_at) > 0 THEN epoch_ms(happened_at) END AS time_ms
FROM members
