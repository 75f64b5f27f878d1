-- The current counts under proper time keys; null where the value is no count.
SELECT try_cast(row_key[1:13] AS BIGINT) AS window_end_ms,
       qualifier AS event_type,
       try_cast(regexp_extract(cell_value, '^\d+$') AS BIGINT) AS event_count
FROM current_history
WHERE family = 'events' AND regexp_full_match(row_key, '\d{13} ms')
