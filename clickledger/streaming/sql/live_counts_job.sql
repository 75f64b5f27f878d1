SELECT arrival_window_ms || ' ms' AS row_key, event_type, count(*) AS event_count
FROM accepted_messages
GROUP BY ALL
