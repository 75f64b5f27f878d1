SELECT (floor(time_ms / 2000)::BIGINT + 1) * 2000 || ' ms' AS row_key,
       event_type, event_date, count(*) AS event_count
FROM timed_events
WHERE event_type IS NOT NULL
GROUP BY ALL
