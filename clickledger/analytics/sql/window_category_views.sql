SELECT (floor(time_ms / 2000)::BIGINT + 1) * 2000 AS window_end_ms, category, count(*) AS view_count
FROM timed_events
WHERE event_type = 'view' AND category IS NOT NULL
GROUP BY ALL
