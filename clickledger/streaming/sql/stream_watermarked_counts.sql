SELECT (floor(time_ms / 2000)::BIGINT + 1) * 2000 AS window_end_ms, event_type,
  count(*) AS event_count
FROM accepted_messages
WHERE time_ms IS NOT NULL
GROUP BY ALL
