SELECT category, count(*) AS view_count
FROM categorised_events
WHERE event_type = 'view' AND category IS NOT NULL
GROUP BY category
