SELECT event_type, count(*) AS event_count FROM shop_events GROUP BY event_type
