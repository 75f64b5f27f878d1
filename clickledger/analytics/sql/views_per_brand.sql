SELECT brand, count(*) FILTER (event_type = 'view') AS view_count
FROM shop_events
GROUP BY brand
HAVING view_count > 0
