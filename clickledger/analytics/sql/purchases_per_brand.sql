SELECT brand, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM shop_events
GROUP BY brand
HAVING purchase_count > 0
