SELECT brand, count(*) FILTER (event_type = 'cart') AS cart_count
FROM shop_events
GROUP BY brand
HAVING cart_count > 0
