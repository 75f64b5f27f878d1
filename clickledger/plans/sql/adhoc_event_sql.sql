SELECT brand, count(*) AS purchase_count, count(DISTINCT user_id) AS buyer_count
FROM shop_events
WHERE event_type = 'purchase'
GROUP BY brand
