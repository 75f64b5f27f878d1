SELECT event_type,
       row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, brand NULLS LAST)::INT
           AS place,
       brand,
       count(*) AS event_count
FROM shop_events
WHERE event_type IN ('view', 'cart', 'purchase')
GROUP BY event_type, brand
QUALIFY place <= 20
