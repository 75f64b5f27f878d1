SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY purchase_count DESC, view_count DESC, product_id
       )::INT AS place,
       product_id, view_count, cart_count, purchase_count
FROM (SELECT category, product_id,
             count(*) FILTER (event_type = 'view') AS view_count,
             count(*) FILTER (event_type = 'cart') AS cart_count,
             count(*) FILTER (event_type = 'purchase') AS purchase_count
      FROM categorised_events
      WHERE event_type IN ('view', 'cart', 'purchase')
        AND category IS NOT NULL AND product_id IS NOT NULL
      GROUP BY category, product_id)
QUALIFY place <= 10
