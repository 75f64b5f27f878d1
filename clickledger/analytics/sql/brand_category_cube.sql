SELECT CASE grouping(brand, category)
           WHEN 0 THEN 'brand_category' WHEN 1 THEN 'brand' WHEN 2 THEN 'category' ELSE 'total'
       END AS grain,
       brand, category,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT user_id) AS user_count
FROM categorised_events
WHERE event_type IN ('view', 'cart', 'purchase')
GROUP BY CUBE (brand, category)
HAVING count(*) > 0
