SELECT array_to_string(string_split(category_code, '.')[1:depth], '.') AS category_path,
       depth::INT AS depth,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT product_id) AS product_count
FROM (SELECT *, generate_subscripts(string_split(category_code, '.'), 1) AS depth
      FROM categorised_events
      WHERE event_type IN ('view', 'cart', 'purchase') AND category IS NOT NULL)
GROUP BY 1, 2
