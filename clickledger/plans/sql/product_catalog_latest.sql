SELECT product_id,
       min(time_ms) AS first_seen_ms,
       max(time_ms) AS last_seen_ms,
       last(category_id ORDER BY time_ms, category_id) FILTER (category_id IS NOT NULL)
           AS category_id,
       last(category_code ORDER BY time_ms, category_code) FILTER (category_code <> '')
           AS category_code,
       last(brand ORDER BY time_ms, brand) FILTER (brand <> '') AS brand,
       last(price ORDER BY time_ms, price) FILTER (usable_price IS NOT NULL) AS price
FROM timed_events
WHERE product_id IS NOT NULL
GROUP BY product_id
