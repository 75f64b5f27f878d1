WITH seconds AS (
    SELECT product_id, time_ms, max(price) AS price,
           lag(max(price)) OVER (PARTITION BY product_id ORDER BY time_ms) AS previous_price
    FROM timed_events
    WHERE product_id IS NOT NULL AND usable_price IS NOT NULL
    GROUP BY product_id, time_ms
)
SELECT product_id, time_ms AS valid_from_ms,
       lead(time_ms) OVER (PARTITION BY product_id ORDER BY time_ms) AS valid_to_ms,
       price, previous_price
FROM seconds
WHERE price IS DISTINCT FROM previous_price
