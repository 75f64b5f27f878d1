WITH known AS (
    SELECT * FROM timed_events WHERE user_id IS NOT NULL AND product_id IS NOT NULL
), carts AS (
    SELECT user_id, product_id, max(time_ms) AS last_cart_ms, count(*) AS cart_count,
           first(usable_price ORDER BY time_ms DESC, usable_price DESC NULLS LAST) AS price
    FROM known
    WHERE event_type = 'cart'
    GROUP BY user_id, product_id
)
SELECT *
FROM carts
WHERE last_cart_ms <= (SELECT max(time_ms) FROM known) - 86400000
  AND NOT EXISTS (SELECT 1
                  FROM known
                  WHERE event_type = 'purchase' AND time_ms >= last_cart_ms
                    AND known.user_id = carts.user_id AND known.product_id = carts.product_id)
