WITH purchases AS (
    SELECT user_id, product_id, time_ms AS purchase_ms, count(*) AS purchase_count
    FROM timed_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY ALL
)
SELECT purchases.user_id, purchases.product_id, purchase_ms, purchase_count,
       count(time_ms) AS view_count,
       max(time_ms) AS last_view_ms,
       (purchase_ms - max(time_ms)) // 1000 AS seconds_to_purchase
FROM purchases
LEFT JOIN timed_events AS seen
       ON event_type = 'view'
      AND seen.user_id = purchases.user_id AND seen.product_id = purchases.product_id
      AND time_ms BETWEEN purchase_ms - 604800000 AND purchase_ms
GROUP BY 1, 2, 3, 4
