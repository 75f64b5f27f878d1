SELECT user_session, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS event_count,
       count(*) FILTER (event_type = 'view') AS view_count,
       count(*) FILTER (event_type = 'cart') AS cart_count,
       count(*) FILTER (event_type = 'purchase') AS purchase_count,
       count(DISTINCT user_id) AS user_count,
       count(DISTINCT product_id) AS product_count,
       coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
FROM timed_events
WHERE user_session <> ''
GROUP BY user_session
