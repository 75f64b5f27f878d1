WITH baskets AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM shop_events
    WHERE event_type = 'purchase' AND product_id IS NOT NULL AND user_session <> ''
    GROUP BY user_session, product_id
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(DISTINCT user_session) FROM baskets) / (a.n * b.n) AS lift
FROM baskets AS a JOIN baskets AS b USING (user_session)
WHERE a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.n, b.n
