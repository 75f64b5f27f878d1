WITH seen AS (
    SELECT user_session, product_id, count(*) OVER (PARTITION BY product_id) AS n
    FROM shop_events
    WHERE event_type = 'view' AND product_id IS NOT NULL AND user_session <> ''
    GROUP BY user_session, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_sessions,
           count(*) / (a.n + b.n - count(*)) AS similarity
    FROM seen AS a JOIN seen AS b USING (user_session)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.n, b.n
    HAVING count(*) >= 2
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INT
           AS place,
       other_product_id, shared_sessions, similarity
FROM pairs
QUALIFY place <= 5
