WITH buyers AS (
    SELECT user_id,
           (max(max(event_date)) OVER () - max(event_date))::INT AS recency_days,
           count(*) AS purchase_count,
           sum(if(price > 0 AND price < 1e9, round(price * 100), 0)::BIGINT)::BIGINT AS spend_cents
    FROM timed_events
    WHERE event_type = 'purchase' AND user_id IS NOT NULL
    GROUP BY user_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_count) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend_cents) - 1) // count(*) OVER ())::INT AS spend_score
FROM buyers
