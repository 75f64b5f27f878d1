WITH active AS (
    SELECT user_id, event_date AS active_date,
           min(event_date) OVER (PARTITION BY user_id) AS first_date
    FROM timed_events
    WHERE user_id IS NOT NULL
    GROUP BY user_id, event_date
)
SELECT event_date,
       count(DISTINCT user_id) FILTER (active_date = event_date) AS users_1d,
       count(DISTINCT user_id) FILTER (active_date > event_date - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_date = event_date) AS new_users
FROM (SELECT DISTINCT active_date AS event_date FROM active)
JOIN active ON active_date BETWEEN event_date - 27 AND event_date
GROUP BY event_date
