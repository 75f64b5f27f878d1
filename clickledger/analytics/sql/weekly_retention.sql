WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_users
    FROM (SELECT user_id, date_trunc('week', min(event_date))::DATE AS cohort_week
          FROM timed_events
          WHERE user_id IS NOT NULL
          GROUP BY user_id)
)
SELECT cohort_week, ((event_date - cohort_week) // 7)::INT AS weeks_since, cohort_users,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buying_users,
       active_users / cohort_users AS retention
FROM timed_events JOIN members USING (user_id)
GROUP BY 1, 2, 3
