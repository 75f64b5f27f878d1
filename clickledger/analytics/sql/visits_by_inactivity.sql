WITH marked AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms) AS pause_ms
    FROM timed_events
    WHERE user_id IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY user_id ORDER BY time_ms) AS cuts
    FROM marked
)
SELECT user_id, (cuts + 1)::INT AS visit_no, min(time_ms) AS start_ms, max(time_ms) AS end_ms,
       count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchase_count
FROM numbered
GROUP BY user_id, cuts
