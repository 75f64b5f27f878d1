SELECT user_id, max(burst) AS peak_views, count(*) AS view_count,
       count(DISTINCT product_id) AS product_count,
       count(DISTINCT nullif(user_session, '')) AS session_count
FROM (SELECT *, count(*) OVER (PARTITION BY user_id ORDER BY time_ms RANGE 59000 PRECEDING) AS burst
      FROM timed_events
      WHERE event_type = 'view' AND user_id IS NOT NULL)
ANTI JOIN (SELECT user_id FROM timed_events WHERE event_type IN ('cart', 'purchase'))
    USING (user_id)
GROUP BY user_id
HAVING peak_views >= 20
