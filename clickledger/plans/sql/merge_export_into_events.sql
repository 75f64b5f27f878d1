WITH added AS (
    SELECT * EXCLUDE (file_id, fields) FROM export_events
    EXCEPT ALL
    SELECT nullif(event_time, ''), nullif(event_type, ''), product_id, category_id,
           nullif(category_code, ''), nullif(brand, ''), price, user_id, nullif(user_session, '')
    FROM shop_events
), merged AS (
    SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S UTC') AS happened_at
    FROM (SELECT event_time, false AS is_new FROM shop_events
          UNION ALL
          SELECT event_time, true FROM added)
)
SELECT CASE WHEN strftime(happened_at, '%Y-%m-%d %H:%M:%S UTC') = event_time
             AND year(happened_at) > 0 THEN happened_at::DATE END AS event_date,
       count(*) FILTER (NOT is_new) AS rows_before,
       count(*) FILTER (is_new) AS rows_added,
       count(*) AS rows_after
FROM merged
GROUP BY 1
