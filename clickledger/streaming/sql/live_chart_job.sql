WITH newest AS (
    SELECT arrival_window_ms AS window_end_ms,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM accepted_messages
    GROUP BY ALL
    ORDER BY window_end_ms DESC
    LIMIT 15
)
SELECT (row_number() OVER (ORDER BY window_end_ms))::INTEGER AS point_no, *
FROM newest
