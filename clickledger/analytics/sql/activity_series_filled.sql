WITH windows AS (
    SELECT unnest(generate_series(min(arrival_window_ms), max(arrival_window_ms), 2000))
               AS window_end_ms
    FROM accepted_messages
), counted AS (
    SELECT window_end_ms,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count
    FROM windows LEFT JOIN accepted_messages ON arrival_window_ms = window_end_ms
    GROUP BY window_end_ms
)
SELECT *, avg(view_count) OVER (ORDER BY window_end_ms ROWS 14 PRECEDING) AS view_average
FROM counted
