SELECT window_end_ms,
       coalesce(max(event_count) FILTER (event_type = 'view'), 0) AS view_count,
       coalesce(max(event_count) FILTER (event_type = 'cart'), 0) AS cart_count,
       coalesce(max(event_count) FILTER (event_type = 'purchase'), 0) AS purchase_count,
       coalesce(sum(event_count) FILTER (event_type NOT IN ('view', 'cart', 'purchase')), 0)::BIGINT
           AS other_count,
       count(*) FILTER (event_count IS NULL) AS bad_cells
FROM history_counts
GROUP BY window_end_ms
