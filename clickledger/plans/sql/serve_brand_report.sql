SELECT list_position, brand,
       coalesce(max(event_count) FILTER (qualifier = 'view_count'), 0) AS view_count,
       coalesce(max(event_count) FILTER (qualifier = 'cart_count'), 0) AS cart_count,
       coalesce(max(event_count) FILTER (qualifier = 'purchase_count'), 0) AS purchase_count
FROM listed_brands LEFT JOIN current_report ON row_key = brand AND family = 'report'
GROUP BY ALL
ORDER BY list_position
