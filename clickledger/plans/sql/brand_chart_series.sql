SELECT list_position, brand, metric, coalesce(event_count, 0) AS event_count
FROM (SELECT *, unnest(['view_count', 'cart_count', 'purchase_count']) AS metric FROM listed_brands)
LEFT JOIN current_report ON row_key = brand AND family = 'report' AND qualifier = metric
