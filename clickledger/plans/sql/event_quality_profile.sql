WITH columns AS (
    SELECT unnest(['event_time', 'event_type', 'product_id', 'category_id', 'category_code',
                   'brand', 'price', 'user_id', 'user_session']) AS column_name
), entries(column_name, value, is_valid) AS (
    SELECT 'event_time', event_time, event_time IN (SELECT event_time FROM timed_events)
    FROM shop_events
    UNION ALL
    SELECT 'event_type', event_type, event_type IN ('view', 'cart', 'purchase') FROM shop_events
    UNION ALL SELECT 'product_id', product_id::VARCHAR, product_id > 0 FROM shop_events
    UNION ALL SELECT 'category_id', category_id::VARCHAR, category_id > 0 FROM shop_events
    UNION ALL
    SELECT 'category_code', category_code, NOT contains('.' || category_code || '.', '..')
    FROM shop_events
    UNION ALL SELECT 'brand', brand, brand <> '' FROM shop_events
    UNION ALL
    SELECT 'price', if(price = 0, '0', price::VARCHAR), price > 0 AND isfinite(price)
    FROM shop_events
    UNION ALL SELECT 'user_id', user_id::VARCHAR, user_id > 0 FROM shop_events
    UNION ALL SELECT 'user_session', user_session, user_session <> '' FROM shop_events
), counted AS (
    SELECT *, count(*) AS n FROM entries GROUP BY ALL
)
SELECT column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_value_rows,
       coalesce(sum(n) FILTER (value IS NOT NULL AND NOT is_valid), 0)::BIGINT AS invalid_count
FROM columns LEFT JOIN counted USING (column_name)
GROUP BY column_name
