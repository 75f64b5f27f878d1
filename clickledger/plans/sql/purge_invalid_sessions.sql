WITH latest AS (
    SELECT user_session, verdict
    FROM session_reviews
    WHERE user_session <> ''
    QUALIFY review_id = max(review_id) OVER (PARTITION BY user_session)
), log AS (
    SELECT brand, event_type, coalesce(verdict IN ('scraping', 'fraud'), false) AS invalid
    FROM (FROM shop_events UNION ALL FROM app_events) LEFT JOIN latest USING (user_session)
)
SELECT brand,
       count(*) FILTER (event_type = 'view' AND NOT invalid) AS view_count,
       count(*) FILTER (event_type = 'cart' AND NOT invalid) AS cart_count,
       count(*) FILTER (event_type = 'purchase' AND NOT invalid) AS purchase_count,
       count(*) FILTER (invalid) AS removed_count
FROM log
WHERE brand <> ''
GROUP BY brand
HAVING bool_or(event_type IN ('view', 'cart', 'purchase'))
