WITH viewed AS (
    SELECT brand, user_session, min(time_ms) AS view_ms
    FROM timed_events
    WHERE event_type = 'view' AND brand <> '' AND user_session <> ''
    GROUP BY ALL
), journeys AS (
    SELECT brand, user_session,
           min(time_ms) FILTER (event_type = 'cart' AND time_ms >= view_ms) AS cart_ms,
           max(time_ms) FILTER (event_type = 'purchase') AS purchase_ms
    FROM viewed JOIN timed_events USING (brand, user_session)
    GROUP BY brand, user_session
)
SELECT brand,
       count(*) AS viewed_sessions,
       count(cart_ms) AS carted_sessions,
       count(*) FILTER (purchase_ms >= cart_ms) AS purchased_sessions,
       carted_sessions / viewed_sessions AS cart_rate,
       purchased_sessions / nullif(carted_sessions, 0) AS purchase_rate
FROM journeys
GROUP BY brand
