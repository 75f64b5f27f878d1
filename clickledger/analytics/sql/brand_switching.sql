SELECT from_brand, to_brand,
       count(*) AS move_count,
       count(DISTINCT user_session) AS session_count,
       count(*) / sum(count(*)) OVER (PARTITION BY from_brand) AS share
FROM (SELECT user_session, brand AS from_brand,
             lead(brand) OVER (PARTITION BY user_session ORDER BY time_ms, brand) AS to_brand
      FROM timed_events
      WHERE event_type = 'view' AND brand <> '' AND user_session <> '')
WHERE to_brand IS NOT NULL
GROUP BY from_brand, to_brand
