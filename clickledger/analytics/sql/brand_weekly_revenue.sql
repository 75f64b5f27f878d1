WITH weeks AS (
    SELECT brand,
           date_trunc('week', event_date)::DATE AS week_start,
           count(*) FILTER (event_type = 'view') AS view_count,
           count(*) FILTER (event_type = 'cart') AS cart_count,
           count(*) FILTER (event_type = 'purchase') AS purchase_count,
           count(DISTINCT user_id) FILTER (event_type = 'purchase') AS buyer_count,
           coalesce(sum(usable_price) FILTER (event_type = 'purchase'), 0) AS revenue
    FROM timed_events
    WHERE event_type IN ('view', 'cart', 'purchase')
    GROUP BY 1, 2
)
SELECT weeks.*,
       weeks.purchase_count / nullif(weeks.view_count, 0) AS purchases_per_view,
       coalesce(earlier.revenue, 0) AS previous_revenue
FROM weeks
LEFT JOIN weeks AS earlier
       ON earlier.brand IS NOT DISTINCT FROM weeks.brand
      AND earlier.week_start = weeks.week_start - 7
